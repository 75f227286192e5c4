"""Packing: every id in one piece, sequences without gaps or overlaps, little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from curata.llm import packing


def test_patterns_place_all_pieces_with_little_waste():
    rng = random.Random(1)
    counts = {k: rng.randint(1, 3000) for k in range(1, 80)}
    placed, sequences = defaultdict(int), 0
    for pattern, uses in packing.patterns(counts):
        assert sum(k * n for k, n in pattern.items()) <= packing.SEQUENCE // packing.UNIT
        sequences += uses
        for length, n in pattern.items():
            placed[length] += n * uses
    assert placed == counts
    least = sum(k * n for k, n in counts.items()) / (packing.SEQUENCE // packing.UNIT)
    assert sequences < 1.02 * least + 5


def test_round_trip(spark):
    rng = random.Random(2)
    texts = [None, "", "é😀 <|endoftext|> x", "x" * 20_000, " " * 9000] + [" ".join(rng.choice(["the", "Haus", "straße", "12", "a,b", "\n"]) for _ in range(rng.randint(1, 3000))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS length")
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.packed(docs, packing.Vocabulary.load(folder)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(by_doc[k], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE
    assert packing.packed(docs.where("false"), packing.Vocabulary.load(folder)).collect() == []
