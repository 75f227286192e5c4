"""Token alignment against a plain reading of whole texts by both tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from curata.llm import alignment


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def byte_characters():
    """The characters that stand for the 256 byte values in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def plain_reading(folder, rows):
    """For each text: ids of A and B, groups, and links, by comparing all byte ranges."""
    a_file = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_file.encode_special_tokens = True
    b_file = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = byte_characters()
    found = []
    for text in rows:
        a = a_file.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_file.encode(text) if text else []
        parts_a = [bytes(characters[c] for c in a_file.id_to_token(i)) for i in a]
        parts_b = [bytes.fromhex(p[3:5]) if len(p := b_file.id_to_piece(i)) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for i in b]
        if not text or b"".join(parts_a) != f" {text}".encode() or b"".join(parts_b) != f" {text}".encode():
            found.append(([], [], "", []))
            continue
        spans = []
        for parts in (parts_a, parts_b):
            at, places = 0, []
            for part in parts:
                places.append((at, at + len(part)))
                at += len(part)
            spans.append(places)
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        inside = lambda ids, places, start, end: ",".join(str(i) for i, (s, e) in zip(ids, places) if start <= s and e <= end)
        groups = ";".join(f"{inside(a, spans[0], start, end)}|{inside(b, spans[1], start, end)}" for start, end in zip([0, *common], common))
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        found.append((a, b, groups, links))
    return found


@pytest.mark.parametrize("common", [1 << 21, 8])
def test_equals_plain_reading(spark, folder, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 50)
    rng = random.Random(3)
    bits = ["the", "Straße", "unbelievable", "naïve", "  ", "\n", "\t", " ", " ", " ", "日本語", "😀", "'s", "12345", ",", ".", "<s>", "<|endoftext|>", "\x00", " ", "é", "\x1c"]
    rows = [None, "", " ", "a ", "  a", "a▁b", "the the the", "the the the", "x" * 5000, "ab " * 3000]
    rows += ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(k if k else None, t, "x", 5) for k, t in enumerate(rows)], "doc_id long, text string, groups string, n_a int")
    aligned = alignment.with_alignment(docs, docs.columns, alignment.Vocabularies.load(folder))
    found = {r.doc_id: r for r in alignment.with_link_counts(aligned).collect()}
    plain = plain_reading(folder, rows)
    counts = Counter(link for *_, links in plain for link in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    assert len(found) == len(rows)
    for k, (a, b, groups, links) in enumerate(plain):
        r = found[k if k else None]
        assert (r.text, r.n_a, r.n_b, r.groups, r.n_groups) == (rows[k], len(a), len(b), groups, groups.count(";") + bool(groups))
        assert (r.n_links, r.count_sum, r.n_best) == (len(links), sum(counts[x] for x in links), sum(counts[x] == highest[x[0]] for x in links))
    assert sum(map(len, (links for *_, links in plain))) == sum(x.n for r in aligned.collect() for x in r.links)


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.with_alignment(docs, ["doc_id"], alignment.Vocabularies.load(folder))).collect() == []


def test_every_document_has_its_counts(spark, small_dir):
    found = alignment.token_alignments(spark, small_dir)
    assert set(found.columns) == {"doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"}
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(len(r.groups_sha256) == 64 and r.n_links >= max(r.n_a, r.n_b) if r.n_a else r.groups_sha256 == "" for r in rows)
