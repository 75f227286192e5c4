"""Packing documents into training sequences of fixed length: a cutting-stock problem solved by column generation."""

from __future__ import annotations

import base64
import os
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.bytestext import texts
from curata.llm.rows import with_text_columns
from curata.llm.stored import stored
from curata.sources.tables import read_table

SEQUENCE = 1024
UNIT = 8  # lengths are planned in units of so many ids, rounded up: 128 lengths instead of 1024
GAP = 0.003  # the linear program ends once it is proven to be this close to its optimum
END = 0  # id after each document

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
_LONG_RUN = re.compile(r"(?:^|\s)\S{4096}|\s{4096}")


@dataclass(frozen=True)
class Vocabulary:
    """Two readings of one vocabulary: byte ranks, and the tokenizer's own file."""

    ranks: bytes
    tokenizer: str

    @classmethod
    def load(cls, folder: str) -> Vocabulary:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as tokenizer:
            return cls(ranks.read(), tokenizer.read())

    def encoder(self):
        """A function from text to ids.

        The rank-based encoder is several times faster. Its time grows with the
        square of an unbroken run of characters, so texts with a very long run
        go to the other one, which gives the same ids.
        """
        import tiktoken
        from tokenizers import Tokenizer

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        quick = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        steady: list[Tokenizer] = []

        def encode(text: str) -> list[int]:
            if not _LONG_RUN.search(text):
                return quick.encode(text, allowed_special="all", disallowed_special=())
            if not steady:
                steady.append(Tokenizer.from_str(self.tokenizer))
            return steady[0].encode(text, add_special_tokens=False).ids

        return encode


def pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Documents as pieces of at most SEQUENCE ids: doc_id, start, length, ids_crc32, doc_tokens.

    All pieces of a document but the last are full. A NULL or empty text is its end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]))

    def prepare():
        encode = shared.value.encoder()

        def cut(text: np.ndarray) -> list[dict]:
            ids = np.array([*encode(text.tobytes().decode("utf-8", "replace")), END], "<u4")
            return [
                {"start": at, "length": len(part := ids[at : at + SEQUENCE]), "ids_crc32": zlib.crc32(part.tobytes()), "doc_tokens": len(ids)}
                for at in range(0, len(ids), SEQUENCE)
            ]

        return lambda column: [pa.array([cut(text) for text in texts(column)], kind)]

    fields = "pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>"
    return with_text_columns(docs, ["doc_id"], fields, prepare).select("doc_id", F.inline("pieces"))


def _best_pattern(lengths: np.ndarray, worth: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one sequence, by dynamic programming over its length."""
    value, last = np.zeros(size + 1), np.full(size + 1, -1)
    fits = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        value[room] = value[room - 1]
        if n := fits[room]:
            total = value[room - lengths[:n]] + worth[:n]
            best = total.argmax()
            if total[best] > value[room]:
                value[room], last[room] = total[best], best
    pattern, room = np.zeros(len(lengths)), size
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= lengths[last[room]]
    return value[size], pattern


def patterns(counts: dict[int, int], size: int = SEQUENCE // UNIT) -> list[tuple[dict[int, int], int]]:
    """Fillings of sequences, and how often to use each, that place `counts` pieces of each length exactly.

    Column generation: start from fillings with one length each, price lengths by
    the linear program's duals, and let in the filling worth most until none is
    worth more than a sequence (or the proven gap is below GAP). Whole uses are
    kept; what the fractions leave, at most one use of each filling, is packed
    best-fit, longest first. The work depends on the number of lengths only.
    """
    lengths = np.array(sorted(counts))
    if not len(lengths):
        return []
    need = np.array([counts[k] for k in lengths], float)
    each = (size // lengths).astype(float)
    basis, inverse, uses = np.diag(each), np.diag(1 / each), need / each
    while True:
        worth = inverse.sum(axis=0)
        value, pattern = _best_pattern(lengths, worth, size)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern
        rising = np.flatnonzero(change > 1e-9)
        out = rising[np.argmin(uses[rising] / change[rising])]
        step = uses[out] / change[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    whole = np.floor(uses + 1e-7)
    while (over := basis @ whole > need).any():
        whole[np.flatnonzero((basis[over].sum(axis=0) > 0) & (whole > 0))[0]] -= 1
    found = [({int(lengths[i]): int(p[i]) for i in np.flatnonzero(p)}, int(n)) for p, n in zip(basis.T, whole) if n]
    rest = (need - basis @ whole).astype(int)
    room, bins = np.zeros(0, int), []
    for length, n in zip(lengths[::-1], rest[::-1]):
        for _ in range(n):
            fits = np.flatnonzero(room >= length)
            if len(fits):
                at = fits[room[fits].argmin()]
            else:
                at, room = len(bins), np.append(room, size)
                bins.append({})
            room[at] -= length
            bins[at][int(length)] = bins[at].get(int(length), 0) + 1
    return found + [(b, 1) for b in bins]


def _slots(found: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each length go where: length in units, first and last rank, pieces a sequence, first sequence."""
    slots, taken, sequence = [], {}, 0
    for pattern, uses in found:
        for units, n in pattern.items():
            first = taken.get(units, 0)
            taken[units] = first + n * uses
            slots.append((units, first, taken[units], n, sequence))
        sequence += uses
    return slots


def packed(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Assign every piece of `docs` (doc_id, text) to a place: sequence_id and offset, both without gaps.

    Only the histogram of lengths (SEQUENCE / UNIT rows) reaches the driver.
    Pieces of one length are ranked in hashed parts, whose counts give each part
    its first rank, so no length has to be sorted as a whole. NULL and repeated
    doc_ids are packed like others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    units = F.ceil(F.col("length") / UNIT)
    cut = stored(pieces(docs, vocabulary).withColumn("units", units).withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts))), "pieces")
    counts = stored(cut.groupBy("units", "part").agg(F.count("*").alias("n")), "counts")
    found = patterns({r.units: r.n for r in counts.groupBy("units").agg(F.sum("n").alias("n")).collect()})
    slots = spark.createDataFrame(_slots(found), "units long, first long, last long, each long, sequence long")
    before = counts.select("units", "part", (F.sum("n").over(Window.partitionBy("units").orderBy("part")) - F.col("n")).alias("before"))
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    own = F.row_number().over(Window.partitionBy("units", "part").orderBy(*order)) - 1
    ranked = cut.withColumn("own", own).join(before, ["units", "part"]).withColumn("rank", F.col("own") + F.col("before"))
    placed = ranked.join(F.broadcast(slots), "units").where("rank >= first and rank < last").withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank")) - F.col("length")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset.alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of SEQUENCE ids."""
    return packed(read_table(spark, data_dir, "documents"), Vocabulary.load(os.environ["TOKENIZER_DIR"]))
