"""Fingerprints: likeness near the true Jaccard likeness, the order of documents, odd rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from curata.llm import fingerprints


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_edited_texts_and_likeness(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", "  ", "é", "one two", "ONE  two", "z" * 200_000] + [" ".join(f"w{rng.randrange(500)}é" for _ in range(rng.choice([4, 30, 300, 3000]))) for _ in range(60)]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, reverse=True)
    misses = []
    for (doc, text), (_, after) in zip(order, [*order[1:], order[0]]):
        text, after, r = text or "", after or "", found[doc]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, r.near_edited), (after, r.near_next)):
            a, b = shingles(text), shingles(other)
            misses.append(abs(near - (len(a & b) / len(a | b) if a | b else 1)))
    assert max(misses) < 0.25 and sum(misses) / len(misses) < 0.03
    same = {r.fingerprint for doc, r in found.items() if dict(rows)[doc] in ("one two", "ONE  two")}
    assert len(same) == 1 and len(same.pop()) == 2 * fingerprints.BINS


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b"), (9, "c")], "doc_id long, text string")
    found = sorted((r.text, r.following.text) for r in fingerprints.with_next(docs, ["text"]).collect())
    assert found == [("a", "c"), ("b", "a"), ("b", "b"), ("c", "b")]
    assert fingerprints.with_next(docs.where("false"), ["text"]).collect() == []


def test_error_of_likeness(spark):
    """Made-up pairs of texts that share half of all their shingles."""
    words = lambda k, part, n: " ".join(f"{part}{k}x{i}" for i in range(n))
    rows = [(f"{words(k, 'a', 604)} {words(k, 'b', 296)}", f"{words(k, 'a', 604)} {words(k, 'c', 296)}") for k in range(400)]
    pairs = spark.createDataFrame(rows, "a string, b string").repartition(8).select(fingerprints.minhash_bits(F.col("a")).alias("a"), fingerprints.minhash_bits(F.col("b")).alias("b"))
    near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    true = 600 / (600 + 2 * 296)
    assert (sum((x - true) ** 2 for x in near) / len(near)) ** 0.5 < 0.037
