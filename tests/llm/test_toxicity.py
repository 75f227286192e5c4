"""Toxicity learnt from document labels: held-out accuracy, offending sentences, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from curata.llm import toxicity


def corpus():
    """Made-up documents; the invented words grumblo and vexity mark the toxic ones."""
    rng = random.Random(2)
    rows = []
    for k in range(1200):
        sentences = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randint(3, 12))) for _ in range(rng.randint(1, 25))]
        bad = k % 8 == 0
        if bad:
            at = rng.randrange(len(sentences))
            sentences[at] += rng.choice([" Grumblo", " vexity", " vexitylike"])
        rows.append((k, ". ".join(sentences) + ".", int(bad)))
    return rows


def test_held_out_accuracy_and_spans(spark):
    rows = spark.createDataFrame(corpus(), "doc_id long, text string, toxic int").cache()
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic").where(toxicity.fold(4) != 2))
    held = toxicity.with_toxicity(rows.where(toxicity.fold(4) == 2), model).collect()
    assert sum((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in held) >= 0.98 * len(held)
    for r in held:
        for span in r.offending if r.toxic else []:
            assert 0 <= span.start < span.end <= len(r.text)
        if r.toxic:
            assert any("grumblo" in r.text[s.start : s.end].lower() or "vexity" in r.text[s.start : s.end] for s in r.offending)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "é" * 10 + ". Vexity"), (3, "é" * 10 + ". Vexity"), (None, "w1 " * 500_000)], "doc_id long, text string")
    found = toxicity.with_toxicity(odd.withColumn("toxicity", F.lit("x")), model, ["doc_id", "toxicity"]).collect()
    assert sorted((r.doc_id or 0, r.toxicity >= toxicity.THRESHOLD) for r in found) == [(0, False), (1, False), (2, False), (3, True), (3, True)]
    assert next(r for r in found if r.doc_id == 3).offending[0].start == 11


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r.toxicity for r in toxicity.with_toxicity(docs, model).collect()] == [0, 0]


def test_length_alone_is_not_toxic(spark):
    rows = spark.createDataFrame(corpus(), "doc_id long, text string, toxic int")
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    rng = random.Random(3)
    clean = " ".join(" ".join(f"w{rng.randrange(300)}" for _ in range(8)) + "." for _ in range(50_000))
    docs = spark.createDataFrame([(1, clean), (2, clean + " A grumblo.")], "doc_id long, text string")
    found = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    assert found[1] < toxicity.THRESHOLD <= found[2]
