"""The pipeline's stages, one after the other, on a small table with odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept = corpus_pipeline.stored(kept, "test")
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        counts.append((docs.count(), kept.count()))
        docs = kept
    (start, harmless), (_, distinct), (_, masked), (_, mixed) = counts
    assert 0.8 * start < harmless < start and 0.5 * harmless < distinct < harmless and masked == distinct and 0.5 * masked < mixed < masked
    assert docs.where(F.col("text").rlike("AKIA[A-Z0-9]{16}")).count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == mixed


def test_copies_four_fifths_alike_go(spark):
    """Made-up texts: two changed words leave 86 of 106 different shingles shared."""
    words = [f"w{k}" for k in range(100)]
    edited = [*words[:30], "x", *words[31:70], "y", *words[71:]]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]
