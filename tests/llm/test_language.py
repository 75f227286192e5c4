"""Language of texts: gradients, accuracy on held-out rows, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from curata.llm import language


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    n = language.UNITS
    table, state = rng.normal(0.3, 0.3, (3 * n, 256)), rng.normal(0, 0.3, (3 * n, n))
    steps, pull = rng.integers(0, 256, (6, 5)), rng.normal(size=(6, n, 5))

    def value(trace=None):
        states = np.empty((6, n, 5))
        language._run(table, state, steps, states, trace)
        return (states * pull).sum()

    trace = []
    value(trace)
    of_table, of_state = language._backward(table, state, trace, pull)
    for weights, slopes in ((table, of_table), (state, of_state)):
        for row in range(0, 3 * n, 3):
            column = steps[2, 1] if weights is table else 2
            before = value()
            weights[row, column] += 1e-2
            after = value()
            weights[row, column] -= 1e-2
            assert abs((after - before) / 1e-2 - slopes[row, column]) < 0.02 + 0.05 * abs(slopes[row, column])


def test_held_out_accuracy_and_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train(docs.where(language.fold(5) != 0))
    held = language.with_language(docs.where(language.fold(5) == 0), model, ["doc_id", "lang"]).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held >= 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é"), (5, "the " * 300_000)], "doc_id long, text string").selectExpr("*", "'x' AS lang_pred")
    rows = {r.doc_id: r for r in language.with_language(odd, model, odd.columns).collect()}
    assert [rows[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and rows[1].lang_score == 0
    assert rows[4].lang_pred in model.languages and rows[5].lang_pred == "en" and 0 < rows[5].lang_score <= 1
    nothing = language.train(docs.where("false"))
    assert nothing is None and language.with_language(odd, nothing, ["doc_id"]).where("lang_pred = 'und'").count() == 5


def test_rare_languages_are_learnt(spark):
    """Made-up texts: five of 20,000 documents are in a language of their own."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 4000 = 7, 'rare', 'common') AS lang", "if(id % 4000 = 7, 'zyx qqz xyzzy zzyq', 'the cat sat on a mat') AS text")
    model = language.train(docs)
    assert model.languages == ["common", "rare"]
    found = language.with_language(docs.where("doc_id < 10"), model, ["doc_id", "lang"])
    assert found.where("lang = lang_pred").count() == 10
