"""Top-k search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curata.llm import search
from curata.llm.rows import with_text_columns


@pytest.mark.parametrize(("block", "samples"), [(64, (100, 10)), (3, (4, 2))])
def test_equals_scoring_everything(spark, monkeypatch, block, samples):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 12)
    monkeypatch.setattr(search, "SAMPLES", samples)
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 400}é"
    rows = [(k, " ".join(word() for _ in range(rng.choice([1, 5, 80, 400])))) for k in range(500)] + [(600, None), (601, ""), (602, rng.choice("ab")), (None, "w1é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    queries = docs.where("doc_id % 25 = 0").selectExpr("doc_id AS query_id", "text")
    found = {}
    for r in sorted(search.top_k(docs.repartition(block), queries, 5).collect()):
        found.setdefault(r.query_id, []).append((r.doc_id, r.score))
    bags = {k: Counter(re.findall(r"\w+", t.lower())) for k, t in rows if k is not None and t}
    mean = sum(b.total() for b in bags.values()) / len(bags)
    df = Counter(w for b in bags.values() for w in b)
    for q in (k for k in bags if k % 25 == 0):
        scores = {}
        for k, bag in bags.items():
            s = sum(c * math.log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + 1.2 * (0.25 + 0.75 * bag.total() / mean)) for w, c in bags[q].items() if w in bag)
            if s > 0:
                scores[k] = s
        best = sorted(scores.values(), reverse=True)[:5]
        assert [s for _, s in found[q]] == pytest.approx(best) and all(scores[k] == pytest.approx(s) for k, s in found[q])
    assert search.top_k(docs.where("false"), queries).collect() == []


def test_skips_blocks_below_the_floor_and_loses_nothing():
    rng = np.random.default_rng(3)
    n, sizes = 2000, np.full(2000, 30)
    terms = np.concatenate([np.sort(rng.choice(900, 30, replace=False)) + 1000 * (k % 4) for k in range(n)])
    shard = search.Shard(np.arange(n), np.full(n, 30), sizes, terms, np.ones(len(terms), np.int32), 30.0)
    queries = lambda floor, last=(0, 0): search.Queries(pa.table({"query_id": [7, 8], "floor": floor, "last_id": last, "term": [terms[:30], terms[30:60]], "weight": [np.ones(30)] * 2}))
    free = shard.top(queries([0.0, 0.0]), 0, 2, 5)
    bound = shard.top(queries([free[2][4], free[2][9]], [free[1][4], free[1][9]]), 0, 2, 5)
    assert all((a == b).all() for a, b in zip(free, bound)) and len(free[0]) == 10
    assert not len(shard.top(queries([99.0, 99.0]), 0, 2, 5)[0])


def test_equal_scores_behind_the_floor_are_not_sent():
    shard = search.Shard(np.arange(100), np.full(100, 2), np.full(100, 2), np.tile([1, 2], 100), np.ones(200, np.int32), 2.0)
    queries = search.Queries(pa.table({"query_id": [7], "floor": [2.0], "last_id": [3], "term": [[1, 2]], "weight": [[1.0, 1.0]]}))
    assert shard.top(queries, 0, 1, 10)[1].tolist() == [0, 1, 2, 3]


def test_ties_repeated_rows_long_texts_and_other_columns(spark):
    same = [(k, "red green blue", 0, 0.5) for k in (9, 3, 5, 4, 4)]
    rows = [*same, (1, "grey " * 400_000 + "red", 0, 0.5), *((k, f"other{k} words", 0, 0.5) for k in range(20, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int, score double").repartition(4)
    queries = docs.where("doc_id in (4, 1)").withColumnRenamed("doc_id", "query_id")
    found = sorted(search.top_k(docs, queries, 4).collect())
    assert [(r.query_id, r["rank"], r.doc_id) for r in found if r.query_id == 4] == [(4, 1, 3), (4, 2, 4), (4, 3, 4), (4, 4, 5)]
    assert len({r.score for r in found if r.query_id == 4}) == 1
    assert [r.doc_id for r in found if r.query_id == 1] == [1, 3, 4, 4]


def test_texts_are_computed_in_small_groups(spark):
    docs = spark.range(0, 5, 1, 1).selectExpr("id AS doc_id", "'a' AS text")
    sizes = lambda: lambda column: [pa.array([len(column)] * len(column), pa.int64())]
    assert [[r.n for r in with_text_columns(docs, ["doc_id"], "n long", sizes, *size).orderBy("doc_id").collect()] for size in ((2,), ())] == [[2, 2, 2, 2, 1], [5] * 5]
