"""Mixing: budgets against a plain water-filling, and choices that meet them."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from curata.llm.mixing import mixed


def fill(tree, budget, weights, path=()):
    """Budget of each leaf of nested dicts whose leaves are capacities."""
    if not isinstance(tree, dict):
        return {path: budget}
    size = lambda t: sum(map(size, t.values())) if isinstance(t, dict) else t
    open_, given = {k for k in tree if weights.get((*path, k), 1.0) > 0}, dict.fromkeys(tree, 0.0)
    while open_:
        total = sum(weights.get((*path, k), 1.0) for k in open_)
        full = {k for k in open_ if size(tree[k]) <= budget * weights.get((*path, k), 1.0) / total + 1e-9}
        if not full:
            given |= {k: budget * weights.get((*path, k), 1.0) / total for k in open_}
            break
        for k in full:
            given[k] = size(tree[k])
            budget -= given[k]
        open_ -= full
    return {leaf: b for k in tree for leaf, b in fill(tree[k], given[k], weights, (*path, k)).items()}


def test_choices_meet_the_budgets(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["web", "web", "book"]), rng.choice(["en", "de", None]), f"s{rng.choice([0, 0, 0, 1, 2])}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, d string, lang string, source string").withColumn("copies", F.lit("x"))
    weights = {("book",): 3.0, ("web", "en"): 0.5, ("web", "de", "s1"): 0.0}
    tree = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for _, text, *path in rows:
        tree[path[0]][path[1]][path[2]] += 2 * len(text.split())
    total = sum(len(r[1].split()) for r in rows)
    wanted = fill({a: {b: dict(c) for b, c in x.items()} for a, x in tree.items()}, 0.9 * total, weights)
    got = defaultdict(int)
    for r in mixed(docs, docs.columns, [F.col("d"), F.col("lang"), F.col("source")], 0.9, weights, 2).collect():
        got[r.d, r.lang, r.source] += r.copies * len(r.text.split())
    for leaf, budget in wanted.items():
        assert budget - 61 <= got[leaf] <= budget + 1, (leaf, budget, got[leaf])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (2, "x y", "a"), (2, "x y", "a")], "doc_id long, text string, source string")
    assert mixed(docs.where("false"), ["doc_id"], [F.col("source")], 1.0, {}).collect() == []
    assert sorted(r.doc_id for r in mixed(docs, ["doc_id"], [F.col("source")], 1.0, {}).collect() if r.doc_id) in ([2, 2], [1, 2, 2])


def test_epochs_have_orders_of_their_own(spark):
    docs = spark.createDataFrame([(k, "a b c", "s") for k in range(2000)], "doc_id long, text string, source string")
    extra = []
    for epoch in (0, 1, 2):
        rows = mixed(docs, ["doc_id"], [F.col("source")], epoch + 0.3, {}, 4).collect()
        assert sum(r.copies for r in rows) == 2000 * epoch + 600
        extra.append({r.doc_id for r in rows if r.copies == epoch + 1})
    assert all(len(a) == 600 and len(a & b) < 500 for a in extra for b in extra if a is not b)
