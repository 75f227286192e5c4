"""Mixing sources to target weights: a token budget runs down a tree of domains, languages and sources."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.stored import stored
from curata.sources.tables import read_table

PARTS = 1024  # hash ranges of a leaf, of which only the one at the budget's edge is sorted


def n_tokens(text: Column) -> Column:
    """Length of a text in white-space separated words; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _path(levels: Sequence[Column]) -> Column:
    """A node's place in the tree, as a JSON list of the values above it and its own; NULL is a value like others."""
    return F.to_json(F.array(*[level.cast("string") for level in levels]))


def _share(nodes: DataFrame) -> DataFrame:
    """Divide each parent's budget by weight; what a node can't use goes to its siblings.

    nodes: parent, node, weight, capacity, budget (the parent's). Taken by rising
    capacity for its weight, nodes fill up until the rest can take their full share.
    """
    order = Window.partitionBy("parent").orderBy(F.expr("CASE WHEN weight > 0 THEN capacity / weight END").asc_nulls_last(), "node")
    upto, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.sum("capacity").over(upto) + F.col("capacity")
    rows = nodes.withColumn("left", left).withColumn("weights", F.sum("weight").over(after))
    level = F.expr("CASE WHEN weight > 0 AND capacity * weights > weight * left THEN left / weights END")
    rows = rows.withColumn("level", F.max(level).over(Window.partitionBy("parent")))
    given = F.when(F.col("weight") <= 0, 0.0).when(F.col("level").isNull(), F.col("capacity")).otherwise(F.least("capacity", F.greatest(F.lit(0.0), F.col("level")) * F.col("weight")))
    return rows.select("node", given.alias("budget"))


def budgets(leaves: DataFrame, depth: int, budget: float, weights: Mapping[tuple, float], max_epochs: int) -> DataFrame:
    """Token budget of every leaf (node, budget) from leaves (path_1 .. path_depth, tokens).

    Weights are given for paths from the root; other nodes weigh 1. A subtree
    never gets more than `max_epochs` times its tokens, so a shortage is made up
    by siblings first and reaches other branches only when all of them are full.
    """
    known = F.from_json(F.lit(json.dumps({json.dumps(list(k), separators=(",", ":"), ensure_ascii=False): float(w) for k, w in weights.items()})), "map<string, double>")
    shared = leaves.groupBy().agg(F.lit("").alias("node"), F.lit(float(budget)).alias("budget"))
    for k in range(1, depth + 1):
        parent = F.col(f"path_{k - 1}") if k > 1 else F.lit("")
        nodes = leaves.groupBy(parent.alias("parent"), F.col(f"path_{k}").alias("node")).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        nodes = nodes.withColumn("weight", F.coalesce(F.get(F.map_values(F.map_filter(known, lambda key, _: key == F.col("node"))), F.lit(0)), F.lit(1.0)))
        shared = _share(nodes.join(shared.withColumnRenamed("node", "parent"), "parent"))
    return shared


def mixed(docs: DataFrame, keep: Sequence[str], levels: Sequence[Column], share: float, weights: Mapping[tuple, float], max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents until every leaf of the tree has its budget; adds `copies` to the columns `keep`.

    The budget is `share` of all tokens. A leaf's documents are read in epochs,
    each in its own order by a seeded hash: whole epochs give every document a
    copy, the last one a prefix that fits what is left. Documents
    without a copy are dropped. Levels may be NULL; repeated rows are chosen
    together, and an empty table gives an empty one.
    """
    depth = len(levels)
    paths = [_path(levels[:k]).alias(f"path_{k}") for k in range(1, depth + 1)]
    place = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(seed))
    sized = stored(docs.select(*paths, n_tokens(F.col("text")).alias("tokens"), place.alias("place")), "sizes")
    leaf = f"path_{depth}"
    part = F.shiftright("place", 64 - (PARTS - 1).bit_length())
    parts = stored(sized.groupBy(*[f"path_{k}" for k in range(1, depth + 1)], part.alias("part")).agg(F.sum("tokens").alias("tokens")), "parts")
    total = parts.agg(F.sum("tokens")).first()[0] or 0

    leaves = parts.groupBy(*[f"path_{k}" for k in range(1, depth + 1)]).agg(F.sum("tokens").alias("tokens"))
    given = budgets(leaves, depth, share * total, weights, max_epochs).withColumnRenamed("node", leaf)
    given = leaves.select(leaf, "tokens").join(given, leaf).select(leaf, F.floor(F.expr("coalesce(try_divide(budget + 1e-6, tokens), 0)")).alias("epochs"), "tokens", "budget")
    given = given.select(leaf, "epochs", F.floor(F.col("budget") - F.col("epochs") * F.col("tokens") + 1e-6).alias("rest"))

    turn = F.xxhash64("epochs", F.lit(seed))  # flips the same bits of every place, which gives each epoch an order of its own
    top = lambda c: F.shiftright(c, 64 - (PARTS - 1).bit_length())
    turned = parts.join(given, leaf).withColumn("part", F.col("part").bitwiseXOR(top(turn)))
    running = F.sum("tokens").over(Window.partitionBy(leaf).orderBy("part"))
    edge = turned.withColumn("upto", running).where("upto > rest and upto - tokens <= rest").groupBy(leaf).agg(F.min_by(F.struct("part", (F.col("upto") - F.col("tokens")).alias("before"), "rest", "epochs"), "part").alias("edge")).select(leaf, "edge.*")
    at_edge = sized.withColumn("part", top("place")).join(edge.withColumn("part", F.col("part").bitwiseXOR(top(turn))), [leaf, "part"])
    within = at_edge.withColumn("place", F.col("place").bitwiseXOR(turn)).groupBy(leaf, "part", "place", "before", "rest").agg(F.sum("tokens").alias("tokens"))
    fits = within.withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(leaf, "part").orderBy("place"))).where("upto <= rest").groupBy(leaf).agg(F.max("place").alias("last"))
    cuts = given.join(edge.select(leaf, "part"), leaf, "left").join(fits, leaf, "left")
    cuts = stored(cuts.select(F.col(leaf).alias("_leaf"), "epochs", "rest", F.col("part").alias("_edge"), F.col("last").alias("_last")), "cuts")

    here = F.col("place").bitwiseXOR(turn)
    inside = F.expr("rest > 0") & (F.col("_edge").isNull() | (top(here) < F.col("_edge")) | F.coalesce(here <= F.col("_last"), F.lit(False)))
    row = F.struct(*[F.col(f"`{c}`") for c in keep if c != "copies"])
    rows = docs.select(row.alias("row"), _path(levels).alias("_leaf"), place.alias("place")).join(cuts, "_leaf")
    return rows.select("row.*", (F.col("epochs") + inside.cast("int")).cast("int").alias("copies")).where("copies > 0")


def domain(text: Column) -> Column:
    """Long texts and short notes are domains of their own."""
    return F.when(F.char_length(text) >= 2000, "long").otherwise("short")


# Target weights; languages and sources that aren't named weigh 1 among their siblings.
WEIGHTS = {("long",): 0.7, ("short",): 0.3, ("long", "en"): 2.0, ("short", "en"): 2.0}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, and copies of each, for a training mix of as many tokens as there are, in at most four epochs."""
    docs = read_table(spark, data_dir, "documents")
    levels = [domain(F.col("text")), F.col("lang"), F.col("source")]
    return mixed(docs, ["doc_id", "lang", "source"], levels, 1.0, WEIGHTS, max_epochs=4)
