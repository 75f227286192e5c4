"""Customer segmentation by k-means on standardised log features.

Features are ``ln(1 + x)`` of the mean gap, the yearly frequency and the
non-negative lifetime value, standardised to mean 0 and population standard
deviation 1. Spark ML's k-means|| picks the starting centres; Lloyd steps then
run until the assignment is a fixed point, so the result satisfies the
k-means laws exactly: every centroid is the mean of its members and every
customer is at least as close to its own centroid as to any other.

Only the ``k x d`` centres travel to the driver; assignment and means are
distributed passes over checkpointed features.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.sources.storage import cut_lineage

FEATURES = ("f_gap", "f_freq", "f_value")


def customer_features(metrics: DataFrame) -> DataFrame:
    """Standardised log features of customers with a mean gap and a lifetime value."""
    base = metrics.where(
        F.col("avg_days_between_orders").isNotNull() & F.col("lifetime_value").isNotNull()
    ).select(
        "c_custkey",
        F.log1p("avg_days_between_orders").alias("f_gap"),
        F.log1p("purchase_freq_per_year").alias("f_freq"),
        F.log1p(F.greatest(F.col("lifetime_value"), F.lit(0.0))).alias("f_value"),
    )
    stats = base.agg(
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES], *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]
    )
    cols = []
    for f in FEATURES:
        m, s = stats.select(f"m_{f}").scalar(), stats.select(f"s_{f}").scalar()
        cols.append(F.when(s > 0, (F.col(f) - m) / s).otherwise(F.lit(0.0)).alias(f))
    return base.select("c_custkey", *cols)


def _sq_dist(center: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, center)])


def _assign(centers: list[list[float]]) -> Column:
    """Index of the nearest centre (lowest index on ties)."""
    d = [_sq_dist(c) for c in centers]
    best = F.lit(0)
    best_d = d[0]
    for j in range(1, len(d)):
        closer = d[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, d[j]).otherwise(best_d)
    return best


def _means(features: DataFrame, centers: list[list[float]]) -> dict[int, tuple[list[float], int]]:
    rows = (
        features.withColumn("_seg", _assign(centers))
        .groupBy("_seg")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in FEATURES])
        .collect()
    )
    return {r["_seg"]: ([r[f] for f in FEATURES], r["n"]) for r in rows}


def _farthest_point(features: DataFrame, centers: list[list[float]]) -> list[float]:
    d = reduce(F.least, [_sq_dist(c) for c in centers]) if len(centers) > 1 else _sq_dist(centers[0])
    row = features.orderBy(d.desc(), F.col("c_custkey")).select(*FEATURES).first()
    return [row[f] for f in FEATURES]


def initial_centers(features: DataFrame, k: int, seed: int) -> list[list[float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=20, initMode="k-means||").fit(vec)
    return [list(map(float, c)) for c in model.clusterCenters()]


def kmeans(features: DataFrame, k: int = 5, seed: int = 7) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd's k-means to a fixed point; returns (c_custkey, segment, distance) and centres.

    Steps go on until no customer changes its segment. Fewer distinct points
    than clusters, or centres that come back without settling, are errors. No
    customers give no rows and no centres.
    """
    feats = cut_lineage(features)
    if feats.isEmpty():
        return feats.selectExpr("c_custkey", "0 AS segment", "0D AS distance"), []
    if feats.select(*FEATURES).distinct().limit(k).count() < k:
        raise ValueError(f"{k} clusters need as many distinct points")
    centers = initial_centers(feats, k, seed)
    seen = set()
    while True:
        stats = _means(feats, centers)
        if empty := [j for j in range(k) if j not in stats]:
            centers[empty[0]] = _farthest_point(feats, [c for j, c in enumerate(centers) if j not in empty])
            continue
        new_centers = [stats[j][0] for j in range(k)]
        settled = new_centers == centers or feats.where(_assign(centers) != _assign(new_centers)).isEmpty()
        centers = new_centers
        if settled:
            break
        if (state := tuple(map(tuple, centers))) in seen:
            raise ArithmeticError("k-means came back to earlier centres without settling")
        seen.add(state)
    d = [F.sqrt(_sq_dist(c)) for c in centers]
    seg = _assign(centers)
    dist = reduce(lambda acc, j: F.when(seg == j, d[j]).otherwise(acc), range(1, k), d[0])
    out = feats.select("c_custkey", seg.cast("int").alias("segment"), dist.alias("distance"))
    if any(math.isnan(x) for c in centers for x in c):
        raise ArithmeticError("k-means produced an undefined centre")
    return out, centers
