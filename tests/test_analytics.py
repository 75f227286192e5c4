"""Estimates stay inside their error bounds; segments satisfy the k-means laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.operators import customers, segments
from curata.plans import analytics
from curata.plans.inputs import Inputs


@pytest.fixture(scope="module")
def medium(spark, medium_dir):
    return Inputs(spark, medium_dir)


def test_distinct_customers_within_bounds(spark, medium_dir, medium):
    est = {r.partkey: r.est_customers for r in analytics.approx_distinct_customers_per_product(spark, medium_dir).collect()}
    exact_df = (
        medium.lines.where(F.col("l_partkey").isNotNull())
        .join(medium.orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_partkey")
        .agg(F.countDistinct("o_custkey").alias("c"))
        .where(F.col("c") > 0)
    )
    exact = {r.l_partkey: r.c for r in exact_df.collect()}
    assert set(exact) <= set(est)
    errors = [(est[k] - c) / c for k, c in exact.items()]
    assert max(abs(e) for e in errors) <= 0.10
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.03


def test_lifetime_value_deciles_ranks(spark, medium_dir, medium):
    values = sorted(
        r.lifetime_value
        for r in customers.customer_metrics(medium.orders, medium.lines, medium.accounts).collect()
        if r.lifetime_value is not None
    )
    m = len(values)
    got = analytics.approx_lifetime_value_deciles(spark, medium_dir).orderBy("q").collect()
    assert [round(r.q, 1) for r in got] == [round(0.1 * k, 1) for k in range(1, 10)]
    assert all(a.value <= b.value for a, b in zip(got, got[1:]))
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, r
        assert min(abs(rank - r.q * m) for rank in ranks) <= 0.01 * m + 1


def test_kmeans_laws(spark, medium_dir):
    out = analytics.customer_segments_kmeans(spark, medium_dir).collect()
    i = Inputs(spark, medium_dir)
    feats = {
        r.c_custkey: np.array([r.f_gap, r.f_freq, r.f_value])
        for r in segments.customer_features(customers.customer_metrics(i.orders, i.lines, i.accounts)).collect()
    }
    assert {r.c_custkey for r in out} == set(feats)
    members = {}
    for r in out:
        members.setdefault(r.segment, []).append(feats[r.c_custkey])
    assert sorted(members) == [0, 1, 2, 3, 4]
    centroids = {s: np.mean(v, axis=0) for s, v in members.items()}
    for r in out:
        x = feats[r.c_custkey]
        own = np.linalg.norm(x - centroids[r.segment])
        assert r.distance == pytest.approx(own, abs=1e-9)
        assert all(own <= np.linalg.norm(x - c) + 1e-9 for c in centroids.values())


def test_features_are_standardised(spark, medium_dir):
    i = Inputs(spark, medium_dir)
    f = segments.customer_features(customers.customer_metrics(i.orders, i.lines, i.accounts))
    stats = f.agg(*[F.avg(c).alias(f"m_{c}") for c in segments.FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in segments.FEATURES]).first()
    for c in segments.FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0, rel=1e-9)
