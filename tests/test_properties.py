"""Properties checked against brute-force versions of the same computation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curata.operators import customers, demand, history
from curata.plans.inputs import Inputs
from curata.sources.tables import read_table


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return Inputs(spark, small_dir)


def _dense_series(i: Inputs):
    """products x days quantities in pandas, zeros included (the definition)."""
    w = demand.full_window(i.orders)
    lines = i.lines.select("l_partkey", "l_shipdate", "l_quantity").toPandas()
    lines = lines.dropna(subset=["l_partkey", "l_shipdate"])
    lines["d"] = pd.to_datetime(lines["l_shipdate"]).dt.date
    lines = lines[(lines["d"] >= w.start) & (lines["d"] <= w.end)]
    lines["q"] = lines["l_quantity"].astype(float)
    daily = lines.groupby(["l_partkey", "d"])["q"].sum()
    days = [w.start + dt.timedelta(days=k) for k in range(w.days)]
    keys = [r.p_partkey for r in i.products.select("p_partkey").collect()]
    return w, days, keys, daily


def test_closed_form_equals_dense_statistics(small):
    w, days, keys, daily = _dense_series(small)
    got = {r.partkey: r for r in demand.demand_stats(small.products, small.lines, w).collect()}
    for k in keys:
        series = np.array([daily.get((k, d), 0.0) for d in days])
        mean = series.mean()
        var = series.var(ddof=1)
        r = got[k]
        assert r.total_days == len(days)
        assert r.nonzero_days == int((series > 0).sum())
        assert r.avg_qty == pytest.approx(mean, rel=1e-12, abs=1e-15)
        if mean == 0:
            assert r.cv2 is None
        else:
            assert r.cv2 == pytest.approx(var / mean**2, rel=1e-9)


def test_exponential_smoothing_equals_recursion(small):
    w, days, keys, daily = _dense_series(small)
    alpha = 0.1
    ses = {r.partkey: r.forecast for r in demand.ses_forecast(small.products, small.lines, w, alpha).collect()}
    cro = {r.partkey: r for r in demand.croston_forecast(small.products, small.lines, w, alpha).collect()}
    for k in keys:
        series = [daily.get((k, d), 0.0) for d in days]
        level = series[0]
        for q in series[1:]:
            level = alpha * q + (1 - alpha) * level
        assert ses[k] == pytest.approx(level, rel=1e-9, abs=1e-12)
        demand_days = [(t + 1, q) for t, q in enumerate(series) if q > 0]
        if not demand_days:
            assert cro[k].demand_size is None and cro[k].forecast == 0.0
            continue
        z, p = demand_days[0][1], float(demand_days[0][0])
        for (t_prev, _), (t, q) in zip(demand_days, demand_days[1:]):
            z += alpha * (q - z)
            p += alpha * ((t - t_prev) - p)
        assert cro[k].demand_size == pytest.approx(z, rel=1e-9)
        assert cro[k].demand_interval == pytest.approx(p, rel=1e-9)
        assert cro[k].forecast == pytest.approx(z / p, rel=1e-9)


def test_telescoped_mean_equals_mean_of_gaps(small):
    cadence = {r.o_custkey: r.avg_days_between_orders for r in customers.order_cadence(small.orders).collect()}
    gaps = (
        customers.order_gaps(small.orders)
        .where(F.col("interval_days").isNotNull())
        .groupBy("o_custkey")
        .agg(F.avg("interval_days").alias("m"))
        .collect()
    )
    for r in gaps:
        assert cadence[r.o_custkey] == pytest.approx(r.m, rel=1e-12)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    i = Inputs(spark, small_dir)
    base = sorted(customers.customer_metrics(i.orders, i.lines, i.accounts).collect())
    shuffled = sorted(
        customers.customer_metrics(
            i.orders.repartition(7, "o_orderdate"), i.lines.repartition(5, "l_partkey"), i.accounts.repartition(3)
        ).collect()
    )
    assert base == shuffled


def test_full_merge_laws(spark, small_dir):
    i = Inputs(spark, small_dir)
    snap = customers.customer_metrics(i.orders, i.lines, i.accounts)
    as_of = dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)
    merged = history.merge_full(i.customer_history, snap, ["c_custkey"], customers.CUSTOMER_COMPARE_COLUMNS, as_of)
    merged = spark.createDataFrame(merged.collect(), merged.schema)
    cur = merged.where("is_current").groupBy("c_custkey").count()
    snap_keys = {r.c_custkey for r in snap.select("c_custkey").collect()}
    counts = {r.c_custkey: r["count"] for r in cur.collect()}
    assert all(counts.get(k) == 1 for k in snap_keys)
    current_rows = {
        tuple(r) for r in merged.where("is_current").select(*customers.CUSTOMER_METRIC_COLUMNS).collect()
        if r.c_custkey in snap_keys
    }
    assert current_rows == {tuple(r) for r in snap.collect()}
    # Closed rows are untouched.
    before_closed = {tuple(r) for r in i.customer_history.where("NOT is_current").collect()}
    after_closed = {tuple(r) for r in merged.where("NOT is_current").collect()}
    assert before_closed <= after_closed
    again = history.merge_full(merged, snap, ["c_custkey"], customers.CUSTOMER_COMPARE_COLUMNS,
                               as_of + dt.timedelta(days=1))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))


def _mix_by_brute_force(rows):
    want = {}
    for t in {r._start_ts for r in rows if r._start_ts}:
        best = {}
        for r in rows:
            if r._start_ts and r._start_ts <= t and (r._end_ts is None or t < r._end_ts):
                rank = (r._start_ts, r.demand_class is not None, r.demand_class or "")
                best[r.partkey] = max(best.get(r.partkey, rank), rank)
        for _, known, value in best.values():
            at = (t, value if known else None)
            want[at] = want.get(at, 0) + 1
    return want


def test_mix_by_load_equals_brute_force(spark, small_dir):
    h = read_table(spark, small_dir, "demand_versions")
    got = {(r.load_ts, r.demand_class): r.n for r in history.mix_by_load(h, "partkey", "demand_class").collect()}
    assert got == _mix_by_brute_force(h.collect())


def test_mix_by_load_of_overlapping_versions(spark):
    # Made-up history: versions inside others, ties, empty and open ones, unknown keys, classes and starts.
    day = lambda n: None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    random = np.random.default_rng(5)
    rows = [(None, "a", day(3), day(9)), (1, None, day(2), None), (1, "b", None, day(4)), (2, "c", day(5), day(5))]
    for _ in range(300):
        start = int(random.integers(0, 40))
        end = None if random.random() < 0.2 else start + int(random.integers(0, 12))
        rows.append((int(random.integers(0, 25)), "abc"[random.integers(0, 3)], day(start), day(end)))
    h = spark.createDataFrame(rows + rows[:20], "partkey long, demand_class string, _start_ts timestamp, _end_ts timestamp")
    mix = history.mix_by_load(h, "partkey", "demand_class")
    found = mix.collect()
    assert {(r.load_ts, r.demand_class): r.n for r in found} == _mix_by_brute_force(h.collect())
    assert len(found) == len({(r.load_ts, r.demand_class) for r in found})
    assert history.mix_by_load(h.limit(0), "partkey", "demand_class").collect() == []


def test_fold_of_loads_equals_sequential_merges(spark):
    # Made-up snapshots: three keys over four loads, with a NULL and a repeated value.
    t = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in range(1, 5)]
    rows = [
        (1, 1.0, t[0]), (1, 1.0, t[1]), (1, 2.0, t[2]),
        (2, None, t[1]), (2, None, t[2]), (2, 3.0, t[3]),
        (3, 5.0, t[0]), (3, 5.0, t[3]),
    ]
    loads = spark.createDataFrame(rows, "k bigint, a double, _load_ts timestamp")
    empty = history.open_versions(loads.select("k", "a").limit(0), F.lit(None))
    folded = history.fold_loads(empty, loads, ["k"], ["a"])
    seq = None
    for ts in t:
        snap = loads.where(F.col("_load_ts") == F.lit(ts)).select("k", "a")
        seq = history.initial_load(snap, ["k"], ts) if seq is None else history.merge_full(seq, snap, ["k"], ["a"], ts)
    assert sorted(map(repr, folded.collect())) == sorted(map(repr, seq.collect()))


def test_integrity_check_needs_no_pairs(spark, small_dir):
    h = read_table(spark, small_dir, "customer_metric_versions")
    plan = history.integrity_problems(h, "c_custkey")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_nan_free_metrics(small):
    for r in customers.customer_metrics(small.orders, small.lines, small.accounts).collect():
        for v in (r.avg_days_between_orders, r.purchase_freq_per_year, r.lifetime_value):
            assert v is None or math.isfinite(v)
