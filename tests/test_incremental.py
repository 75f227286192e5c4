"""Incremental refresh equals a full recompute; the monthly replay obeys its laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from curata.operators import customers, history
from curata.plans import customers as customer_plans
from curata.plans import incremental
from curata.plans.inputs import Inputs
from curata.sources import sinks
from curata.sources.storage import join, new_name, new_run_dir


@pytest.mark.parametrize("cut_share", [0.0, 0.3, 0.9])
def test_incremental_equals_full(spark, small_dir, cut_share):
    orders = Inputs(spark, small_dir).orders
    cut = int(orders.agg(F.percentile_approx("_batch_id", max(cut_share, 0.001))).first()[0])
    if cut_share == 0.0:
        cut = int(orders.agg(F.min("_batch_id")).first()[0]) - 1
    out = incremental.customer_metrics_incremental(spark, small_dir, cut)
    assert_same_rows(out, small_dir, customer_plans.CUSTOMER_METRICS_SQL)


def _replay(spark, i, first, last, step):
    root = new_run_dir(spark, "backfill_test")
    schema = new_name("backfill_test")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    return incremental.backfill_monthly(spark, i.orders, i.lines, i.accounts, f"{schema}.h", root, first, last, step)


def test_monthly_replay_laws(spark, small_dir):
    i = Inputs(spark, small_dir)
    first, last = dt.date(2018, 1, 1), dt.date(2019, 6, 1)
    h = _replay(spark, i, first, last, 6)
    rows = h.collect()
    # Current rows equal the snapshot of the last month.
    end = dt.datetime(2019, 7, 1)
    snap = customers.customer_metrics(
        i.orders.where(F.col("o_orderdate") < F.lit(end).cast("timestamp_ntz")), i.lines, i.accounts
    )
    current = sorted(tuple(r)[:5] for r in rows if r.is_current)
    assert current == sorted(tuple(r) for r in snap.collect())
    # Each key's versions are consecutive and never overlap.
    by_key = {}
    for r in rows:
        by_key.setdefault(r.c_custkey, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r._start_ts)
        for a, b in zip(versions, versions[1:]):
            assert a._end_ts == b._start_ts and not a.is_current
        assert versions[-1].is_current and versions[-1]._end_ts is None
    assert history.integrity_problems(h, "c_custkey").count() == 0


def test_monthly_replay_step_size_does_not_matter(spark, small_dir):
    i = Inputs(spark, small_dir)
    first, last = dt.date(2018, 1, 1), dt.date(2018, 9, 1)
    a = _replay(spark, i, first, last, 1)
    b = _replay(spark, i, first, last, 4)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_monthly_replay_resumes(spark, small_dir):
    i = Inputs(spark, small_dir)
    root = new_run_dir(spark, "backfill_resume")
    schema = new_name("backfill_resume")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    table = f"{schema}.h"
    # A run that stopped after June, then a restart for the whole range.
    incremental.backfill_monthly(spark, i.orders, i.lines, i.accounts, table, root, dt.date(2018, 1, 1), dt.date(2018, 6, 1), 3)
    resumed = incremental.backfill_monthly(
        spark, i.orders, i.lines, i.accounts, table, root, dt.date(2018, 1, 1), dt.date(2018, 12, 1), 3
    )
    whole = _replay(spark, i, dt.date(2018, 1, 1), dt.date(2018, 12, 1), 12)
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, whole.collect()))
