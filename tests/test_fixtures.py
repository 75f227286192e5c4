"""Hand-sized inputs with expected values worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from curata.functions import labels
from curata.functions.metrics import DemandThresholds, demand_class
from curata.operators import customers, demand, history, quality

D = dt.date
UTC = dt.timezone.utc


def _ts(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


# --------------------------------------------------------------------------
# Demand
# --------------------------------------------------------------------------

@pytest.fixture(scope="module")
def demand_inputs(spark):
    orders = spark.createDataFrame(
        [(1, _ts(D(2024, 1, 1))), (2, _ts(D(2024, 1, 5))), (3, None)],
        "o_orderkey bigint, o_orderdate timestamp_ntz",
    )
    products = spark.createDataFrame([(k,) for k in range(1, 8)], "p_partkey bigint")
    day = [D(2024, 1, d) for d in range(1, 6)]
    rows = []
    rows += [(1, day[i], "10") for i in range(5)]
    rows += [(2, day[0], "4"), (2, day[0], "6"), (2, day[3], "10")]
    rows += [(3, day[i], "1") for i in range(4)] + [(3, day[4], "46")]
    rows += [(4, day[1], "1"), (4, day[4], "19")]
    rows += [(6, D(2024, 1, 6), "5")]
    rows += [(7, day[2], "8")]
    rows += [(99, day[0], "3"), (None, day[0], "2"), (1, None, "7")]
    lines = spark.createDataFrame(
        [(k, _ts(d) if d else None, Decimal(q)) for k, d, q in rows],
        "l_partkey bigint, l_shipdate timestamp_ntz, l_quantity decimal(15,2)",
    )
    return orders, products, lines


EXPECTED_DEMAND = {
    1: (1.0, 0.0, 10.0, "Smooth"),
    2: (2.5, 1.875, 4.0, "Smooth"),
    3: (1.0, 4.05, 10.0, "Smooth"),
    4: (2.5, 4.40625, 4.0, "Smooth"),
    5: (None, None, 0.0, "Lumpy"),
    6: (None, None, 0.0, "Lumpy"),
    7: (5.0, 5.0, 1.6, "Smooth"),
}


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, rel=1e-12))


def test_product_metrics_fixture(demand_inputs):
    orders, products, lines = demand_inputs
    window = demand.full_window(orders)
    assert window.days == 5
    got = {r.partkey: (r.ADI, r.cv2, r.avg_qty, r.demand_class) for r in demand.product_metrics(products, lines, window).collect()}
    assert set(got) == set(EXPECTED_DEMAND)
    for k, exp in EXPECTED_DEMAND.items():
        assert all(_approx(a, b) for a, b in zip(got[k][:3], exp[:3])), (k, got[k], exp)
        assert got[k][3] == exp[3]


def test_grid_fixture(demand_inputs):
    orders, products, lines = demand_inputs
    grid = demand.part_daily_grid(products, lines, demand.full_window(orders)).collect()
    assert len(grid) == 35
    by = {(r.partkey, r.date): r.qty for r in grid}
    assert by[(2, D(2024, 1, 1))] == Decimal("10.00")
    assert by[(5, D(2024, 1, 3))] == Decimal("0.00")
    assert not any(k == 99 for k, _ in by)


def test_capped_and_empty_windows(spark, demand_inputs):
    orders, products, lines = demand_inputs
    one_day = demand.capped_window(orders, D(2024, 1, 1))
    rows = {r.partkey: r for r in demand.product_metrics(products, lines, one_day).collect()}
    assert rows[1].cv2 is None and rows[1].ADI == 1.0 and rows[1].avg_qty == 10.0
    before = demand.capped_window(orders, D(2023, 12, 31))
    assert before.empty
    assert demand.product_metrics(products, lines, before).count() == 0
    assert demand.calendar(spark, before).count() == 0
    past_end = demand.capped_window(orders, D(2024, 1, 10))
    assert demand.calendar(spark, past_end).count() == 10


def test_quarters_clip_to_window(spark):
    orders = spark.createDataFrame(
        [(1, _ts(D(2024, 2, 15))), (2, _ts(D(2024, 4, 2)))], "o_orderkey bigint, o_orderdate timestamp_ntz"
    )
    products = spark.createDataFrame([(1,)], "p_partkey bigint")
    lines = spark.createDataFrame(
        [(1, _ts(D(2024, 2, 15)), Decimal("3")), (1, _ts(D(2024, 4, 1)), Decimal("2"))],
        "l_partkey bigint, l_shipdate timestamp_ntz, l_quantity decimal(15,2)",
    )
    w = demand.full_window(orders)
    rows = {r.quarter_start: r for r in demand.product_metrics_by_quarter(products, lines, w).collect()}
    assert set(rows) == {D(2024, 1, 1), D(2024, 4, 1)}
    # Q1 window: Feb 15 .. Mar 31 = 46 days; Q2 window: Apr 1 .. Apr 2 = 2 days.
    assert rows[D(2024, 1, 1)].ADI == 46.0
    assert rows[D(2024, 4, 1)].ADI == 2.0
    assert rows[D(2024, 4, 1)].avg_qty == 1.0


# --------------------------------------------------------------------------
# Classifier boundaries
# --------------------------------------------------------------------------

BOUNDARIES = [
    (50.99, 50.0, "Smooth"),
    (51.0, 50.0, "Lumpy"),
    (51.0, 0.48, "Intermittent"),
    (51.0, 0.49, "Lumpy"),
    (1.31, 50.01, "Erratic"),
    (1.32, 50.01, "Lumpy"),
    (1.0, None, "Lumpy"),
    (None, None, "Lumpy"),
]


def test_classifier_boundaries(spark):
    df = spark.createDataFrame([(a, c) for a, c, _ in BOUNDARIES], "ADI double, cv2 double")
    got = [r[0] for r in df.select(demand_class("ADI", "cv2")).collect()]
    assert got == [c for _, _, c in BOUNDARIES]


def test_classifier_thresholds_are_parameters(spark):
    df = spark.createDataFrame([(2.0, 0.3)], "ADI double, cv2 double")
    strict = DemandThresholds(smooth_adi=1.0)
    assert df.select(demand_class("ADI", "cv2", strict)).first()[0] == "Intermittent"
    assert df.select(demand_class("ADI", "cv2")).first()[0] == "Smooth"


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

@pytest.fixture(scope="module")
def customer_inputs(spark):
    def day(m, d):
        return _ts(D(2024, m, d))

    orders = [
        (101, 1, day(1, 1)), (102, 1, day(1, 31)),
        (201, 2, day(1, 1)), (202, 2, day(1, 31)), (203, 2, day(3, 2)),
        (301, 3, day(1, 1)), (302, 3, day(3, 31)),
        (401, 4, day(1, 1)), (402, 4, day(6, 29)),
        (501, 5, day(1, 1)), (502, 5, day(6, 30)),
        (601, 6, day(1, 1)),
        (701, 7, day(1, 1)), (702, 7, day(1, 1)),
        (801, 8, day(1, 1)),
        (1001, 10, day(1, 1)),
    ]
    with_lines = [k for k, c, _ in orders if k not in (203, 801)]
    lines = [(k, Decimal("100.00"), Decimal("0.10")) for k in with_lines]
    o = spark.createDataFrame(orders, "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz")
    li = spark.createDataFrame(lines, "l_orderkey bigint, l_extendedprice decimal(15,2), l_discount decimal(15,2)")
    acc = spark.createDataFrame([(k,) for k in range(1, 10)], "c_custkey bigint")
    return o, li, acc


EXPECTED_CUSTOMERS = {
    1: (30.0, 24.35, 180.0, labels.BUCKET_30),
    2: (30.5, 17.96, 180.0, labels.BUCKET_90),
    3: (90.0, 8.12, 180.0, labels.BUCKET_90),
    4: (180.0, 4.06, 180.0, labels.BUCKET_180),
    5: (181.0, 4.04, 180.0, labels.BUCKET_OVER),
    6: (None, 0.0, 90.0, labels.BUCKET_OVER),
    7: (0.0, 0.0, 180.0, labels.BUCKET_30),
}


def test_customer_metrics_fixture(customer_inputs):
    o, li, acc = customer_inputs
    got = {r.c_custkey: tuple(r)[1:] for r in customers.customer_metrics(o, li, acc).collect()}
    assert got == EXPECTED_CUSTOMERS


def test_bucket_labels_use_the_exact_characters():
    assert ord(labels.BUCKET_30[0]) == 0x2264
    assert ord(labels.BUCKET_90[2]) == 0x2011 and ord(labels.BUCKET_180[2]) == 0x2011
    assert all(ord(ch) < 128 for old in labels.LEGACY_BUCKETS for ch in old)


def test_order_gaps_repeated_days(spark):
    o = spark.createDataFrame(
        [(1, _ts(D(2024, 1, 1))), (1, _ts(D(2024, 1, 1))), (1, _ts(D(2024, 1, 3))), (1, None), (None, None)],
        "o_custkey bigint, o_orderdate timestamp_ntz",
    )
    got = sorted(
        (tuple(r) for r in customers.order_gaps(o).collect()), key=repr
    )
    want = sorted(
        [
            (1, D(2024, 1, 1), None, None),
            (1, D(2024, 1, 1), D(2024, 1, 1), 0),
            (1, D(2024, 1, 3), D(2024, 1, 1), 2),
            (1, None, None, None),
            (None, None, None, None),
        ],
        key=repr,
    )
    assert got == want


def test_repeat_rows_chunks(spark):
    df = spark.createDataFrame([(1, 5), (2, 0), (3, 70000)], "k int, n int")
    out = customers.repeat_rows(df, "n", chunk=1000).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {1: 5, 3: 70000}


# --------------------------------------------------------------------------
# History
# --------------------------------------------------------------------------

T1 = dt.datetime(2024, 1, 1, 2, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 2, 1, 2, 0, tzinfo=UTC)
SNAP = "k bigint, a int, b string"


@pytest.fixture(scope="module")
def loads(spark):
    first = spark.createDataFrame([(1, 1, "x"), (2, 1, "x"), (3, None, "x"), (4, 1, "x"), (5, None, "x")], SNAP)
    second = spark.createDataFrame([(1, 1, "x"), (2, 2, "x"), (3, 5, "x"), (5, None, "y"), (6, 1, "x")], SNAP)
    return first, second


def _counts(h):
    rows = h.collect()
    return len(rows), sum(1 for r in rows if r.is_current)


def test_close_only_and_full(spark, loads):
    first, second = loads
    h1 = history.initial_load(first, ["k"], T1)
    assert _counts(h1) == (5, 5)
    close_only = history.merge_close_only(h1, second, ["k"], ["a", "b"], T2)
    full = history.merge_full(h1, second, ["k"], ["a", "b"], T2)
    assert _counts(close_only) == (6, 4)
    assert _counts(full) == (9, 6)
    assert history.change_feed(close_only, T2).count() == 5
    assert history.change_feed(full, T2).count() == 10
    current_full = {r.k: (r.a, r.b) for r in history.current(full).collect()}
    assert current_full == {1: (1, "x"), 2: (2, "x"), 3: (5, "x"), 4: (1, "x"), 5: (None, "y"), 6: (1, "x")}
    # Replaying the second load changes nothing in either mode.
    def key(r):
        return repr(tuple(r))

    for merge, h in ((history.merge_close_only, close_only), (history.merge_full, full)):
        again = merge(h, second, ["k"], ["a", "b"], dt.datetime(2024, 3, 1, tzinfo=UTC))
        assert sorted(again.collect(), key=key) == sorted(h.collect(), key=key)


def test_rejects_bad_keys(spark, loads):
    first, _ = loads
    h1 = history.initial_load(first, ["k"], T1)
    dup = spark.createDataFrame([(1, 1, "x"), (1, 2, "x")], SNAP)
    null = spark.createDataFrame([(None, 1, "x")], SNAP)
    for bad in (dup, null):
        with pytest.raises(history.InvalidSnapshot):
            history.merge_full(h1, bad, ["k"], ["a", "b"], T2)
        with pytest.raises(history.InvalidSnapshot):
            history.merge_close_only(h1, bad, ["k"], ["a", "b"], T2)
        with pytest.raises(history.InvalidSnapshot):
            history.initial_load(bad, ["k"], T2)


def test_two_column_key_and_renamed_validity(spark):
    v = history.Validity(start="valid_from", end="valid_to", current="live")
    schema = "k1 bigint, k2 string, a int"
    first = spark.createDataFrame([(1, "a", 1), (1, "b", 1)], schema)
    second = spark.createDataFrame([(1, "a", 2), (1, "b", 1)], schema)
    h = history.initial_load(first, ["k1", "k2"], T1, v)
    assert set(h.columns) >= {"valid_from", "valid_to", "live"}
    full = history.merge_full(h, second, ["k1", "k2"], ["a"], T2, v)
    rows = full.collect()
    assert len(rows) == 3 and sum(r.live for r in rows) == 2
    closed = [r for r in rows if not r.live]
    assert closed[0].k2 == "a" and closed[0].valid_to is not None


def test_full_merge_repairs_damaged_keys(spark):
    hist_schema = "k bigint, a int, _start_ts timestamp, _end_ts timestamp, is_current boolean"
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    t1 = dt.datetime(2023, 2, 1, tzinfo=UTC)
    target = spark.createDataFrame(
        [
            (1, 1, t0, t1, False),  # closed, no successor
            (2, 1, t0, None, True),  # two current rows
            (2, 1, t1, None, True),
        ],
        hist_schema,
    )
    source = spark.createDataFrame([(1, 1), (2, 1)], "k bigint, a int")
    out = history.merge_full(target, source, ["k"], ["a"], T2).collect()
    current = [r for r in out if r.is_current]
    assert sorted(r.k for r in current) == [1, 2]
    assert all(r._start_ts == T2.replace(tzinfo=None) or r._start_ts == T2 for r in current)
    assert len(out) == 5


def test_integrity_problems(spark):
    hist_schema = "k bigint, _start_ts timestamp, _end_ts timestamp, is_current boolean"
    t = [dt.datetime(2023, m, 1, tzinfo=UTC) for m in range(1, 6)]
    rows = [
        (1, t[0], t[1], False), (1, t[1], None, True),  # healthy
        (2, t[0], t[1], False),  # no current
        (3, t[0], None, True), (3, t[1], None, True),  # many current and overlap
        (4, t[0], t[2], False), (4, t[1], t[3], False), (4, t[3], None, True),  # overlap of two rows
        (5, t[0], None, False), (5, t[1], None, True),  # flag mismatch and overlap
    ]
    h = spark.createDataFrame(rows, hist_schema)
    got = {(r.key, r.problem): r.rows for r in history.integrity_problems(h, "k").collect()}
    assert got == {
        (2, "no_current"): 1,
        (3, "many_current"): 2,
        (3, "overlap"): 2,
        (4, "overlap"): 2,
        (5, "flag_mismatch"): 1,
        (5, "overlap"): 2,
    }


# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------

def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "id bigint")
    assert [tuple(r) for r in quality.unique_failures(df, ["id"]).collect()] == [(2, 2)]
    assert quality.not_null_failures(df, "id").count() == 2


def test_integrity_on_a_key_with_many_versions(spark):
    # One key with 20,000 consecutive versions (made up), one of them overlapping its successor.
    from pyspark.sql import functions as F

    n = 20_000
    base = dt.datetime(2020, 1, 1, tzinfo=UTC)
    versions = spark.range(n).select(
        F.lit(1).cast("bigint").alias("k"),
        (F.lit(base) + F.make_interval(mins=F.col("id").cast("int"))).alias("_start_ts"),
        F.when(F.col("id") == n - 1, F.lit(None).cast("timestamp"))
        .when(F.col("id") == 7, F.lit(base) + F.make_interval(mins=F.lit(9)))
        .otherwise(F.lit(base) + F.make_interval(mins=(F.col("id") + 1).cast("int")))
        .alias("_end_ts"),
        (F.col("id") == n - 1).alias("is_current"),
    )
    got = {(r.key, r.problem): r.rows for r in history.integrity_problems(versions, "k").collect()}
    assert got == {(1, "overlap"): 2}


def test_rows_with_a_null_flag_pass_through(spark):
    # Made-up damaged history: key 1 has a version whose current flag is NULL.
    hist_schema = "k bigint, a int, _start_ts timestamp, _end_ts timestamp, is_current boolean"
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    target = spark.createDataFrame([(1, 1, t0, None, None), (2, 1, t0, None, True)], hist_schema)
    source = spark.createDataFrame([(1, 2), (2, 2)], "k bigint, a int")
    loads = spark.createDataFrame([(1, 2, T2), (2, 2, T2)], "k bigint, a int, _load_ts timestamp")
    for out in (
        history.merge_full(target, source, ["k"], ["a"], T2),
        history.merge_close_only(target, source, ["k"], ["a"], T2),
        history.fold_loads(target, loads, ["k"], ["a"]),
    ):
        rows = out.collect()
        assert sum(1 for r in rows if r.k == 1 and r.is_current is None and r.a == 1) == 1
