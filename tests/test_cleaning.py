"""Cleaning and quality operators on small hand-built rows, odd ones included.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from curata.operators import cleaning, quality
from curata.plans.inputs import Inputs

UTC = dt.timezone.utc
ORDERS = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(15,2), "
    "o_orderdate timestamp_ntz, _ingested_at timestamp, _batch_id bigint"
)


def _t(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_latest_version_per_order(spark):
    rows = [
        (1, 10, "O", Decimal("5.00"), dt.datetime(2024, 1, 1), _t(2024, 1, 2), 100),
        (1, 10, "O", Decimal("5.00"), dt.datetime(2024, 1, 1), _t(2024, 1, 2), 100),  # exact re-delivery
        (1, 10, "F", Decimal("6.00"), dt.datetime(2024, 1, 1), _t(2024, 2, 1), 200),  # correction
        (2, None, "O", Decimal("1.00"), None, _t(2024, 3, 1), 300),
        (2, None, "P", Decimal("2.00"), None, _t(2024, 3, 1), 301),  # tie on arrival: larger batch wins
    ]
    df = spark.createDataFrame(rows, ORDERS)
    got = {r.o_orderkey: (r.o_orderstatus, r._batch_id) for r in cleaning.dedupe_latest_orders(df).collect()}
    assert got == {1: ("F", 200), 2: ("P", 301)}
    # The same result whatever the order or repetition of the input rows.
    shuffled = spark.createDataFrame(list(reversed(rows)) + rows[:2], ORDERS).repartition(3)
    assert sorted(map(repr, cleaning.dedupe_latest_orders(shuffled).collect())) == sorted(
        map(repr, cleaning.dedupe_latest_orders(df).collect())
    )


def test_late_arrivals_use_utc_dates(spark):
    rows = [
        (1, 1, "O", Decimal("1.00"), dt.datetime(2024, 1, 1), _t(2024, 1, 31, 23, 59), 1),  # 30 days: not late
        (2, 1, "O", Decimal("1.00"), dt.datetime(2024, 1, 1), _t(2024, 2, 1, 0, 1), 1),  # 31 days: late
        (3, 1, "O", Decimal("1.00"), None, _t(2025, 1, 1), 1),  # no order date: left out
    ]
    df = spark.createDataFrame(rows, ORDERS)
    got = [(r.o_orderkey, r.delay_days) for r in cleaning.late_arrivals(df, 30).collect()]
    assert got == [(2, 31)]


def test_quarantine_reason_precedence(spark):
    lines = spark.createDataFrame(
        [
            (1, None, 1, None, None, Decimal("-1")),  # NULL product wins over everything
            (9, 5, 1, dt.datetime(2024, 1, 1), Decimal("0.1"), Decimal("1")),  # order never arrived
            (1, 99, 1, dt.datetime(2024, 1, 1), Decimal("0.1"), Decimal("1")),  # unknown product
            (1, 5, 2, None, None, Decimal("1")),  # NULL ship date before NULL discount
            (1, 5, 3, dt.datetime(2024, 1, 1), None, Decimal("0")),
            (1, 5, 4, dt.datetime(2024, 1, 1), Decimal("0.1"), Decimal("0")),
            (1, 5, 5, dt.datetime(2024, 1, 1), Decimal("0.1"), Decimal("2")),  # clean
            (1, 5, 5, dt.datetime(2024, 1, 1), Decimal("0.1"), Decimal("2")),  # clean, repeated
        ],
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_shipdate timestamp_ntz, "
        "l_discount decimal(15,2), l_quantity decimal(15,2)",
    ).withColumn("_batch_id", F.lit(1).cast("bigint"))
    orders = spark.createDataFrame([(1,), (1,)], "o_orderkey bigint")
    products = spark.createDataFrame([(5,)], "p_partkey bigint")
    classified = quality.classify_lines(lines, orders, products).collect()
    reasons = sorted(((r.l_linenumber, r.l_partkey, r.reason) for r in classified), key=repr)
    assert reasons == sorted(
        [
            (1, None, "null_partkey"),
            (1, 5, "unknown_order"),
            (1, 99, "unknown_product"),
            (2, 5, "null_shipdate"),
            (3, 5, "null_discount"),
            (4, 5, "nonpositive_quantity"),
            (5, 5, None),
            (5, 5, None),
        ],
        key=repr,
    )


def test_referential_integrity_counts(spark):
    orders = spark.createDataFrame(
        [(1, 10), (1, 10), (2, None), (3, 77)], "o_orderkey bigint, o_custkey bigint"
    )
    lines = spark.createDataFrame(
        [(1, 5), (1, 5), (4, 5), (1, None), (1, 99)], "l_orderkey bigint, l_partkey bigint"
    )
    products = spark.createDataFrame([(5,)], "p_partkey bigint")
    accounts = spark.createDataFrame([(10,), (11,)], "c_custkey bigint")
    got = {r.check: r.failures for r in quality.referential_integrity(orders, lines, products, accounts).collect()}
    assert got == {
        "line_without_order": 1,
        "line_null_product": 1,
        "line_unknown_product": 1,
        "order_null_account": 1,
        "order_unknown_account": 1,
        "order_without_lines": 2,
        "account_without_orders": 1,
    }


def test_model_checks_count_failing_values(spark):
    tables = {
        "purchase_orders": spark.createDataFrame([(1,), (1,), (2,), (None,)], "o_orderkey bigint"),
        "products": spark.createDataFrame([(1,)], "p_partkey bigint"),
        "accounts": spark.createDataFrame([(1,), (2,)], "c_custkey bigint"),
        "order_lines": spark.createDataFrame(
            [(1, 1), (1, 1), (1, 1), (2, None), (None, 1)], "l_orderkey bigint, l_linenumber int"
        ),
    }
    got = {(r.table_name, r.test): (r.failures, r.status) for r in quality.run_model_checks(spark, tables).collect()}
    assert got[("purchase_orders", "unique")] == (1, "fail")
    assert got[("purchase_orders", "not_null")] == (1, "fail")
    assert got[("products", "unique")] == (0, "pass")
    assert got[("order_lines", "not_null")] == (1, "fail")
    assert got[("order_lines", "unique")] == (1, "fail")


def _shuffles(spark, df):
    """The exchanges in the plan of ``df`` when Spark doesn't know which tables are small."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_lines_stay_in_place_when_classified(spark, small_dir):
    i = Inputs(spark, small_dir)
    assert _shuffles(spark, quality.classify_lines(i.lines, i.orders, i.products)) == 0


def test_distinct_rows_shuffle_only_rows_with_copies(spark, monkeypatch):
    rows = [(1, "a", None), (1, "a", None), (1, "a ", None), (2, None, 0.0), (2, None, -0.0), (3, "b", 1.5), (3, "b", float("nan")), (3, "b", float("nan"))]
    df = spark.createDataFrame(rows, "`k.1` long, hash string, x double").repartition(3)
    expected = sorted(map(str, df.distinct().collect()))
    found = cleaning.distinct_rows(df.localCheckpoint())
    assert _shuffles(spark, found) == 1 and found.columns == df.columns  # the one of the rows that may have copies
    assert "Join LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()  # the others aren't compared
    assert sorted(map(str, found.collect())) == expected and len(expected) == 5
    monkeypatch.setattr(cleaning, "FEW_KEYS", 0)
    assert sorted(map(str, cleaning.distinct_rows(df).collect())) == expected
