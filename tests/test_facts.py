"""Forecast backtests against the plain recursions, and histories rebuilt from small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curata.operators import demand, history
from curata.plans import demand as demand_plans
from curata.plans import facts
from curata.plans import history as history_plans


def _ses(series, alpha):
    level = series[0]
    for q in series[1:]:
        level = alpha * q + (1 - alpha) * level
    return level


def _croston(series, alpha):
    size = gap = last = None
    for day, q in enumerate(series, 1):
        if q > 0:
            size = q if size is None else alpha * q + (1 - alpha) * size
            gap = day if gap is None else alpha * (day - last) + (1 - alpha) * gap
            last = day
    return size / gap if size else 0.0


def test_backtest_equals_the_recursions(spark):
    start = dt.date(2024, 1, 1)
    series = {1: [3, 0, 0, 5, 0, 2, 0, 4, 0, 0], 2: [0] * 7 + [1, 2, 3], 3: [0] * 10, 4: [1] * 10}
    lines = [(p, dt.datetime.combine(start + dt.timedelta(days=k), dt.time()), q) for p, s in series.items() for k, q in enumerate(s) if q]
    lines = spark.createDataFrame(lines, "l_partkey long, l_shipdate timestamp_ntz, l_quantity int").withColumn("l_quantity", F.col("l_quantity").cast("decimal(15,2)"))
    products = spark.createDataFrame([(p,) for p in series], "p_partkey long")
    window = demand.CalendarWindow(start, start + dt.timedelta(days=9))
    rows = {r.partkey: r for r in demand.forecast_backtest(products, lines, window, holdout=3, alpha=0.3).collect()}
    assert rows.keys() == series.keys()
    for p, s in series.items():
        for name, forecast in (("ses", _ses(s[:7], 0.3)), ("croston", _croston(s[:7], 0.3))):
            assert rows[p][f"{name}_forecast"] == pytest.approx(forecast)
            assert rows[p][f"{name}_mse"] == pytest.approx(sum((q - forecast) ** 2 for q in s[7:]) / 3)
    assert rows[2].better == rows[3].better == "ses"
    assert demand.forecast_backtest(products, lines, window, holdout=10).isEmpty()


def test_backtest_covers_every_product(spark, small_dir):
    found = demand_plans.forecast_backtest(spark, small_dir)
    assert found.count() == spark.read.parquet(f"{small_dir}/products.parquet").count()


def test_return_to_earlier_values_opens_a_version(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, "O", at(1), 1), (1, "O", at(2), 2), (1, None, at(3), 3), (1, None, at(3), 3), (1, "O", at(4), 4), (1, "X", at(4), 5), (1, "O", at(5), 6)]
    deliveries = spark.createDataFrame(rows, "o_orderkey long, o_orderstatus string, _ingested_at timestamp, _batch_id long")
    found = history.from_deliveries(deliveries, "o_orderkey").orderBy("_start_ts").collect()
    assert [(r.o_orderstatus, r._start_ts.day, r._end_ts and r._end_ts.day, r.is_current) for r in found] == [("O", 1, 3, False), (None, 3, 4, False), ("X", 4, 5, False), ("O", 5, None, True)]


def test_second_repair_changes_nothing(spark, small_dir):
    once = history_plans.history_repair(spark, small_dir)
    assert history.repair(once, "c_custkey").exceptAll(once).isEmpty()


def test_facts_replace_the_earlier_table(spark, small_dir, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS facts_test")
    first = facts.sales_fact_job(spark, small_dir, "facts_test.sales", str(tmp_path)).count()
    assert facts.sales_fact_job(spark, small_dir, "facts_test.sales", str(tmp_path)).count() == first
    assert first == spark.read.parquet(f"{small_dir}/order_lines.parquet").select("l_orderkey", "l_linenumber").distinct().count()
