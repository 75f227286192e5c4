"""The physical plans have the shape the design relies on."""

from __future__ import annotations

import re

import pytest

from curata.plans import analytics, customers, demand, history, quality, tables

LAZY_PLANS = [
    demand.daily_part_qty, demand.part_daily_grid, demand.demand_stats, demand.product_metrics,
    demand.product_metrics_capped, demand.product_metrics_quarterly, demand.demand_forecast_ses,
    demand.croston_forecast, customers.order_gaps, customers.order_cadence, customers.order_net,
    customers.lifetime_value, customers.customer_metrics, customers.customer_metrics_by_segment,
    history.scd2_merge_full, history.scd2_merge_close_only, history.scd2_integrity_check,
    history.demand_class_mix_by_load, history.bucket_migration_matrix, quality.dedupe_latest_orders,
    quality.referential_integrity_report, quality.model_checks, tables.load_lines_typed,
    analytics.approx_distinct_customers_per_product, analytics.approx_top_products,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", LAZY_PLANS, ids=[p.__name__ for p in LAZY_PLANS])
def test_no_python_in_the_plan(spark, small_dir, plan):
    text = _plan(plan(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # A row frame from "n following" to the end is re-evaluated for every row.
    assert not re.search(r"RowFrame, -?\d+, unboundedfollowing", text)


def test_product_metrics_builds_no_grid_and_prunes_ship_dates(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = demand.product_metrics(spark, small_dir)
    text = _plan(df)
    assert "Generate" not in text
    assert "GreaterThanOrEqual(l_shipdate" in text and "LessThan(l_shipdate" in text
    assert "Subquery" not in text


def test_customer_metrics_needs_no_window(spark, small_dir):
    text = _plan(customers.customer_metrics(spark, small_dir))
    assert "Window" not in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = _plan(customers.customer_metrics(spark, small_dir))
    assert "l_comment" not in text and "o_comment" not in text and "c_address" not in text
