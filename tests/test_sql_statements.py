"""Every query that has a SQL statement of its result gives the same rows as DuckDB.

Run on the smallest generated tables and on the ``odd`` tables, which carry
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from curata.plans import analytics, customers, demand, events, facts, history, jobs, quality, streams, tables

PAIRS = [
    (demand.order_date_bounds, demand.ORDER_DATE_BOUNDS_SQL),
    (demand.calendar, demand.CALENDAR_SQL),
    (demand.calendar_capped, demand.CALENDAR_CAPPED_SQL),
    (demand.daily_part_qty, demand.DAILY_PART_QTY_SQL),
    (demand.part_daily_grid, demand.PART_DAILY_GRID_SQL),
    (demand.demand_stats, demand.DEMAND_STATS_SQL),
    (demand.product_metrics, demand.PRODUCT_METRICS_SQL),
    (demand.product_metrics_capped, demand.PRODUCT_METRICS_CAPPED_SQL),
    (demand.product_metrics_quarterly, demand.PRODUCT_METRICS_QUARTERLY_SQL),
    (demand.demand_classify, demand.DEMAND_CLASSIFY_SQL),
    (demand.demand_class_by_product_type, demand.DEMAND_CLASS_BY_PRODUCT_TYPE_SQL),
    (customers.order_gaps, customers.ORDER_GAPS_SQL),
    (customers.order_cadence, customers.ORDER_CADENCE_SQL),
    (customers.order_net, customers.ORDER_NET_SQL),
    (customers.lifetime_value, customers.LIFETIME_VALUE_SQL),
    (customers.customer_metrics, customers.CUSTOMER_METRICS_SQL),
    (customers.customer_metrics_by_segment, customers.CUSTOMER_METRICS_BY_SEGMENT_SQL),
    (customers.top_customers_by_value, customers.TOP_CUSTOMERS_BY_VALUE_SQL),
    (history.scd2_change_feed, history.SCD2_CHANGE_FEED_SQL),
    (history.scd2_current_view, history.SCD2_CURRENT_VIEW_SQL),
    (history.scd2_as_of, history.SCD2_AS_OF_SQL),
    (history.scd2_integrity_check, history.SCD2_INTEGRITY_CHECK_SQL),
    (history.demand_class_transitions, history.DEMAND_CLASS_TRANSITIONS_SQL),
    (history.bucket_migration_matrix, history.BUCKET_MIGRATION_MATRIX_SQL),
    (history.demand_class_mix_by_load, history.DEMAND_CLASS_MIX_BY_LOAD_SQL),
    (history.customer_bucket_report, history.CUSTOMER_BUCKET_REPORT_SQL),
    (history.demand_classes_present, history.DEMAND_CLASSES_PRESENT_SQL),
    (history.history_preview, history.HISTORY_PREVIEW_SQL),
    (history.view_publish, history.VIEW_PUBLISH_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.model_checks, quality.MODEL_CHECKS_SQL),
    (quality.referential_integrity_report, quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (quality.late_arrival_orders, quality.LATE_ARRIVAL_ORDERS_SQL),
    (quality.dedupe_latest_orders, quality.DEDUPE_LATEST_ORDERS_SQL),
    (quality.distinct_order_lines, quality.DISTINCT_ORDER_LINES_SQL),
    (quality.quarantine_bad_lines, quality.QUARANTINE_BAD_LINES_SQL),
    (tables.load_orders_typed, tables.LOAD_ORDERS_TYPED_SQL),
    (tables.load_lines_typed, tables.LOAD_LINES_TYPED_SQL),
    (tables.table_shape, tables.TABLE_SHAPE_SQL),
    (tables.preview_orders, tables.PREVIEW_ORDERS_SQL),
    (tables.sink_managed_overwrite, tables.SINK_MANAGED_OVERWRITE_SQL),
    (tables.sink_external_path, tables.SINK_EXTERNAL_PATH_SQL),
    (analytics.approx_top_products, analytics.APPROX_TOP_PRODUCTS_SQL),
    (streams.stream_bronze_append, streams.STREAM_BRONZE_APPEND_SQL),
    (streams.stream_daily_demand, demand.DAILY_PART_QTY_SQL),
    (streams.stream_customer_spend, customers.LIFETIME_VALUE_SQL),
    (streams.stream_dedupe_orders, streams.STREAM_DEDUPE_ORDERS_SQL),
    (streams.stream_late_order_alerts, quality.LATE_ARRIVAL_ORDERS_SQL),
    (streams.stream_hourly_order_volume, streams.STREAM_HOURLY_ORDER_VOLUME_SQL),
    (streams.stream_product_metrics, demand.PRODUCT_METRICS_SQL),
    (history.scd2_initial_load, history.SCD2_INITIAL_LOAD_SQL),
    (history.scd2_merge_full, history.SCD2_MERGE_FULL_SQL),
    (history.scd2_merge_close_only, history.SCD2_MERGE_CLOSE_ONLY_SQL),
    (jobs.product_demand_job, jobs.PRODUCT_DEMAND_JOB_SQL),
    (jobs.customer_metrics_job, jobs.CUSTOMER_METRICS_JOB_SQL),
    (jobs.silver_product_demand_job, jobs.SILVER_PRODUCT_DEMAND_JOB_SQL),
    (jobs.scd2_load_or_merge, jobs.SCD2_LOAD_OR_MERGE_SQL),
    (jobs.bronze_landing, jobs.BRONZE_LANDING_SQL),
    (jobs.bronze_append_batches, jobs.BRONZE_APPEND_BATCHES_SQL),
    (jobs.curation_run, jobs.CURATION_RUN_SQL),
    (jobs.product_demand_change_feed, jobs.PRODUCT_DEMAND_CHANGE_FEED_SQL),
    (jobs.customer_metrics_change_feed, jobs.CUSTOMER_METRICS_CHANGE_FEED_SQL),
    (facts.sales_fact_job, facts.SALES_FACTS_SQL),
    (facts.customer_cohort_retention, facts.CUSTOMER_COHORT_RETENTION_SQL),
    (history.order_header_history, history.ORDER_HEADER_HISTORY_SQL),
    (history.history_repair, history.HISTORY_REPAIR_SQL),
    (history.history_rollback_job, history.HISTORY_ROLLBACK_SQL),
    (facts.sales_subtotals_job, facts.SALES_SUBTOTALS_SQL),
    (facts.sales_completeness_report, facts.SALES_COMPLETENESS_SQL),
    (facts.product_abc_classes, facts.PRODUCT_ABC_CLASSES_SQL),
    (events.user_funnel, events.USER_FUNNEL_SQL),
    (streams.stream_user_sessions, streams.STREAM_USER_SESSIONS_SQL),
]

ORDERED = {"history_preview", "preview_orders", "customer_bucket_report", "top_customers_by_value", "approx_top_products"}


@pytest.mark.parametrize("plan,sql", PAIRS, ids=[p.__name__ for p, _ in PAIRS])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(plan(spark, data_dir), data_dir, sql, rel=1e-12, ordered=plan.__name__ in ORDERED)
