"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from curata.plans import customers, demand, history, quality, streams

ZONE_SENSITIVE = [
    (quality.late_arrival_orders, quality.LATE_ARRIVAL_ORDERS_SQL),
    (history.scd2_as_of, history.SCD2_AS_OF_SQL),
    (history.scd2_change_feed, history.SCD2_CHANGE_FEED_SQL),
    (history.demand_class_mix_by_load, history.DEMAND_CLASS_MIX_BY_LOAD_SQL),
    (history.bucket_migration_matrix, history.BUCKET_MIGRATION_MATRIX_SQL),
    (history.scd2_merge_full, history.SCD2_MERGE_FULL_SQL),
    (customers.order_cadence, customers.ORDER_CADENCE_SQL),
    (demand.product_metrics, demand.PRODUCT_METRICS_SQL),
    (streams.stream_hourly_order_volume, streams.STREAM_HOURLY_ORDER_VOLUME_SQL),
]


@pytest.mark.parametrize("plan,sql", ZONE_SENSITIVE, ids=[p.__name__ for p, _ in ZONE_SENSITIVE])
def test_same_rows_in_other_zones(spark, small_dir, plan, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(plan(spark, small_dir), small_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
