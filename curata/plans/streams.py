"""Streaming jobs over a folder of delivered files.

Each job reads the folder's delivery files as streams, runs until the
available input is consumed and returns its durable result. Checkpoints and
results live in a fresh folder under the shared work root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.plans.history import CUSTOMER_COMPARE, CUSTOMER_KEY
from curata.plans.inputs import Inputs
from curata.plans.jobs import HistoryTarget, load_history
from curata.sources import sinks
from curata.sources.storage import join, new_name, new_run_dir
from curata.streaming import jobs


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines appended to bronze from a stream, exactly once."""
    return jobs.bronze_append_stream(spark, data_dir, new_run_dir(spark, "stream_bronze"))


STREAM_BRONZE_APPEND_SQL = "SELECT * FROM order_lines"


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shipped quantity per product, maintained from the line stream."""
    return jobs.daily_demand_stream(spark, data_dir, new_run_dir(spark, "stream_daily_demand"))


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per customer, maintained from header and line streams."""
    accounts = Inputs(spark, data_dir).accounts
    return jobs.customer_spend_stream(spark, data_dir, accounts, new_run_dir(spark, "stream_customer_spend"))


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order header deliveries passed through once each."""
    return jobs.dedupe_orders_stream(spark, data_dir, new_run_dir(spark, "stream_dedupe_orders"))


STREAM_DEDUPE_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY o_orderkey, _batch_id) AS rn FROM purchase_orders) WHERE rn = 1
"""


def stream_late_order_alerts(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    """One alert per order header delivered long after its order date."""
    return jobs.late_order_alerts_stream(
        spark, data_dir, new_run_dir(spark, "stream_late_orders"), threshold_days
    )


def stream_hourly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and value per hour of arrival, as a maintained aggregate."""
    return jobs.hourly_order_volume_stream(spark, data_dir, new_run_dir(spark, "stream_hourly_volume"))


STREAM_HOURLY_ORDER_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, _ingested_at) AS window_start, count(*) AS orders,
       CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS total_value
FROM purchase_orders GROUP BY 1
"""


def stream_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product demand metrics maintained from header and line streams."""
    products = Inputs(spark, data_dir).products
    return jobs.product_metrics_stream(spark, data_dir, products, new_run_dir(spark, "stream_product_metrics"))


def stream_scd2_microbatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch's recomputed customer metrics merged into the history as a load.

    The shipped customer history is the starting point; every micro-batch
    becomes one completed type-2 load of the customers it touches.
    """
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "stream_scd2")
    schema = new_name("curata_silver")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    target = HistoryTarget(
        f"{schema}.customer_metrics_history", join(root, "history"), CUSTOMER_KEY, CUSTOMER_COMPARE
    )
    seed = i.customer_history
    latest = seed.agg(F.max(F.unix_micros(F.greatest("_start_ts", "_end_ts")))).first()[0]
    floor = None
    if latest is not None:
        floor = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(latest))).isoformat()

    def merge_load(snapshot, as_of):
        load_history(spark, target, snapshot, as_of, seed=seed)

    out = jobs.scd2_microbatch_stream(spark, data_dir, i.accounts, target.table, join(root, "stream"), merge_load, floor)
    return out if out is not None else seed


def stream_user_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's events grouped into visits, which close after 30 quiet minutes."""
    return jobs.user_visits_stream(spark, data_dir, new_run_dir(spark, "stream_user_sessions"), gap).all()


STREAM_USER_SESSIONS_SQL = """
WITH e AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTES, true) AS opens
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events FROM v GROUP BY user_id, visit
"""
