"""End-to-end jobs: landing, history loads and the curation run.

A history load validates the snapshot's keys, merges it into the target
history (or opens a new history), publishes the result as the table's next
version and keeps the load's change feed next to it. The snapshot is
checkpointed once in the shared checkpoint folder so validation and merge do
not recompute the metrics pipeline.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import customers, demand, history, quality
from curata.plans.history import CUSTOMER_COMPARE, CUSTOMER_KEY, PRODUCT_COMPARE, PRODUCT_KEY
from curata.plans.inputs import DEFAULT_AS_OF, UTC, Inputs
from curata.sources import landing, sinks
from curata.sources.storage import cut_lineage, join, new_name, new_run_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryTarget:
    """A history table: catalog name, folder of its versions, key and compared columns."""

    table: str
    root: str
    keys: list[str]
    compare: list[str]
    managed: bool = False
    validity: history.Validity = field(default_factory=history.Validity)


def _stamp(as_of: dt.datetime) -> str:
    return as_of.astimezone(UTC).strftime("%Y%m%dT%H%M%S.%f")


def load_history(
    spark: SparkSession,
    target: HistoryTarget,
    snapshot: DataFrame,
    as_of: dt.datetime,
    seed: DataFrame | None = None,
    mode: str = "full",
) -> DataFrame:
    """Load ``snapshot`` into ``target`` as one type-2 load at ``as_of``.

    If the table exists, the snapshot is merged into it; if not and ``seed``
    (an existing history) is given, it is merged into the seed; otherwise a
    new history is opened, refusing leftover files at the target folder.
    ``mode`` is ``"full"`` (completed merge) or ``"close_only"``.
    A failed load leaves the previous version of the table readable.
    """
    snap = cut_lineage(snapshot)
    history.validate_snapshot(snap, target.keys)
    merge = history.merge_full if mode == "full" else history.merge_close_only
    exists = spark.catalog.tableExists(target.table)
    if exists and (sinks.published_label(spark, target.table) is not None or not spark.table(target.table).isEmpty()):
        new = merge(spark.table(target.table), snap, target.keys, target.compare, as_of, target.validity, validate=False)
    elif seed is not None:
        new = merge(seed, snap, target.keys, target.compare, as_of, target.validity, validate=False)
    else:
        sinks.refuse_leftovers(spark, target.table, target.root)
        new = history.initial_load(snap, target.keys, as_of, target.validity, validate=False)
    if target.managed and not exists:
        sinks.create_managed(spark, target.table, new)
    published = sinks.publish_version(new, target.table, target.root)
    feed = history.change_feed(published, as_of, target.validity)
    feed.write.mode("overwrite").parquet(join(target.root, "_changes", f"as_of={_stamp(as_of)}"))
    return published


def read_change_feed(spark: SparkSession, target: HistoryTarget, as_of: dt.datetime) -> DataFrame:
    return spark.read.parquet(join(target.root, "_changes", f"as_of={_stamp(as_of)}"))


# --------------------------------------------------------------------------
# Product demand
# --------------------------------------------------------------------------

def _product_demand_load(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> tuple[HistoryTarget, DataFrame]:
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "product_demand")
    schema = new_name("curata_silver")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    target = HistoryTarget(f"{schema}.product_demand_history", join(root, "history"), PRODUCT_KEY, PRODUCT_COMPARE)
    snapshot = demand.product_metrics(i.products, i.lines, demand.full_window(i.orders))
    return target, load_history(spark, target, snapshot, as_of, seed=i.demand_history)


def product_demand_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product metrics over the full calendar merged into the demand history.

    The shipped ``demand_versions`` table is the history before this load; the
    result is written as a table with its files at an external path.
    """
    return _product_demand_load(spark, data_dir, as_of)[1]


def product_demand_change_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The change feed kept by a product demand load: rows it inserted and closed."""
    target, _ = _product_demand_load(spark, data_dir, as_of)
    return read_change_feed(spark, target, as_of)


def scd2_load_or_merge(
    spark: SparkSession,
    data_dir: str,
    as_of1: dt.datetime = DEFAULT_AS_OF,
    as_of2: dt.datetime = dt.datetime(2025, 2, 1, 2, 0, tzinfo=UTC),
) -> DataFrame:
    """Two product loads into a new history: 5-day calendar, then 120-day calendar."""
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "load_or_merge")
    schema = new_name("curata_silver")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    target = HistoryTarget(f"{schema}.product_demand_history", join(root, "history"), PRODUCT_KEY, PRODUCT_COMPARE)
    first = demand.product_metrics(i.products, i.lines, demand.capped_window(i.orders, days_after_start=4))
    load_history(spark, target, first, as_of1)
    second = demand.product_metrics(i.products, i.lines, demand.capped_window(i.orders, days_after_start=119))
    return load_history(spark, target, second, as_of2)


def silver_product_demand_job(
    spark: SparkSession,
    data_dir: str,
    end_date: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    bronze_schema: str | None = None,
    silver_schema: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """From bronze copies, capped-calendar product metrics loaded into a history.

    Lands the sources into a bronze schema first when ``bronze_schema`` is not
    given; the metrics read only the bronze tables.
    """
    root = root or new_run_dir(spark, "silver_product_demand")
    if bronze_schema is None:
        bronze_schema = new_name("curata_bronze")
        landing.land_tables(spark, data_dir, bronze_schema, join(root, "bronze"))
    silver_schema = silver_schema or new_name("curata_silver")
    sinks.ensure_schema(spark, silver_schema, join(root, "silver"))
    orders = spark.table(f"{bronze_schema}.purchase_orders")
    lines = spark.table(f"{bronze_schema}.order_lines")
    products = spark.table(f"{bronze_schema}.products")
    snapshot = demand.product_metrics(products, lines, demand.capped_window(orders, end_date))
    target = HistoryTarget(
        f"{silver_schema}.product_demand_history", join(root, "silver", "product_demand_history"),
        PRODUCT_KEY, PRODUCT_COMPARE,
    )
    return load_history(spark, target, snapshot, as_of)


# --------------------------------------------------------------------------
# Customer metrics
# --------------------------------------------------------------------------

def _customer_metrics_load(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> tuple[HistoryTarget, DataFrame]:
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "customer_metrics")
    schema = new_name("curata_silver")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    target = HistoryTarget(
        f"{schema}.customer_metrics_history", join(root, "_schema", "customer_metrics_history_versions"),
        CUSTOMER_KEY, CUSTOMER_COMPARE, managed=True,
    )
    snapshot = customers.customer_metrics(i.orders, i.lines, i.accounts)
    return target, load_history(spark, target, snapshot, as_of, seed=i.customer_history)


def customer_metrics_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer metrics merged into the customer history, kept as a managed table."""
    return _customer_metrics_load(spark, data_dir, as_of)[1]


def customer_metrics_change_feed(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The change feed kept by a customer metrics load: rows it inserted and closed."""
    target, _ = _customer_metrics_load(spark, data_dir, as_of)
    return read_change_feed(spark, target, as_of)


# --------------------------------------------------------------------------
# The curation run
# --------------------------------------------------------------------------

def bronze_landing(spark: SparkSession, data_dir: str, target_schema: str | None = None,
                   tables=landing.DEFAULT_LANDED) -> DataFrame:
    """Land the raw tables unchanged into a bronze schema; report their shapes."""
    root = new_run_dir(spark, "bronze")
    schema = target_schema or new_name("curata_bronze")
    landed = landing.land_tables(spark, data_dir, schema, root, tables)
    return landing.landing_report(spark, landed)


def bronze_append_batches(spark: SparkSession, data_dir: str, bronze_root: str | None = None) -> DataFrame:
    """Append delivery batches not yet in bronze, exactly once; report landed batches.

    Running it again over the same input appends nothing.
    """
    i = Inputs(spark, data_dir)
    root = bronze_root or new_run_dir(spark, "bronze_batches")
    reports = []
    for name, source in (("purchase_orders", i.orders), ("order_lines", i.lines)):
        path = join(root, name)
        landing.append_new_batches(spark, source, path)
        reports.append(landing.batch_counts(spark, path, name))
    return reports[0].unionByName(reports[1])


def curation_run(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    bronze_schema: str | None = None,
    silver_schema: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Land raw tables, load both histories, run the model checks; report tables written.

    Steps run in order and an exception stops the run. Model-check failures
    are written to the run folder and logged; they describe the raw data and
    do not undo the loads. With ``fail_on_error`` they end the run with
    ``ChecksFailed`` once the report is stored.
    """
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "curation_run")
    bronze_schema = bronze_schema or new_name("curata_bronze")
    silver_schema = silver_schema or new_name("curata_silver")
    landed = landing.land_tables(spark, data_dir, bronze_schema, join(root, "bronze"))
    sinks.ensure_schema(spark, silver_schema, join(root, "silver"))
    product_target = HistoryTarget(
        f"{silver_schema}.product_demand_history", join(root, "silver", "product_demand_history"),
        PRODUCT_KEY, PRODUCT_COMPARE,
    )
    products = load_history(
        spark, product_target,
        demand.product_metrics(i.products, i.lines, demand.full_window(i.orders)), as_of, seed=i.demand_history,
    )
    customer_target = HistoryTarget(
        f"{silver_schema}.customer_metrics_history", join(root, "silver", "customer_metrics_history_versions"),
        CUSTOMER_KEY, CUSTOMER_COMPARE, managed=True,
    )
    custs = load_history(
        spark, customer_target, customers.customer_metrics(i.orders, i.lines, i.accounts), as_of,
        seed=i.customer_history,
    )
    checks = quality.run_model_checks(
        spark, {"purchase_orders": i.orders, "order_lines": i.lines, "products": i.products, "accounts": i.accounts}
    )
    checks.write.mode("errorifexists").parquet(join(root, "model_checks"))
    failed = spark.read.parquet(join(root, "model_checks")).where(F.col("status") == "fail").count()
    if failed:
        log.warning("model checks: %d declared tests failed; see %s", failed, join(root, "model_checks"))
        if fail_on_error:
            quality.raise_on_failures(spark.read.parquet(join(root, "model_checks")))
    rows = [(f"bronze.{t.table_name}", t.row_count, None) for t in landed]
    for name, df in (("product_demand_history", products), ("customer_metrics_history", custs)):
        counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_current")).alias("c")).first()
        rows.append((name, counts["n"], counts["c"]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, current_rows bigint")


# --------------------------------------------------------------------------
# SQL statements of the jobs' results
# --------------------------------------------------------------------------

def _product_metrics_sql(bounds: str) -> str:
    from curata.plans.demand import _CLASS_SQL, _MOMENTS_SQL, _STATS_SELECT

    return f"""{bounds}, {_MOMENTS_SQL},
st AS (SELECT partkey, {_STATS_SELECT} FROM s),
pm AS (SELECT partkey, ADI, cv2, avg_qty, {_CLASS_SQL} FROM st)"""


def _bounds_sql(days_after_start: int | None) -> str:
    hi = "max(CAST(o_orderdate AS DATE))" if days_after_start is None else f"min(CAST(o_orderdate AS DATE)) + {days_after_start}"
    return f"b AS (SELECT min(CAST(o_orderdate AS DATE)) lo, {hi} hi FROM purchase_orders)"


_PRODUCT_COLS = "partkey, ADI, cv2, avg_qty, demand_class"
_AS_OF_1 = "TIMESTAMPTZ '2025-01-01 02:00:00+00'"
_AS_OF_2 = "TIMESTAMPTZ '2025-02-01 02:00:00+00'"


def _merge(target: str, source: str, key: str, compare: list[str], as_of: str) -> str:
    from curata.plans.history import merge_full_sql

    return merge_full_sql(target, source, key, compare, as_of)


PRODUCT_DEMAND_JOB_SQL = f"""
WITH {_product_metrics_sql(_bounds_sql(None))},
{_merge("demand_versions", "pm", "partkey", PRODUCT_COMPARE, _AS_OF_1)}
SELECT * FROM merged
"""

def _customer_metrics_job_sql() -> str:
    from curata.plans.history import SCD2_MERGE_FULL_SQL

    return SCD2_MERGE_FULL_SQL


CUSTOMER_METRICS_JOB_SQL = _customer_metrics_job_sql()

SILVER_PRODUCT_DEMAND_JOB_SQL = f"""
WITH {_product_metrics_sql(_bounds_sql(4))}
SELECT {_PRODUCT_COLS}, {_AS_OF_1} AS _start_ts, CAST(NULL AS TIMESTAMPTZ) AS _end_ts, true AS is_current FROM pm
"""

SCD2_LOAD_OR_MERGE_SQL = f"""
WITH {_product_metrics_sql(_bounds_sql(4))},
first_load AS (
  SELECT {_PRODUCT_COLS}, {_AS_OF_1} AS _start_ts, CAST(NULL AS TIMESTAMPTZ) AS _end_ts, true AS is_current FROM pm),
b2 AS (SELECT min(CAST(o_orderdate AS DATE)) lo, min(CAST(o_orderdate AS DATE)) + 119 hi FROM purchase_orders),
daily2 AS (
  SELECT l_partkey AS partkey, CAST(l_shipdate AS DATE) AS d, sum(l_quantity) AS q
  FROM order_lines, b2
  WHERE l_partkey IS NOT NULL AND CAST(l_shipdate AS DATE) BETWEEN b2.lo AND b2.hi
  GROUP BY 1, 2),
m2 AS (SELECT partkey, count(*) FILTER (WHERE q > 0) AS z, sum(q) AS s1, sum(q * q) AS s2 FROM daily2 GROUP BY 1),
s2 AS (
  SELECT p.p_partkey AS partkey, CAST(datediff('day', b2.lo, b2.hi) + 1 AS BIGINT) AS n,
         coalesce(m2.z, 0) AS z, coalesce(m2.s1, 0) AS s1, coalesce(m2.s2, 0) AS s2
  FROM products p CROSS JOIN b2 LEFT JOIN m2 ON m2.partkey = p.p_partkey WHERE b2.hi >= b2.lo),
st2 AS (
  SELECT partkey,
    CASE WHEN z > 0 THEN CAST(n AS DOUBLE) / z END AS ADI,
    CASE WHEN s1 <> 0 AND n > 1
         THEN CAST(n * (n * s2 - s1 * s1) AS DOUBLE) / CAST((n - 1) * s1 * s1 AS DOUBLE) END AS cv2,
    CAST(s1 AS DOUBLE) / n AS avg_qty
  FROM s2),
pm2 AS (
  SELECT partkey, ADI, cv2, avg_qty,
    CASE WHEN ADI < 51 AND cv2 <= 50 THEN 'Smooth'
         WHEN ADI >= 1.32 AND cv2 < 0.49 THEN 'Intermittent'
         WHEN ADI < 1.32 AND cv2 >= 0.49 THEN 'Erratic'
         ELSE 'Lumpy' END AS demand_class
  FROM st2),
{_merge("first_load", "pm2", "partkey", PRODUCT_COMPARE, _AS_OF_2)}
SELECT * FROM merged
"""

BRONZE_LANDING_SQL = """
SELECT 'purchase_orders' AS table_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count FROM purchase_orders
UNION ALL SELECT 'order_lines', count(*), 18 FROM order_lines
UNION ALL SELECT 'products', count(*), 9 FROM products
"""

BRONZE_APPEND_BATCHES_SQL = """
SELECT 'purchase_orders' AS table_name, _batch_id, count(*) AS row_count FROM purchase_orders GROUP BY 2
UNION ALL SELECT 'order_lines', _batch_id, count(*) FROM order_lines GROUP BY 2
"""


def _curation_run_sql() -> str:
    from curata.plans.history import _customer_metrics_cte, merge_full_sql

    customer_cols = ", ".join(customers.CUSTOMER_METRIC_COLUMNS)
    return f"""
WITH {_product_metrics_sql(_bounds_sql(None))},
{merge_full_sql("demand_versions", "pm", "partkey", PRODUCT_COMPARE, _AS_OF_1, "product_history")},
{_customer_metrics_cte()},
src AS (SELECT {customer_cols} FROM customer_metrics),
{merge_full_sql("customer_metric_versions", "src", "c_custkey", CUSTOMER_COMPARE, _AS_OF_1, "customer_history")}
SELECT 'bronze.purchase_orders' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS current_rows
FROM purchase_orders
UNION ALL SELECT 'bronze.order_lines', count(*), NULL FROM order_lines
UNION ALL SELECT 'bronze.products', count(*), NULL FROM products
UNION ALL SELECT 'product_demand_history', count(*), count(*) FILTER (WHERE is_current) FROM product_history
UNION ALL SELECT 'customer_metrics_history', count(*), count(*) FILTER (WHERE is_current) FROM customer_history
"""


CURATION_RUN_SQL = _curation_run_sql()


def _change_feed_sql(with_clause: str, relation: str, cols: str, as_of: str) -> str:
    return f"""
WITH {with_clause}
SELECT *, 'insert' AS _change_type FROM {relation} WHERE _start_ts = {as_of}
UNION ALL
SELECT {cols}, _start_ts, CAST(NULL AS TIMESTAMPTZ), true, 'update_preimage' FROM {relation} WHERE _end_ts = {as_of}
UNION ALL
SELECT *, 'update_postimage' FROM {relation} WHERE _end_ts = {as_of}
"""


def _job_with_clause(job_sql: str) -> str:
    body = job_sql.strip()
    return body[len("WITH"):body.rindex("SELECT * FROM merged")].strip()


PRODUCT_DEMAND_CHANGE_FEED_SQL = _change_feed_sql(
    _job_with_clause(PRODUCT_DEMAND_JOB_SQL), "merged", _PRODUCT_COLS, _AS_OF_1
)
CUSTOMER_METRICS_CHANGE_FEED_SQL = _change_feed_sql(
    _job_with_clause(CUSTOMER_METRICS_JOB_SQL), "merged", ", ".join(customers.CUSTOMER_METRIC_COLUMNS), _AS_OF_1
)
