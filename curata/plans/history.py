"""History (type-2) jobs and reports over a data folder.

The merges here return the merged history without writing it; the loads in
``curata.plans.jobs`` publish it. Instants are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.metrics import fold_legacy_bucket
from curata.operators import customers, demand, history, reports
from curata.plans.inputs import DEFAULT_AS_OF, UTC, Inputs
from curata.sources import sinks
from curata.sources.storage import cut_lineage, join, new_name, new_run_dir

CUSTOMER_KEY = ["c_custkey"]
CUSTOMER_COMPARE = customers.CUSTOMER_COMPARE_COLUMNS
PRODUCT_KEY = ["partkey"]
PRODUCT_COMPARE = ["ADI", "cv2", "avg_qty", "demand_class"]

FEED_AS_OF = dt.datetime(2023, 6, 1, 2, 0, tzinfo=UTC)
REPORT_T1 = dt.datetime(2023, 1, 1, tzinfo=UTC)
REPORT_T2 = dt.datetime(2024, 1, 1, tzinfo=UTC)
AS_OF_T = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _customer_snapshot(i: Inputs) -> DataFrame:
    """Customer metrics, checkpointed once so key validation and merge share them."""
    return cut_lineage(customers.customer_metrics(i.orders, i.lines, i.accounts))


def scd2_initial_load(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open a new customer-metrics history from the current snapshot.

    The snapshot's keys are validated first (a NULL or repeated key fails the
    job and nothing is written); the history is written to a new table in a
    fresh folder, refusing to start over leftover files, and read back.
    """
    i = Inputs(spark, data_dir)
    opened = history.initial_load(_customer_snapshot(i), CUSTOMER_KEY, as_of)
    root = new_run_dir(spark, "customer_history")
    schema = new_name("curata_history")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    table = f"{schema}.customer_metrics_history"
    sinks.refuse_existing(spark, table, join(root, "table"))
    return sinks.publish_version(opened, table, join(root, "table"))


def scd2_merge_close_only(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stored customer history merged with the snapshot, closing only."""
    i = Inputs(spark, data_dir)
    return history.merge_close_only(i.customer_history, _customer_snapshot(i), CUSTOMER_KEY, CUSTOMER_COMPARE, as_of)


def scd2_merge_full(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stored customer history merged with the snapshot (completed merge)."""
    i = Inputs(spark, data_dir)
    return history.merge_full(i.customer_history, _customer_snapshot(i), CUSTOMER_KEY, CUSTOMER_COMPARE, as_of)


def scd2_change_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime = FEED_AS_OF) -> DataFrame:
    """Rows the customer-history load at ``as_of`` inserted and closed."""
    return history.change_feed(Inputs(spark, data_dir).customer_history, as_of)


SCD2_CHANGE_FEED_SQL = """
SELECT *, 'insert' AS _change_type FROM customer_metric_versions WHERE _start_ts = TIMESTAMPTZ '2023-06-01 02:00:00+00'
UNION ALL
SELECT c_custkey, avg_days_between_orders, purchase_freq_per_year, lifetime_value, interval_bucket,
       _start_ts, NULL, true, 'update_preimage'
FROM customer_metric_versions WHERE _end_ts = TIMESTAMPTZ '2023-06-01 02:00:00+00'
UNION ALL
SELECT *, 'update_postimage' FROM customer_metric_versions WHERE _end_ts = TIMESTAMPTZ '2023-06-01 02:00:00+00'
"""


def scd2_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions of the product demand history."""
    return history.current(Inputs(spark, data_dir).demand_history)


SCD2_CURRENT_VIEW_SQL = "SELECT * FROM demand_versions WHERE is_current"


def scd2_as_of(spark: SparkSession, data_dir: str, t: dt.datetime = AS_OF_T) -> DataFrame:
    """Customer-metric versions valid at instant ``t``."""
    return history.as_of(Inputs(spark, data_dir).customer_history, t)


SCD2_AS_OF_SQL = """
SELECT * FROM customer_metric_versions
WHERE _start_ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND (_end_ts IS NULL OR TIMESTAMPTZ '2024-01-01 00:00:00+00' < _end_ts)
"""


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys breaking the type-2 rules in both history tables."""
    i = Inputs(spark, data_dir)
    c = history.integrity_problems(i.customer_history, "c_custkey")
    p = history.integrity_problems(i.demand_history, "partkey")
    return (
        c.select(F.lit("customer_metric_versions").alias("table_name"), "*")
        .unionByName(p.select(F.lit("demand_versions").alias("table_name"), "*"))
        .select("table_name", "key", "problem", "rows")
    )


_INTEGRITY_ONE = """
per AS (
  SELECT {key} AS key, count(*) AS n, count(*) FILTER (WHERE is_current) AS cur,
         count(*) FILTER (WHERE (is_current AND _end_ts IS NOT NULL) OR (NOT is_current AND _end_ts IS NULL)) AS mm
  FROM {table} GROUP BY 1),
ovl AS (
  SELECT a.{key} AS key, count(DISTINCT a._start_ts) AS n
  FROM {table} a JOIN {table} b
    ON a.{key} = b.{key} AND a._start_ts <> b._start_ts
   AND greatest(a._start_ts, b._start_ts) < least(coalesce(a._end_ts, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                                                  coalesce(b._end_ts, TIMESTAMPTZ '9999-12-31 00:00:00+00'))
  GROUP BY 1)
SELECT '{table}' AS table_name, key, 'no_current' AS problem, n AS rows FROM per WHERE cur = 0
UNION ALL SELECT '{table}', key, 'many_current', cur FROM per WHERE cur > 1
UNION ALL SELECT '{table}', key, 'overlap', n FROM ovl
UNION ALL SELECT '{table}', key, 'flag_mismatch', mm FROM per WHERE mm > 0
"""

SCD2_INTEGRITY_CHECK_SQL = (
    "SELECT * FROM (WITH "
    + _INTEGRITY_ONE.format(key="c_custkey", table="customer_metric_versions")
    + ") UNION ALL SELECT * FROM (WITH "
    + _INTEGRITY_ONE.format(key="partkey", table="demand_versions")
    + ")"
)


def demand_class_transitions(
    spark: SparkSession, data_dir: str, t1: dt.datetime = REPORT_T1, t2: dt.datetime = REPORT_T2
) -> DataFrame:
    """Products per (class at t1, class at t2)."""
    t = history.transitions(Inputs(spark, data_dir).demand_history, "partkey", "demand_class", t1, t2)
    return t.select(
        F.col("from_value").alias("from_class"), F.col("to_value").alias("to_class"), F.col("n").alias("products")
    )


_STATE_AT = """
st AS (
  SELECT {key} AS key,
         arg_max({val}, _start_ts) FILTER (WHERE _start_ts <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
               AND (_end_ts IS NULL OR TIMESTAMPTZ '2023-01-01 00:00:00+00' < _end_ts)) AS a,
         arg_max({val}, _start_ts) FILTER (WHERE _start_ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
               AND (_end_ts IS NULL OR TIMESTAMPTZ '2024-01-01 00:00:00+00' < _end_ts)) AS b,
         count(*) FILTER (WHERE _start_ts <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
               AND (_end_ts IS NULL OR TIMESTAMPTZ '2023-01-01 00:00:00+00' < _end_ts)) AS na,
         count(*) FILTER (WHERE _start_ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
               AND (_end_ts IS NULL OR TIMESTAMPTZ '2024-01-01 00:00:00+00' < _end_ts)) AS nb
  FROM {table} GROUP BY 1)
"""

DEMAND_CLASS_TRANSITIONS_SQL = (
    "WITH "
    + _STATE_AT.format(key="partkey", val="demand_class", table="demand_versions")
    + "SELECT a AS from_class, b AS to_class, count(*) AS products FROM st WHERE na > 0 AND nb > 0 GROUP BY 1, 2"
)


def bucket_migration_matrix(
    spark: SparkSession, data_dir: str, t1: dt.datetime = REPORT_T1, t2: dt.datetime = REPORT_T2
) -> DataFrame:
    """Customers per (bucket at t1, bucket at t2), legacy labels folded in."""
    t = history.transitions(
        Inputs(spark, data_dir).customer_history, "c_custkey", "interval_bucket", t1, t2,
        value_map=fold_legacy_bucket,
    )
    return t.select(
        F.col("from_value").alias("from_bucket"), F.col("to_value").alias("to_bucket"), F.col("n").alias("customers")
    )


BUCKET_MIGRATION_MATRIX_SQL = (
    "WITH folded AS (SELECT c_custkey, _start_ts, _end_ts, "
    "CASE interval_bucket WHEN '<=30 days' THEN '≤30 days' WHEN '31-90 days' THEN '31‑90 days' "
    "WHEN '91-180 days' THEN '91‑180 days' ELSE interval_bucket END AS bucket FROM customer_metric_versions), "
    + _STATE_AT.format(key="c_custkey", val="bucket", table="folded")
    + "SELECT a AS from_bucket, b AS to_bucket, count(*) AS customers FROM st WHERE na > 0 AND nb > 0 GROUP BY 1, 2"
)


def demand_class_mix_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per demand class as the history stood at each load instant."""
    m = history.mix_by_load(Inputs(spark, data_dir).demand_history, "partkey", "demand_class")
    return m.select("load_ts", "demand_class", F.col("n").alias("products"))


DEMAND_CLASS_MIX_BY_LOAD_SQL = """
WITH inst AS (SELECT DISTINCT _start_ts AS load_ts FROM demand_versions),
valid AS (
  SELECT i.load_ts, v.partkey, arg_max(v.demand_class, v._start_ts) AS demand_class
  FROM inst i JOIN demand_versions v ON v._start_ts <= i.load_ts AND (v._end_ts IS NULL OR i.load_ts < v._end_ts)
  GROUP BY 1, 2)
SELECT load_ts, demand_class, count(*) AS products FROM valid GROUP BY 1, 2
"""


def customer_bucket_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest interval buckets over all customer-history rows."""
    return reports.top_counts(Inputs(spark, data_dir).customer_history, "interval_bucket", k)


CUSTOMER_BUCKET_REPORT_SQL = """
SELECT interval_bucket, count(*) AS n FROM customer_metric_versions
GROUP BY 1 ORDER BY n DESC, interval_bucket LIMIT 10
"""


def demand_classes_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct demand classes anywhere in the product demand history."""
    return reports.distinct_values(Inputs(spark, data_dir).demand_history, "demand_class")


DEMAND_CLASSES_PRESENT_SQL = "SELECT DISTINCT demand_class FROM demand_versions"


def history_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` rows of the product demand history by key and start."""
    return reports.preview(Inputs(spark, data_dir).demand_history, ["partkey", "_start_ts"], n)


HISTORY_PREVIEW_SQL = "SELECT * FROM demand_versions ORDER BY partkey, _start_ts LIMIT 100"


def view_publish(spark: SparkSession, data_dir: str, view: str | None = None) -> DataFrame:
    """Publish the current customer metrics as a view and read it back.

    The history is registered as an external table over its files and the view
    stores only the query, so reading it later shows the table's new rows.
    """
    schema = new_name("curata_views")
    sinks.ensure_schema(spark, schema, join(new_run_dir(spark, "views"), "_schema"))
    source = f"{schema}.customer_metric_versions"
    spark.sql(
        f"CREATE TABLE {sinks.quote(source)} USING parquet "
        f"LOCATION '{join(data_dir, 'customer_metric_versions.parquet')}'"
    )
    name = view or f"{schema}.current_customer_metrics"
    cols = ", ".join(customers.CUSTOMER_METRIC_COLUMNS)
    return sinks.publish_view(spark, name, f"SELECT {cols} FROM {sinks.quote(source)} WHERE is_current")


VIEW_PUBLISH_SQL = """
SELECT c_custkey, avg_days_between_orders, purchase_freq_per_year, lifetime_value, interval_bucket
FROM customer_metric_versions WHERE is_current
"""


# --------------------------------------------------------------------------
# SQL statements of the history loads
# --------------------------------------------------------------------------

def _same(cols: list[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def merge_full_sql(target: str, source: str, key: str, compare: list[str], as_of: str, name: str = "merged") -> str:
    """SQL (CTEs ending in ``name``) of the completed merge of relation ``source`` into ``target``."""
    cols = ", ".join([key, *compare])
    return f"""
{name}_cur AS (
  SELECT t.{key}, count(*) AS n_cur,
         count(*) FILTER (WHERE s.{key} IS NOT NULL AND {_same(compare, 't', 's')}) AS n_same
  FROM {target} t LEFT JOIN {source} s ON s.{key} = t.{key}
  WHERE t.is_current GROUP BY 1),
{name}_changed AS (
  SELECT s.{key} FROM {source} s LEFT JOIN {name}_cur c ON c.{key} = s.{key}
  WHERE NOT (coalesce(c.n_cur, 0) = 1 AND coalesce(c.n_same, 0) = 1)),
{name} AS (
  SELECT t.{cols.replace(', ', ', t.')}, t._start_ts,
         CASE WHEN t.is_current AND ch.{key} IS NOT NULL THEN {as_of} ELSE t._end_ts END AS _end_ts,
         CASE WHEN t.is_current AND ch.{key} IS NOT NULL THEN false ELSE t.is_current END AS is_current
  FROM {target} t LEFT JOIN {name}_changed ch ON ch.{key} = t.{key}
  UNION ALL
  SELECT s.{cols.replace(', ', ', s.')}, {as_of}, CAST(NULL AS TIMESTAMPTZ), true
  FROM {source} s JOIN {name}_changed ch ON ch.{key} = s.{key})
"""


def _customer_metrics_cte() -> str:
    from curata.plans.customers import _CUSTOMER_METRICS_CTE

    return _CUSTOMER_METRICS_CTE


_AS_OF_SQL = "TIMESTAMPTZ '2025-01-01 02:00:00+00'"
_CUSTOMER_COLS = ", ".join(customers.CUSTOMER_METRIC_COLUMNS)

SCD2_INITIAL_LOAD_SQL = f"""
WITH {_customer_metrics_cte()}
SELECT {_CUSTOMER_COLS}, {_AS_OF_SQL} AS _start_ts, CAST(NULL AS TIMESTAMPTZ) AS _end_ts, true AS is_current
FROM customer_metrics
"""

SCD2_MERGE_FULL_SQL = f"""
WITH {_customer_metrics_cte()},
src AS (SELECT {_CUSTOMER_COLS} FROM customer_metrics),
{merge_full_sql("customer_metric_versions", "src", "c_custkey", CUSTOMER_COMPARE, _AS_OF_SQL)}
SELECT * FROM merged
"""

_DIFFERS = " OR ".join(
    f"(t.{c} IS NOT NULL AND s.{c} IS NOT NULL AND t.{c} <> s.{c})" for c in CUSTOMER_COMPARE
)

SCD2_MERGE_CLOSE_ONLY_SQL = f"""
WITH {_customer_metrics_cte()},
src AS (SELECT {_CUSTOMER_COLS} FROM customer_metrics)
SELECT t.{_CUSTOMER_COLS.replace(', ', ', t.')}, t._start_ts,
       CASE WHEN t.is_current AND s.c_custkey IS NOT NULL AND ({_DIFFERS}) THEN {_AS_OF_SQL} ELSE t._end_ts END
         AS _end_ts,
       CASE WHEN t.is_current AND s.c_custkey IS NOT NULL AND ({_DIFFERS}) THEN false ELSE t.is_current END
         AS is_current
FROM customer_metric_versions t LEFT JOIN src s ON s.c_custkey = t.c_custkey
UNION ALL
SELECT s.*, {_AS_OF_SQL}, CAST(NULL AS TIMESTAMPTZ), true FROM src s
WHERE s.c_custkey NOT IN (SELECT c_custkey FROM customer_metric_versions)
"""


def order_header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers as they stood at any time, from all their deliveries."""
    return history.from_deliveries(Inputs(spark, data_dir).orders, "o_orderkey")


ORDER_HEADER_HISTORY_SQL = """
WITH d AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY o_orderkey, _ingested_at ORDER BY _batch_id DESC) = 1),
c AS (
  SELECT *, row(o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment) AS content FROM d),
n AS (
  SELECT * FROM c WINDOW w AS (PARTITION BY o_orderkey ORDER BY _ingested_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment,
       _ingested_at AS _start_ts, lead(_ingested_at) OVER w AS _end_ts, lead(_ingested_at) OVER w IS NULL AS is_current
FROM n WINDOW w AS (PARTITION BY o_orderkey ORDER BY _ingested_at)
"""


def history_repair(spark: SparkSession, data_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """The customer metrics history without overlaps, false flags and legacy labels, written as a table."""
    repaired = history.repair(Inputs(spark, data_dir).customer_history, "c_custkey")
    return sinks.publish_table(repaired.withColumn("interval_bucket", fold_legacy_bucket(F.col("interval_bucket"))), "customer_metrics_history", table, root)


HISTORY_REPAIR_SQL = """
WITH n AS (SELECT *, lead(_start_ts) OVER (PARTITION BY c_custkey ORDER BY _start_ts) AS following FROM customer_metric_versions),
e AS (SELECT *, CASE WHEN _end_ts IS NULL OR _end_ts > following THEN following ELSE _end_ts END AS ended FROM n)
SELECT c_custkey, avg_days_between_orders, purchase_freq_per_year, lifetime_value,
       CASE interval_bucket WHEN '<=30 days' THEN '≤30 days' WHEN '31-90 days' THEN '31‑90 days'
                            WHEN '91-180 days' THEN '91‑180 days' ELSE interval_bucket END AS interval_bucket,
       _start_ts, ended AS _end_ts, ended IS NULL AS is_current
FROM e
"""


def history_rollback_job(
    spark: SparkSession, data_dir: str, from_ts: dt.datetime = dt.datetime(2024, 1, 1, 2, 0, tzinfo=UTC), table: str | None = None, root: str | None = None
) -> DataFrame:
    """Undo every load of the customer metrics history made at ``from_ts`` or later.

    ``table`` is rolled back in place if it exists; until its new version is complete it
    shows the present one. Else the stored history is rolled back into a new table.
    """
    present = spark.table(table) if table and spark.catalog.tableExists(table) else Inputs(spark, data_dir).customer_history
    return sinks.publish_table(history.roll_back(present, from_ts), "customer_metrics_history", table, root)


HISTORY_ROLLBACK_SQL = """
SELECT * REPLACE (CASE WHEN _end_ts >= TIMESTAMPTZ '2024-01-01 02:00:00+00' THEN NULL ELSE _end_ts END AS _end_ts,
                  coalesce(_end_ts >= TIMESTAMPTZ '2024-01-01 02:00:00+00', false) OR is_current AS is_current)
FROM customer_metric_versions WHERE _start_ts < TIMESTAMPTZ '2024-01-01 02:00:00+00'
"""
