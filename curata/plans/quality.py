"""Cleaning and data-quality jobs over a data folder, with SQL statements of their results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import cleaning, quality
from curata.plans.inputs import Inputs
from curata.sources import sinks
from curata.sources.storage import join, new_name, new_run_dir

log = logging.getLogger(__name__)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (l_orderkey, l_linenumber) values of order_lines with their counts."""
    return quality.unique_failures(Inputs(spark, data_dir).lines, ["l_orderkey", "l_linenumber"])


CHECK_UNIQUE_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS n_records FROM order_lines
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows without a customer key."""
    return quality.not_null_failures(
        Inputs(spark, data_dir).orders, "o_custkey", ["o_orderkey", "o_custkey", "o_orderdate", "_batch_id"]
    )


CHECK_NOT_NULL_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, _batch_id FROM purchase_orders WHERE o_custkey IS NULL
"""


def model_checks(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """The declared unique and not-null tests on the raw tables' keys, one row per test.

    All tests are evaluated and reported. Failures are signalled: logged as a
    warning, and raised as ``ChecksFailed`` when ``fail_on_error`` is set (as
    a scheduler that must stop the run would call it). The report has one row
    per declared test, so it is returned from its collected rows.
    """
    i = Inputs(spark, data_dir)
    report = quality.run_model_checks(
        spark,
        {"purchase_orders": i.orders, "order_lines": i.lines, "products": i.products, "accounts": i.accounts},
    )
    rows = report.collect()
    failed = [r for r in rows if r.status == "fail"]
    if failed:
        log.warning("model checks failed: %s", ", ".join(f"{r.test}({r.table_name}.{r.column_name})" for r in failed))
        if fail_on_error:
            quality.raise_on_failures(spark.createDataFrame(rows, report.schema))
    return spark.createDataFrame(rows, report.schema)


def _model_check_sql() -> str:
    parts = []
    for t in quality.MODEL_TESTS:
        cols = list(t.columns)
        if t.test == "not_null":
            cond = " OR ".join(f"{c} IS NULL" for c in cols)
            fail = f"(SELECT count(*) FROM {t.table} WHERE {cond})"
        else:
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            fail = (
                f"(SELECT count(*) FROM (SELECT {', '.join(cols)} FROM {t.table} WHERE {nn} "
                f"GROUP BY {', '.join(cols)} HAVING count(*) > 1))"
            )
        parts.append(
            f"SELECT '{t.table}' AS table_name, '{','.join(cols)}' AS column_name, '{t.test}' AS test, "
            f"CAST({fail} AS BIGINT) AS failures"
        )
    body = " UNION ALL ".join(parts)
    return f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})"


MODEL_CHECKS_SQL = _model_check_sql()


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of broken references between lines, orders, products and accounts."""
    i = Inputs(spark, data_dir)
    return quality.referential_integrity(i.orders, i.lines, i.products, i.accounts)


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'line_without_order' AS "check", count(*) AS failures FROM order_lines l
 WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.o_orderkey = l.l_orderkey)
UNION ALL SELECT 'line_null_product', count(*) FROM order_lines WHERE l_partkey IS NULL
UNION ALL SELECT 'line_unknown_product', count(*) FROM order_lines l
 WHERE l_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.p_partkey = l.l_partkey)
UNION ALL SELECT 'order_null_account', count(*) FROM purchase_orders WHERE o_custkey IS NULL
UNION ALL SELECT 'order_unknown_account', count(*) FROM purchase_orders o
 WHERE o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.c_custkey = o.o_custkey)
UNION ALL SELECT 'order_without_lines', count(DISTINCT o_orderkey) FROM purchase_orders o
 WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.l_orderkey = o.o_orderkey)
UNION ALL SELECT 'account_without_orders', count(*) FROM accounts a
 WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.o_custkey = a.c_custkey)
"""


def late_arrival_orders(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    """Order rows delivered more than ``threshold_days`` after their order date."""
    return cleaning.late_arrivals(Inputs(spark, data_dir).orders, threshold_days)


LATE_ARRIVAL_ORDERS_SQL = """
SELECT * FROM (
  SELECT o_orderkey, o_custkey, CAST(o_orderdate AS DATE) AS o_orderdate, _ingested_at, _batch_id,
         CAST(datediff('day', CAST(o_orderdate AS DATE), CAST(timezone('UTC', _ingested_at) AS DATE)) AS INTEGER) AS delay_days
  FROM purchase_orders WHERE o_orderdate IS NOT NULL)
WHERE delay_days > 30
"""


def dedupe_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each order header."""
    return cleaning.dedupe_latest_orders(Inputs(spark, data_dir).orders)


DEDUPE_LATEST_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY _ingested_at DESC, _batch_id DESC) AS rn
  FROM purchase_orders) WHERE rn = 1
"""


def distinct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct order line."""
    return cleaning.distinct_rows(Inputs(spark, data_dir).lines)


DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"


def _split_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write order lines as two tables, clean and quarantined, and return both.

    A line goes to the quarantine if it has a reason, else to the clean table;
    both tables exist with their columns even when one side is empty.
    """
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "quarantine")
    classified = quality.classify_lines(i.lines, i.orders, i.products)
    schema = new_name("curata_quality")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    clean, bad = classified.where("reason IS NULL").drop("reason"), classified.where("reason IS NOT NULL")
    for side, name in ((clean, "clean_lines"), (bad, "quarantined_lines")):
        side.write.mode("errorifexists").option("path", join(root, name)).saveAsTable(f"{schema}.{name}", format="parquet")
    return spark.table(f"{schema}.clean_lines"), spark.table(f"{schema}.quarantined_lines")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined side of the split: lines that the metrics can't use, with the first reason."""
    return quality.quarantine_columns(_split_lines(spark, data_dir)[1])


def quarantine_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean side of the split: order lines that the demand and spend metrics can use, unchanged."""
    return _split_lines(spark, data_dir)[0].select(Inputs(spark, data_dir).lines.columns)


QUARANTINE_CLEAN_LINES_SQL = """
SELECT * FROM order_lines l
WHERE l_shipdate IS NOT NULL AND l_discount IS NOT NULL AND l_quantity > 0
  AND EXISTS (SELECT 1 FROM purchase_orders o WHERE o.o_orderkey = l.l_orderkey)
  AND EXISTS (SELECT 1 FROM products p WHERE p.p_partkey = l.l_partkey)
"""

QUARANTINE_BAD_LINES_SQL = """
SELECT * FROM (
  SELECT l_orderkey, l_linenumber, l_partkey, _batch_id,
    CASE WHEN l_partkey IS NULL THEN 'null_partkey'
         WHEN NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.o_orderkey = l.l_orderkey) THEN 'unknown_order'
         WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.p_partkey = l.l_partkey) THEN 'unknown_product'
         WHEN l_shipdate IS NULL THEN 'null_shipdate'
         WHEN l_discount IS NULL THEN 'null_discount'
         WHEN l_quantity <= 0 THEN 'nonpositive_quantity' END AS reason
  FROM order_lines l) WHERE reason IS NOT NULL
"""
