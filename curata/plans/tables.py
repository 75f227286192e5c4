"""Table input and output jobs: typed loads, sinks, shapes and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.functions.dates import calendar_date
from curata.operators import reports
from curata.plans.inputs import Inputs
from curata.sources import sinks, tables
from curata.sources.storage import join, new_name, new_run_dir


def load_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """purchase_orders checked against its declared schema, dates as calendar dates."""
    return tables.load_orders_typed(spark, data_dir)


LOAD_ORDERS_TYPED_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, CAST(o_orderdate AS DATE) AS o_orderdate,
       o_orderpriority, o_clerk, o_shippriority, o_comment, _ingested_at, _batch_id
FROM purchase_orders
"""


def load_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_lines checked against its declared schema, dates as calendar dates."""
    return tables.load_lines_typed(spark, data_dir)


LOAD_LINES_TYPED_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       l_returnflag, l_linestatus, CAST(l_shipdate AS DATE) AS l_shipdate, CAST(l_commitdate AS DATE) AS l_commitdate,
       CAST(l_receiptdate AS DATE) AS l_receiptdate, l_shipinstruct, l_shipmode, l_comment, _ingested_at, _batch_id
FROM order_lines
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of order_lines."""
    return reports.table_shape(Inputs(spark, data_dir).lines)


TABLE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(18 AS INTEGER) AS columns FROM order_lines"


def preview_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` order rows by order key and batch."""
    o = Inputs(spark, data_dir).orders.select(
        "o_orderkey", "o_custkey", calendar_date("o_orderdate").alias("o_orderdate"), "o_totalprice", "_batch_id"
    )
    return reports.preview(o, ["o_orderkey", "_batch_id"], n).drop("_batch_id")


PREVIEW_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, CAST(o_orderdate AS DATE) AS o_orderdate, o_totalprice
FROM purchase_orders ORDER BY o_orderkey, _batch_id LIMIT 10
"""


def sink_managed_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products to a managed table, overwrite it with accounts, read it back."""
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "managed_sink")
    schema = new_name("curata_sink")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    table = f"{schema}.result"
    sinks.overwrite_managed(i.products, table)
    return sinks.overwrite_managed(i.accounts, table)


SINK_MANAGED_OVERWRITE_SQL = "SELECT * FROM accounts"


def sink_external_path(
    spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None
) -> DataFrame:
    """Write products as a table whose files live at ``path``; read the path back."""
    root = new_run_dir(spark, "external_sink")
    if table is None:
        schema = new_name("curata_sink")
        sinks.ensure_schema(spark, schema, join(root, "_schema"))
        table = f"{schema}.products_external"
    path = path or join(root, "products")
    sinks.overwrite_external(Inputs(spark, data_dir).products, table, path)
    return spark.read.parquet(path)


SINK_EXTERNAL_PATH_SQL = "SELECT * FROM products"
