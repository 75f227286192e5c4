"""Sales facts and what follows from them, with SQL statements of the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.dates import calendar_date
from curata.operators import cleaning, customers, demand, history, sales
from curata.plans import demand as demand_plans
from curata.plans.inputs import Inputs
from curata.sources import sinks

DELIVERY = ["_ingested_at", "_batch_id"]


def _latest_lines(i: Inputs, *columns: str) -> DataFrame:
    """Each line once, as last delivered. Lines are dealt by order, which joins with orders then reuse."""
    lines = i.lines.select("l_orderkey", "l_linenumber", *columns, *DELIVERY).repartition("l_orderkey")
    return cleaning.latest_versions(lines, ["l_orderkey", "l_linenumber"], DELIVERY)


def _latest_orders(i: Inputs) -> DataFrame:
    return cleaning.dedupe_latest_orders(i.orders.select("o_orderkey", "o_custkey", "o_orderdate", *DELIVERY))


def sales_facts(lines: DataFrame, orders: DataFrame, customer_history: DataFrame, demand_history: DataFrame) -> DataFrame:
    """Every line with its order, net value and the history versions valid on the order date.

    ``lines`` and ``orders`` hold each line and order once. Lines without an
    order, and orders or products without a valid version, keep NULLs.
    """
    orders = orders.select("o_orderkey", "o_custkey", calendar_date("o_orderdate").alias("order_date"))
    buyers = history.valid_on(orders, customer_history, "o_custkey", "order_date", "c_custkey", ["_start_ts", "interval_bucket"])
    orders = orders.join(buyers.withColumnRenamed("_start_ts", "customer_start_ts"), ["o_custkey", "order_date"], "left")
    sold = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    goods = history.valid_on(sold, demand_history, "l_partkey", "order_date", "partkey", ["_start_ts", "demand_class"])
    sold = sold.join(goods.withColumnRenamed("_start_ts", "product_start_ts"), ["l_partkey", "order_date"], "left")
    return sold.select(
        "l_orderkey", "l_linenumber", "o_custkey", "l_partkey", "order_date", "l_quantity", customers.line_net().cast("double").alias("net_value"),
        "customer_start_ts", "interval_bucket", "product_start_ts", "demand_class",
    )


def sales_fact_job(spark: SparkSession, data_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Write the fact table of all order lines, replacing an earlier one whole."""
    i = Inputs(spark, data_dir)
    lines = _latest_lines(i, "l_partkey", "l_quantity", "l_extendedprice", "l_discount")
    return sinks.publish_table(sales_facts(lines, _latest_orders(i), i.customer_history, i.demand_history), "sales_facts", table, root)


_LATEST_SQL = """
l AS (SELECT * FROM order_lines
      QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY _ingested_at DESC, _batch_id DESC) = 1),
o AS (SELECT *, CAST(o_orderdate AS DATE) AS order_date FROM purchase_orders
      QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY _ingested_at DESC, _batch_id DESC) = 1)
"""

SALES_FACTS_SQL = f"""
WITH {_LATEST_SQL},
f AS (SELECT l.*, o_custkey, order_date, CAST(CAST(order_date AS TIMESTAMP) AS TIMESTAMPTZ) AS t FROM l LEFT JOIN o ON o_orderkey = l_orderkey),
c AS (SELECT l_orderkey, l_linenumber, max(_start_ts) AS customer_start_ts, arg_max(interval_bucket, _start_ts) AS interval_bucket
      FROM (SELECT l_orderkey, l_linenumber, o_custkey, t FROM f) JOIN customer_metric_versions ON c_custkey = o_custkey AND _start_ts <= t AND (_end_ts IS NULL OR t < _end_ts) GROUP BY 1, 2),
p AS (SELECT l_orderkey, l_linenumber, max(_start_ts) AS product_start_ts, arg_max(demand_class, _start_ts) AS demand_class
      FROM (SELECT l_orderkey, l_linenumber, l_partkey, t FROM f) JOIN demand_versions ON partkey = l_partkey AND _start_ts <= t AND (_end_ts IS NULL OR t < _end_ts) GROUP BY 1, 2)
SELECT l_orderkey, l_linenumber, o_custkey, l_partkey, order_date, l_quantity, CAST(l_extendedprice * (1 - l_discount) AS DOUBLE) AS net_value,
       customer_start_ts, interval_bucket, product_start_ts, demand_class
FROM f LEFT JOIN c USING (l_orderkey, l_linenumber) LEFT JOIN p USING (l_orderkey, l_linenumber)
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each month of first order still order later, and what they spend."""
    i = Inputs(spark, data_dir)
    return customers.cohort_retention(_latest_orders(i), _latest_lines(i, "l_extendedprice", "l_discount"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_LATEST_SQL},
n AS (SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS net FROM l GROUP BY 1),
m AS (SELECT o_custkey, CAST(date_trunc('month', order_date) AS DATE) AS month, net FROM o LEFT JOIN n ON l_orderkey = o_orderkey
      WHERE o_custkey IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT o_custkey, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size, count(DISTINCT o_custkey) AS customers,
       count(*) AS orders, count(DISTINCT o_custkey) / cohort_size AS retention, coalesce(CAST(sum(net) AS DOUBLE), 0) AS net_value
FROM m JOIN f USING (o_custkey) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""


def sales_subtotals_job(spark: SparkSession, data_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Write the table of sales by month, nation and segment with all subtotals, replacing an earlier one whole."""
    i = Inputs(spark, data_dir)
    totals = sales.sales_subtotals(_latest_lines(i, "l_extendedprice", "l_discount"), _latest_orders(i), i.accounts, i.nations)
    return sinks.publish_table(totals, "sales_subtotals", table, root)


SALES_SUBTOTALS_SQL = f"""
WITH {_LATEST_SQL},
s AS (SELECT l_orderkey, o_custkey, CAST(date_trunc('month', order_date) AS DATE) AS month, n_name AS nation,
             upper(trim(c_mktsegment, ' ' || chr(9))) AS segment, coalesce(l_extendedprice * (1 - l_discount), 0) AS net
      FROM l LEFT JOIN o ON o_orderkey = l_orderkey LEFT JOIN accounts ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(nation) = 0 THEN 'nation' END,
                                 CASE WHEN grouping(segment) = 0 THEN 'segment' END), ''), 'all') AS level,
       month, nation, segment, CAST(sum(net) AS DOUBLE) AS net_value, count(DISTINCT l_orderkey) AS orders, count(DISTINCT o_custkey) AS customers
FROM s GROUP BY CUBE (month, nation, segment)
"""


def sales_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's sales was known as time passed."""
    i = Inputs(spark, data_dir)
    return sales.sales_completeness(i.lines, i.orders)


SALES_COMPLETENESS_SQL = f"""
WITH {_LATEST_SQL},
ls AS (SELECT l_orderkey, l_linenumber, min(_ingested_at) AS line_seen FROM order_lines GROUP BY 1, 2),
os AS (SELECT o_orderkey, min(_ingested_at) AS order_seen FROM purchase_orders GROUP BY 1),
k AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, coalesce(l_extendedprice * (1 - l_discount), 0) AS net,
             CAST(date_trunc('month', greatest(line_seen, order_seen)) AS DATE) AS known_month
      FROM l JOIN o ON o_orderkey = l_orderkey JOIN ls USING (l_orderkey, l_linenumber) JOIN os USING (o_orderkey) WHERE order_date IS NOT NULL),
m AS (SELECT order_month, CAST(datediff('month', order_month, known_month) AS INTEGER) AS months_later, count(*) AS lines, sum(net) AS added FROM k GROUP BY 1, 2),
r AS (SELECT *, sum(added) OVER (PARTITION BY order_month ORDER BY months_later) AS known, sum(added) OVER (PARTITION BY order_month) AS final FROM m)
SELECT order_month, months_later, lines, CAST(added AS DOUBLE) AS added_value, CAST(known AS DOUBLE) AS known_value,
       CASE WHEN final <> 0 THEN CAST(known AS DOUBLE) / CAST(final AS DOUBLE) END AS known_share
FROM r
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products classed by their share of sales, next to their demand class."""
    i = Inputs(spark, data_dir)
    classes = sales.abc_classes(i.products, _latest_lines(i, "l_partkey", "l_extendedprice", "l_discount"))
    metrics = demand.product_metrics(i.products, i.lines, demand.full_window(i.orders))
    return classes.join(metrics.select("partkey", "demand_class"), "partkey", "left")


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {_LATEST_SQL},
n AS (SELECT p_partkey AS partkey, coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS net FROM products LEFT JOIN l ON l_partkey = p_partkey GROUP BY 1),
v AS (SELECT net, sum(net * count(*)) OVER (ORDER BY net DESC) - net * count(*) AS above, sum(net * count(*)) OVER () AS total FROM n WHERE net > 0 GROUP BY net),
t AS (SELECT max(total) AS total FROM v),
c AS (SELECT partkey, net, CASE WHEN net > 0 THEN above ELSE t.total END AS above, t.total FROM n LEFT JOIN v USING (net) CROSS JOIN t)
SELECT partkey, CAST(net AS DOUBLE) AS net_value, CAST(above AS DOUBLE) / CAST(total AS DOUBLE) AS share_above,
       CASE WHEN net <= 0 THEN 'C' WHEN above < total * 0.8 THEN 'A' WHEN above < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class, demand_class
FROM c LEFT JOIN ({demand_plans.PRODUCT_METRICS_SQL.strip()}) USING (partkey)
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that are often ordered together."""
    return sales.bought_together(Inputs(spark, data_dir).lines)
