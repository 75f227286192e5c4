"""Customer metric jobs over a data folder, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.operators import customers, reports
from curata.plans.inputs import Inputs


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with the customer's previous order date and the gap."""
    return customers.order_gaps(Inputs(spark, data_dir).orders)


ORDER_GAPS_SQL = """
SELECT o_custkey, d AS o_orderdate, prev_date, CAST(datediff('day', prev_date, d) AS INTEGER) AS interval_days
FROM (
  SELECT o_custkey, CAST(o_orderdate AS DATE) AS d,
         lag(CAST(o_orderdate AS DATE)) OVER (PARTITION BY o_custkey ORDER BY CAST(o_orderdate AS DATE) NULLS FIRST) AS prev_date
  FROM purchase_orders)
"""


def order_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: mean gap, first and last order, order count, purchases per year."""
    return customers.order_cadence(Inputs(spark, data_dir).orders)


# Frequency rounding: half away from zero on the shortest decimal form of the
# double, which is what casting through text and a wide decimal gives.
_FREQ_SQL = """
CASE WHEN datediff('day', first_order, last_order) > 0
     THEN CAST(round(CAST(CAST(order_count / (datediff('day', first_order, last_order) / 365.25) AS VARCHAR)
                          AS DECIMAL(38, 18)), 2) AS DOUBLE)
     ELSE 0.0 END
"""

_CADENCE_CTE = """
cad AS (
  SELECT o_custkey, min(CAST(o_orderdate AS DATE)) AS first_order, max(CAST(o_orderdate AS DATE)) AS last_order,
         count(*) AS order_count, count(o_orderdate) AS k
  FROM purchase_orders GROUP BY 1)
"""

ORDER_CADENCE_SQL = f"""
WITH {_CADENCE_CTE}
SELECT o_custkey,
       CASE WHEN k >= 2 THEN CAST(datediff('day', first_order, last_order) AS DOUBLE) / (k - 1) END AS avg_days_between_orders,
       first_order, last_order, CAST(order_count AS BIGINT) AS order_count,
       {_FREQ_SQL} AS purchase_freq_per_year
FROM cad
"""


def order_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net value of each order: price after discount summed over its lines."""
    return customers.order_net(Inputs(spark, data_dir).lines)


ORDER_NET_SQL = """
SELECT l_orderkey, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS order_net
FROM order_lines GROUP BY 1
"""


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the summed net value of all their orders that have lines."""
    i = Inputs(spark, data_dir)
    return customers.lifetime_value(i.orders, i.lines, i.accounts)


_NET_CTE = """
net AS (SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS order_net FROM order_lines GROUP BY 1)
"""

LIFETIME_VALUE_SQL = f"""
WITH {_NET_CTE}
SELECT a.c_custkey, CAST(sum(net.order_net) AS DOUBLE) AS lifetime_value
FROM purchase_orders o JOIN net ON net.l_orderkey = o.o_orderkey JOIN accounts a ON a.c_custkey = o.o_custkey
GROUP BY 1
"""


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with ordered lines: cadence, frequency, lifetime value, bucket."""
    i = Inputs(spark, data_dir)
    return customers.customer_metrics(i.orders, i.lines, i.accounts)


_CUSTOMER_METRICS_CTE = f"""
{_NET_CTE},
{_CADENCE_CTE},
ltv AS (
  SELECT a.c_custkey, sum(net.order_net) AS ltv
  FROM purchase_orders o JOIN net ON net.l_orderkey = o.o_orderkey JOIN accounts a ON a.c_custkey = o.o_custkey
  GROUP BY 1),
cm AS (
  SELECT ltv.c_custkey,
         CASE WHEN k >= 2 THEN CAST(datediff('day', first_order, last_order) AS DOUBLE) / (k - 1) END AS avg_days_between_orders,
         {_FREQ_SQL} AS purchase_freq_per_year,
         CAST(ltv.ltv AS DOUBLE) AS lifetime_value
  FROM ltv JOIN cad ON cad.o_custkey = ltv.c_custkey),
customer_metrics AS (
  SELECT *, CASE WHEN avg_days_between_orders <= 30 THEN '≤30 days'
                 WHEN avg_days_between_orders <= 90 THEN '31‑90 days'
                 WHEN avg_days_between_orders <= 180 THEN '91‑180 days'
                 ELSE '>180 days' END AS interval_bucket
  FROM cm)
"""

CUSTOMER_METRICS_SQL = f"""
WITH {_CUSTOMER_METRICS_CTE}
SELECT c_custkey, avg_days_between_orders, purchase_freq_per_year, lifetime_value, interval_bucket
FROM customer_metrics
"""


def customer_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean lifetime value and mean frequency per segment and nation."""
    i = Inputs(spark, data_dir)
    return customers.customer_metrics_by_segment(i.orders, i.lines, i.accounts)


CUSTOMER_METRICS_BY_SEGMENT_SQL = f"""
WITH {_CUSTOMER_METRICS_CTE}
SELECT coalesce(upper(trim(a.c_mktsegment, ' \t')), 'UNKNOWN') AS segment, a.c_nationkey,
       count(*) AS customers, avg(m.lifetime_value) AS avg_lifetime_value,
       avg(m.purchase_freq_per_year) AS avg_purchase_freq
FROM customer_metrics m JOIN accounts a ON a.c_custkey = m.c_custkey
GROUP BY 1, 2
"""


def top_customers_by_value(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ranked."""
    m = customer_metrics(spark, data_dir)
    return reports.ranked_top(m, "lifetime_value", "c_custkey", k).select(
        "rank", "c_custkey", "lifetime_value", "interval_bucket"
    )


TOP_CUSTOMERS_BY_VALUE_SQL = f"""
WITH {_CUSTOMER_METRICS_CTE}
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, c_custkey) AS INTEGER) AS rank,
       c_custkey, lifetime_value, interval_bucket
FROM customer_metrics WHERE lifetime_value IS NOT NULL
ORDER BY lifetime_value DESC, c_custkey LIMIT 100
"""
