"""Product demand jobs over a data folder.

Each function takes a Spark session and a folder holding the Parquet tables
and returns a lazy DataFrame. ``*_SQL`` constants state the same results in
plain SQL over tables named like the files; the tests run them in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.metrics import DEFAULT_THRESHOLDS, DemandThresholds
from curata.operators import demand
from curata.plans.inputs import Inputs


def order_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last calendar date over all order headers."""
    return demand.order_date_bounds(Inputs(spark, data_dir).orders)


ORDER_DATE_BOUNDS_SQL = """
SELECT min(CAST(o_orderdate AS DATE)) AS min_day, max(CAST(o_orderdate AS DATE)) AS max_day
FROM purchase_orders
"""


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last order date."""
    return demand.calendar(spark, demand.full_window(Inputs(spark, data_dir).orders))


CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS cal_date
FROM (SELECT min(CAST(o_orderdate AS DATE)) lo, max(CAST(o_orderdate AS DATE)) hi FROM purchase_orders) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
"""


def calendar_capped(spark: SparkSession, data_dir: str, end_date: dt.date | None = None) -> DataFrame:
    """Every day from the first order date to ``end_date`` (default: 4 days later)."""
    return demand.calendar(spark, demand.capped_window(Inputs(spark, data_dir).orders, end_date))


CALENDAR_CAPPED_SQL = """
SELECT CAST(d AS DATE) AS cal_date
FROM (SELECT min(CAST(o_orderdate AS DATE)) lo FROM purchase_orders) b,
     generate_series(b.lo, b.lo + 4, INTERVAL 1 DAY) AS g(d)
"""


def daily_part_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped quantity per product and ship date, all lines counting."""
    return demand.daily_part_qty(Inputs(spark, data_dir).lines)


DAILY_PART_QTY_SQL = """
SELECT l_partkey, CAST(l_shipdate AS DATE) AS l_shipdate, CAST(sum(l_quantity) AS DECIMAL(25,2)) AS qty
FROM order_lines GROUP BY 1, 2
"""


def part_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled series: one row per product and calendar day."""
    i = Inputs(spark, data_dir)
    return demand.part_daily_grid(i.products, i.lines, demand.full_window(i.orders))


PART_DAILY_GRID_SQL = """
WITH b AS (SELECT min(CAST(o_orderdate AS DATE)) lo, max(CAST(o_orderdate AS DATE)) hi FROM purchase_orders),
cal AS (SELECT CAST(d AS DATE) AS d FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
daily AS (SELECT l_partkey, CAST(l_shipdate AS DATE) AS d, sum(l_quantity) AS q FROM order_lines GROUP BY 1, 2)
SELECT p.p_partkey AS partkey, cal.d AS date, CAST(coalesce(daily.q, 0) AS DECIMAL(25,2)) AS qty
FROM products p CROSS JOIN cal LEFT JOIN daily ON daily.l_partkey = p.p_partkey AND daily.d = cal.d
"""

# Exact moments of each product's daily series over a calendar [lo, hi]; the
# statistics follow from them in exact decimal arithmetic.
_MOMENTS_SQL = """
daily AS (
  SELECT l_partkey AS partkey, CAST(l_shipdate AS DATE) AS d, sum(l_quantity) AS q
  FROM order_lines, b
  WHERE l_partkey IS NOT NULL AND CAST(l_shipdate AS DATE) BETWEEN b.lo AND b.hi
  GROUP BY 1, 2),
m AS (SELECT partkey, count(*) FILTER (WHERE q > 0) AS z, sum(q) AS s1, sum(q * q) AS s2 FROM daily GROUP BY 1),
s AS (
  SELECT p.p_partkey AS partkey, CAST(datediff('day', b.lo, b.hi) + 1 AS BIGINT) AS n,
         coalesce(m.z, 0) AS z, coalesce(m.s1, 0) AS s1, coalesce(m.s2, 0) AS s2
  FROM products p CROSS JOIN b LEFT JOIN m ON m.partkey = p.p_partkey
  WHERE b.hi >= b.lo)
"""

_STATS_SELECT = """
  CASE WHEN z > 0 THEN CAST(n AS DOUBLE) / z END AS ADI,
  CASE WHEN s1 <> 0 AND n > 1
       THEN CAST(n * (n * s2 - s1 * s1) AS DOUBLE) / CAST((n - 1) * s1 * s1 AS DOUBLE) END AS cv2,
  CAST(s1 AS DOUBLE) / n AS avg_qty
"""

_CLASS_SQL = """
  CASE WHEN ADI < 51 AND cv2 <= 50 THEN 'Smooth'
       WHEN ADI >= 1.32 AND cv2 < 0.49 THEN 'Intermittent'
       WHEN ADI < 1.32 AND cv2 >= 0.49 THEN 'Erratic'
       ELSE 'Lumpy' END AS demand_class
"""

_FULL_BOUNDS = "b AS (SELECT min(CAST(o_orderdate AS DATE)) lo, max(CAST(o_orderdate AS DATE)) hi FROM purchase_orders)"
_CAPPED_BOUNDS = "b AS (SELECT min(CAST(o_orderdate AS DATE)) lo, min(CAST(o_orderdate AS DATE)) + 4 hi FROM purchase_orders)"


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: days, demand days, cv2 and mean of the zero-filled series."""
    i = Inputs(spark, data_dir)
    return demand.demand_stats(i.products, i.lines, demand.full_window(i.orders))


DEMAND_STATS_SQL = f"""
WITH {_FULL_BOUNDS}, {_MOMENTS_SQL}
SELECT partkey, n AS total_days, CAST(z AS BIGINT) AS nonzero_days,
  CASE WHEN s1 <> 0 AND n > 1
       THEN CAST(n * (n * s2 - s1 * s1) AS DOUBLE) / CAST((n - 1) * s1 * s1 AS DOUBLE) END AS cv2,
  CAST(s1 AS DOUBLE) / n AS avg_qty
FROM s
"""


def product_metrics(
    spark: SparkSession, data_dir: str, thresholds: DemandThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per product: ADI, cv2, avg_qty, demand class over the full order calendar."""
    i = Inputs(spark, data_dir)
    return demand.product_metrics(i.products, i.lines, demand.full_window(i.orders), thresholds)


PRODUCT_METRICS_SQL = f"""
WITH {_FULL_BOUNDS}, {_MOMENTS_SQL},
st AS (SELECT partkey, {_STATS_SELECT} FROM s)
SELECT partkey, ADI, cv2, avg_qty, {_CLASS_SQL} FROM st
"""


def product_metrics_capped(
    spark: SparkSession, data_dir: str, end_date: dt.date | None = None
) -> DataFrame:
    """Product metrics on a calendar cut at ``end_date`` (default: first order date + 4)."""
    i = Inputs(spark, data_dir)
    return demand.product_metrics(i.products, i.lines, demand.capped_window(i.orders, end_date))


PRODUCT_METRICS_CAPPED_SQL = f"""
WITH {_CAPPED_BOUNDS}, {_MOMENTS_SQL},
st AS (SELECT partkey, {_STATS_SELECT} FROM s)
SELECT partkey, ADI, cv2, avg_qty, {_CLASS_SQL} FROM st
"""


def product_metrics_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand metrics and class per product and calendar quarter."""
    i = Inputs(spark, data_dir)
    return demand.product_metrics_by_quarter(i.products, i.lines, demand.full_window(i.orders))


PRODUCT_METRICS_QUARTERLY_SQL = f"""
WITH {_FULL_BOUNDS},
q AS (
  SELECT CAST(qs AS DATE) AS quarter_start,
         greatest(CAST(qs AS DATE), b.lo) AS qlo,
         least(CAST(qs + INTERVAL 3 MONTH AS DATE) - 1, b.hi) AS qhi
  FROM b, generate_series(date_trunc('quarter', b.lo), date_trunc('quarter', b.hi), INTERVAL 3 MONTH) AS g(qs)),
daily AS (
  SELECT l_partkey AS partkey, CAST(l_shipdate AS DATE) AS d, sum(l_quantity) AS q
  FROM order_lines, b
  WHERE l_partkey IS NOT NULL AND CAST(l_shipdate AS DATE) BETWEEN b.lo AND b.hi
  GROUP BY 1, 2),
m AS (
  SELECT partkey, CAST(date_trunc('quarter', d) AS DATE) AS quarter_start,
         count(*) FILTER (WHERE q > 0) AS z, sum(q) AS s1, sum(q * q) AS s2
  FROM daily GROUP BY 1, 2),
s AS (
  SELECT q.quarter_start, p.p_partkey AS partkey, CAST(datediff('day', q.qlo, q.qhi) + 1 AS BIGINT) AS n,
         coalesce(m.z, 0) AS z, coalesce(m.s1, 0) AS s1, coalesce(m.s2, 0) AS s2
  FROM products p CROSS JOIN q
  LEFT JOIN m ON m.partkey = p.p_partkey AND m.quarter_start = q.quarter_start),
st AS (SELECT quarter_start, partkey, {_STATS_SELECT} FROM s)
SELECT quarter_start, partkey, ADI, cv2, avg_qty, {_CLASS_SQL} FROM st
"""


def demand_classify(
    spark: SparkSession, data_dir: str, thresholds: DemandThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Class of every stored (ADI, cv2) pair of the demand history, recomputed."""
    h = Inputs(spark, data_dir).demand_history
    return demand.classify(h.select("partkey", "_start_ts", "ADI", "cv2"), thresholds=thresholds).select(
        "partkey", "_start_ts", "demand_class"
    )


DEMAND_CLASSIFY_SQL = f"""
SELECT partkey, _start_ts, {_CLASS_SQL} FROM demand_versions
"""


def demand_class_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per product type and demand class."""
    i = Inputs(spark, data_dir)
    m = demand.product_metrics(i.products, i.lines, demand.full_window(i.orders), carry=("p_type",))
    return m.groupBy("p_type", "demand_class").agg(F.count(F.lit(1)).alias("products"))


DEMAND_CLASS_BY_PRODUCT_TYPE_SQL = f"""
WITH {_FULL_BOUNDS}, {_MOMENTS_SQL},
st AS (SELECT partkey, {_STATS_SELECT} FROM s),
c AS (SELECT partkey, {_CLASS_SQL} FROM st)
SELECT p.p_type, c.demand_class, count(*) AS products
FROM c JOIN products p ON p.p_partkey = c.partkey GROUP BY 1, 2
"""


def demand_forecast_ses(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Next-day demand per product by simple exponential smoothing."""
    i = Inputs(spark, data_dir)
    return demand.ses_forecast(i.products, i.lines, demand.full_window(i.orders), alpha)


def croston_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Per-day demand forecast per product by Croston's method."""
    i = Inputs(spark, data_dir)
    return demand.croston_forecast(i.products, i.lines, demand.full_window(i.orders), alpha)


def forecast_backtest(spark: SparkSession, data_dir: str, holdout: int = 90, alpha: float = 0.1) -> DataFrame:
    """Errors of both demand forecasts on the last ``holdout`` days, and the better one per product."""
    i = Inputs(spark, data_dir)
    return demand.forecast_backtest(i.products, i.lines, demand.full_window(i.orders), holdout, alpha)
