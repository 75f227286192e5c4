"""Estimates and segmentation over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import customers, estimates, segments
from curata.plans.inputs import Inputs


def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct customers that ordered each product."""
    i = Inputs(spark, data_dir)
    return estimates.distinct_customers_per_product(i.lines, i.orders)


def approx_lifetime_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cut points of customer lifetime value."""
    i = Inputs(spark, data_dir)
    m = customers.customer_metrics(i.orders, i.lines, i.accounts)
    return estimates.quantile_cut_points(m, "lifetime_value")


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` products with the largest total ordered quantity.

    Per-product totals are exact (partial sums are as cheap as a sketch here),
    so the estimate carries no error.
    """
    lines = Inputs(spark, data_dir).lines
    top = estimates.top_by_total(lines, "l_partkey", "l_quantity", k)
    return top.select("rank", F.col("l_partkey").alias("partkey"), F.col("est_total").alias("est_qty"))


APPROX_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(l_quantity) DESC, l_partkey) AS INTEGER) AS rank,
       l_partkey AS partkey, CAST(sum(l_quantity) AS DOUBLE) AS est_qty
FROM order_lines WHERE l_partkey IS NOT NULL GROUP BY l_partkey
ORDER BY sum(l_quantity) DESC, l_partkey LIMIT 100
"""


def customer_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Five customer segments by cadence, frequency and lifetime value."""
    i = Inputs(spark, data_dir)
    m = customers.customer_metrics(i.orders, i.lines, i.accounts)
    out, _ = segments.kmeans(segments.customer_features(m), k=k, seed=seed)
    return out
