"""Estimates that trade exactness for bounded memory: quantiles, top-k, and distinct counts.

All are single grouped passes with mergeable partial states (quantile
summaries, partial sums), so a hot key or a large table
costs one small state per map task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_customers_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ordering customers per product, counted from distinct pairs.

    A product has few customers, so its pairs take less room than a sketch, and
    those of a popular product are spread over all tasks before they are counted.
    """
    pairs = lines.where(F.col("l_partkey").isNotNull()).select("l_orderkey", "l_partkey").join(
        orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"), "inner"
    )
    return pairs.select(F.col("l_partkey").alias("partkey"), "o_custkey").distinct().groupBy("partkey").agg(
        F.count("o_custkey").alias("est_customers")
    )


def quantile_cut_points(
    df: DataFrame, value_col: str, quantiles=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the non-NULL values: one row per ``q``.

    ``accuracy`` bounds the rank error by ``1 / accuracy`` of the count.
    """
    qs = list(quantiles)
    values = df.where(F.col(value_col).isNotNull()).agg(
        F.percentile_approx(value_col, qs, accuracy).alias("v")
    )
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.value").cast("double").alias("value"))


def top_by_total(df: DataFrame, key: str, value_col: str, k: int = 100) -> DataFrame:
    """The ``k`` keys with the largest summed value, ranked 1..k (ties by key).

    Sums are partial-aggregated per task, so a hot key costs one row per task;
    the top-k is taken without a global sort (per-task top-k, then a merge of
    k rows per task), and the rank window sees only those k rows.
    """
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value_col).alias("_total"))
    order = [F.col("_total").desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        F.col("_total").cast("double").alias("est_total"),
    )
