"""Summary reports over curated and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def counts_by(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Rows per value of ``col`` (compared exactly; NULL is one group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def top_counts(df: DataFrame, col: str, k: int = 10, count_name: str = "n") -> DataFrame:
    """The ``k`` largest groups of ``col``, by count then value (top-k, no full sort)."""
    return counts_by(df, col, count_name).orderBy(
        F.col(count_name).desc(), F.col(col).asc_nulls_first()
    ).limit(k)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def preview(df: DataFrame, order_cols: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in a repeatable order (top-k, no full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).limit(n)


def ranked_top(df: DataFrame, value_col: str, tie_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value_col`` (ties by ``tie_col``), with rank 1..k.

    The limit runs first (a bounded top-k per task, then one merge), so the
    rank window sees at most ``k`` rows.
    """
    top = df.where(F.col(value_col).isNotNull()).orderBy(
        F.col(value_col).desc(), F.col(tie_col).asc()
    ).limit(k)
    w = Window.orderBy(F.col(value_col).desc(), F.col(tie_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
