"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT = 1000  # keys that hold more than one row in HOT are broadcast; there are fewer than HOT


def with_values(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """Join `values` (one row for each `key`) to `rows`.

    `size` says how many of the `total` rows have the key. Those of hot keys stay
    where they are, so they never meet in one task.
    """
    is_hot = F.col("size") * HOT > total
    hot, cold = values.where(is_hot).drop("size"), values.where(~is_hot).drop("size")
    marked = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    return marked.where("_hot").drop("_hot").unionByName(marked.where("_hot IS NULL").select(rows.columns).join(cold, key))
