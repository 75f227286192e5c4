"""Cleaning delivered rows: re-deliveries, corrections and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.dates import calendar_date, utc_date
from curata.operators.quality import FEW_KEYS
from curata.sources.storage import cut_lineage


def latest_versions(df: DataFrame, key: str | list[str], order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest on ``order_cols`` (in that order).

    Done as a grouped ``max`` over a struct whose leading fields are the
    ordering columns, so each map task pre-aggregates (sorted by key, without a
    window): a key delivered many times costs one partial row per task.
    Remaining ties are exact copies, so which one wins does not matter.
    """
    keys = [key] if isinstance(key, str) else key
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_cols + others]).select(*df.columns)


def dedupe_latest_orders(orders: DataFrame) -> DataFrame:
    """Latest delivered version of each order: greatest ``_ingested_at``, then ``_batch_id``."""
    return latest_versions(orders, "o_orderkey", ["_ingested_at", "_batch_id"])


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, text compared exactly).

    Hashes show which rows may have copies. As long as those are few, only they are
    compared in full, and all others stay where they are.
    """
    row = F.xxhash64(*[df[f"`{c}`"] for c in df.columns])
    repeated = cut_lineage(df.groupBy(row.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    if repeated.count() > FEW_KEYS:
        return df.distinct()
    single, others = (df.join(F.broadcast(repeated), row == repeated["hash"], how) for how in ("left_anti", "left_semi"))
    return single.union(others.distinct())


def late_arrivals(orders: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Order rows delivered more than ``threshold_days`` after their order date.

    The delay is the UTC calendar date of ``_ingested_at`` minus the order's
    calendar date; rows without an order date are left out.
    """
    delay = F.datediff(utc_date("_ingested_at"), calendar_date("o_orderdate"))
    return (
        orders.where(F.col("o_orderdate").isNotNull())
        .select(
            "o_orderkey",
            "o_custkey",
            calendar_date("o_orderdate").alias("o_orderdate"),
            "_ingested_at",
            "_batch_id",
            delay.cast("int").alias("delay_days"),
        )
        .where(F.col("delay_days") > threshold_days)
    )
