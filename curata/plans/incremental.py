"""Incremental and replayed customer-metric jobs.

``customer_metrics_incremental`` keeps per-customer aggregate state between
runs and, after new delivery batches, recomputes only the customers they
touch. ``history_backfill_monthly`` rebuilds the customer history by
replaying one type-2 load per month, resuming after a stop at the first month
not yet loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curata.functions.dates import calendar_date
from curata.operators import customers, history
from curata.plans.history import CUSTOMER_COMPARE, CUSTOMER_KEY
from curata.plans.inputs import Inputs
from curata.sources import sinks
from curata.sources.storage import cut_lineage, join, new_name, new_run_dir, read_marker, write_marker


# --------------------------------------------------------------------------
# Incremental refresh
# --------------------------------------------------------------------------

class CustomerState:
    """Per-customer aggregate state kept in a folder, one version per refresh.

    ``_state/CURRENT`` names the published version and the last batch id it
    includes; a refresh writes a new version folder and then replaces the
    marker, so a stop at any point leaves the previous state in force.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.marker = join(root, "CURRENT")

    def current(self) -> tuple[DataFrame, int] | None:
        text = read_marker(self.spark, self.marker)
        if not text:
            return None
        folder, last_batch = text.strip().split("\t")
        return self.spark.read.parquet(join(self.root, folder)), int(last_batch)

    def publish(self, state: DataFrame, last_batch: int) -> DataFrame:
        folder = sinks.version_dir("").strip("/")
        state.write.mode("errorifexists").parquet(join(self.root, folder))
        write_marker(self.spark, self.marker, f"{folder}\t{last_batch}")
        return self.spark.read.parquet(join(self.root, folder))


def refresh_customer_state(
    spark: SparkSession, state: CustomerState, orders: DataFrame, lines: DataFrame, up_to_batch: int
) -> DataFrame:
    """Bring the state up to ``up_to_batch``: initial build or touched-customer refresh."""
    orders_in = orders.where(F.col("_batch_id") <= up_to_batch)
    lines_in = lines.where(F.col("_batch_id") <= up_to_batch)
    found = state.current()
    if found is None:
        return state.publish(customers.customer_aggregates(orders_in, lines_in), up_to_batch)
    prev, last = found
    if up_to_batch <= last:
        return prev
    orders_new = orders_in.where(F.col("_batch_id") > last)
    lines_new = lines_in.where(F.col("_batch_id") > last)
    refreshed = customers.refresh_aggregates(prev, orders_in, lines_in, orders_new, lines_new)
    return state.publish(refreshed, up_to_batch)


def customer_metrics_incremental(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Customer metrics built up to batch ``cut``, then refreshed with all later batches.

    ``cut`` defaults to the median delivery batch of the order headers. The
    result equals ``customer_metrics`` over all rows whatever the cut.
    """
    i = Inputs(spark, data_dir)
    orders, lines = i.orders, i.lines
    if cut is None:
        cut = int(orders.agg(F.percentile_approx("_batch_id", 0.5)).first()[0] or 0)
    last = orders.select("_batch_id").unionByName(lines.select("_batch_id")).agg(F.max("_batch_id")).first()[0]
    state = CustomerState(spark, new_run_dir(spark, "customer_state"))
    refresh_customer_state(spark, state, orders, lines, cut)
    final = refresh_customer_state(spark, state, orders, lines, max(int(last or 0), cut))
    return customers.metrics_from_aggregates(final, i.accounts)


# --------------------------------------------------------------------------
# Monthly backfill
# --------------------------------------------------------------------------

def _month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    months, m = [], dt.date(first.year, first.month, 1)
    while m <= last:
        months.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return months


def _next_month(m: dt.date) -> dt.date:
    return dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)


def monthly_cumulative_aggregates(orders: DataFrame, lines: DataFrame, first_month: dt.date | None = None) -> DataFrame:
    """Per customer and month with orders: the aggregates of all its dated rows up to that month.

    Rows from before ``first_month`` count as that month's.

    Rows are aggregated per (customer, month) first, then accumulated with a
    window over each customer's months (at most one row per month, however
    many orders the customer has).
    """
    month = F.greatest(F.trunc(calendar_date("o_orderdate"), "month"), F.lit(first_month).cast("date"))  # skips a NULL
    dated = orders.where(F.col("o_orderdate").isNotNull()).withColumn("_month", month)
    nets = customers.order_net_exact(lines).withColumn("_has_lines", F.lit(True))
    joined = dated.select("o_orderkey", "o_custkey", "o_orderdate", "_month").join(
        nets, F.col("o_orderkey") == F.col("l_orderkey"), "left"
    )
    monthly = joined.where(F.col("o_custkey").isNotNull()).groupBy("o_custkey", "_month").agg(
        *customers.cadence_aggregates(),
        F.sum("order_net").alias("ltv_exact"),
        F.max("_has_lines").alias("has_lines"),
    )
    upto = Window.partitionBy("o_custkey").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "o_custkey",
        "_month",
        F.min("first_order").over(upto).alias("first_order"),
        F.max("last_order").over(upto).alias("last_order"),
        F.sum("order_count").over(upto).alias("order_count"),
        F.sum("dated_rows").over(upto).alias("dated_rows"),
        F.sum("ltv_exact").over(upto).alias("ltv_exact"),
        F.max("has_lines").over(upto).alias("has_lines"),
    )


def monthly_snapshots(cumulative: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshot rows of every month-end load, tagged with the load instant.

    A customer's row for month ``M`` exists when it has orders in ``M`` (only
    then can its metrics change) and qualifies (an account and ordered lines);
    the load instant is the first day of the next month, 00:00 UTC.
    """
    next_month = F.unix_date(F.add_months(F.col("_month"), 1)).cast("long")
    tagged = cumulative.withColumn("_load_ts", F.timestamp_micros(next_month * F.lit(86_400_000_000)))
    return customers.metrics_from_aggregates(tagged, accounts, carry=("_month", "_load_ts"))


def backfill_monthly(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    table: str,
    root: str,
    first_month: dt.date,
    last_month: dt.date,
    months_per_step: int = 12,
) -> DataFrame:
    """Replay one customer-history load per month, in date order, resuming after a stop.

    The snapshot of month ``M`` uses the order rows dated up to the end of
    ``M``; its load instant is the first day of the next month. Months are
    applied in steps of ``months_per_step``: each step folds its months' loads
    into the history in instant order (``history.fold_loads``) and publishes the
    table under the last month it loaded. Content and month change in one
    step, so a restart after any stop goes on with the first month that the
    table lacks; ``months_per_step=1`` publishes after every month.
    """
    cumulative = cut_lineage(monthly_cumulative_aggregates(orders, lines, first_month))
    snapshots = monthly_snapshots(cumulative, accounts)
    done = sinks.published_label(spark, table)
    done_month = dt.date.fromisoformat(done) if done else None
    months = [m for m in _month_starts(first_month, last_month) if done_month is None or m > done_month]
    for i in range(0, len(months), months_per_step):
        step = months[i : i + months_per_step]
        loads = snapshots.where(F.col("_month").between(F.lit(step[0]), F.lit(step[-1])))
        if spark.catalog.tableExists(table):
            before = spark.table(table)
        else:
            sinks.refuse_leftovers(spark, table, join(root, "history"))
            before = history.open_versions(loads.drop("_month", "_load_ts").limit(0), F.lit(None))
        after = history.fold_loads(before, loads.drop("_month"), CUSTOMER_KEY, CUSTOMER_COMPARE)
        sinks.publish_version(after, table, join(root, "history"), step[-1].isoformat())
    return spark.table(table)


FIRST_MONTH, LAST_MONTH = dt.date(2018, 1, 1), dt.date(2024, 12, 1)  # loads of the rebuilt history


def _backfill(spark: SparkSession, data_dir: str, first: dt.date, ends: list[dt.date]) -> DataFrame:
    """Run the backfill into a new table, from month ``first`` on, once up to each of ``ends``."""
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "customer_backfill")
    schema = new_name("curata_silver")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    table = f"{schema}.customer_metrics_history"
    for end in ends:
        result = backfill_monthly(spark, i.orders, i.lines, i.accounts, table, root, first, end)
    return result


def history_backfill_monthly(spark: SparkSession, data_dir: str, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Customer history rebuilt from scratch with one load per month; orders of later months don't count."""
    return _backfill(spark, data_dir, first_month, [last_month])


def history_backfill_resume(
    spark: SparkSession, data_dir: str, stop_month: dt.date = dt.date(2021, 6, 1), first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """The same history from two runs on one table: the first ends after ``stop_month``, the second finds its place."""
    return _backfill(spark, data_dir, first_month, [stop_month, last_month])
