"""Structured Streaming versions of the landing and metric jobs.

Deliveries are read as file streams with their declared schemas. Every query
keeps a checkpoint, so a restart resumes from the last committed micro-batch:
file sinks commit each batch's files through their metadata log (exactly
once), and ``foreachBatch`` results are versioned per epoch (see
``curata.streaming.state``). No watermark is set where the jobs promise that
nothing is dropped as late: state then grows with the number of keys
(product-days, hours, delivered (order, batch) pairs), never with the rows.

``run`` drives a query until the available input is consumed
(``availableNow``), which is also how a scheduled job would run it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from curata.functions.dates import calendar_date
from curata.operators import cleaning, customers, demand
from curata.operators.events import Visits
from curata.sources.schemas import DECLARED
from curata.sources.storage import cut_lineage, join, read_marker, write_marker
from curata.streaming.state import KeyedResult, PartitionedKeyedResult, bucket_of, month_of


def delivery_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` that appear in ``folder``.

    Picked up are files named ``<table>.parquet`` or ``<table>-*.parquet``, and the
    files in folders of such a name, as Spark writes tables. The declared schema is
    imposed, so a file of another shape fails the batch.
    """
    reader = spark.readStream.schema(DECLARED[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(join(folder, f"{table}{{,-*}}.parquet"))


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query with its checkpoint, consume the available input, stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --------------------------------------------------------------------------
# Append-only streams (file sink, exactly once)
# --------------------------------------------------------------------------

def _append(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append the streamed rows to the files at ``path``; returns all rows there, none if nothing has come yet."""
    run(rows.writeStream.format("parquet").option("path", path), checkpoint)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bronze_append_stream(spark: SparkSession, source_folder: str, root: str, table: str = "order_lines") -> DataFrame:
    """Append every streamed row of ``table`` to a bronze folder exactly once."""
    lines = delivery_stream(spark, source_folder, table)
    return _append(lines, join(root, "bronze"), join(root, "_checkpoint"))


def dedupe_orders_stream(spark: SparkSession, source_folder: str, root: str) -> DataFrame:
    """First delivery of each (order, batch) pair; exact re-deliveries dropped.

    The state remembers every delivered pair (no watermark: however late a
    first delivery is, it passes; a re-delivery never does).
    """
    orders = delivery_stream(spark, source_folder, "purchase_orders")
    firsts = orders.dropDuplicates(["o_orderkey", "_batch_id"])
    return _append(firsts, join(root, "orders"), join(root, "_checkpoint"))


def late_order_alerts_stream(spark: SparkSession, source_folder: str, root: str, threshold_days: int = 30) -> DataFrame:
    """One alert per streamed order row delivered more than ``threshold_days`` late."""
    orders = delivery_stream(spark, source_folder, "purchase_orders")
    alerts = cleaning.late_arrivals(orders, threshold_days)
    return _append(alerts, join(root, "alerts"), join(root, "_checkpoint"))


# --------------------------------------------------------------------------
# Keyed aggregates (stateful aggregation, upserted per epoch)
# --------------------------------------------------------------------------

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_shipdate", T.DateType()),
        T.StructField("qty", T.DecimalType(25, 2)),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("orders", T.LongType()),
        T.StructField("total_value", T.DecimalType(25, 2)),
    ]
)


def daily_demand_stream(spark: SparkSession, source_folder: str, root: str) -> DataFrame:
    """Shipped quantity per product and ship date, kept current as lines arrive."""
    lines = delivery_stream(spark, source_folder, "order_lines")
    daily = demand.daily_part_qty(lines)
    result = PartitionedKeyedResult(
        spark, join(root, "result"), ["l_partkey", "l_shipdate"], month_of("l_shipdate"), DAILY_SCHEMA
    )
    run(
        daily.writeStream.outputMode("update").foreachBatch(lambda df, epoch: result.upsert(df, epoch)),
        join(root, "_checkpoint"),
    )
    return result.current()


def hourly_order_volume_stream(spark: SparkSession, source_folder: str, root: str) -> DataFrame:
    """Order rows and their value per UTC hour of arrival, kept current."""
    orders = delivery_stream(spark, source_folder, "purchase_orders")
    hourly = orders.groupBy(F.window("_ingested_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("decimal(25,2)").alias("total_value")
    ).select(F.col("window.start").alias("window_start"), "orders", "total_value")
    result = KeyedResult(spark, join(root, "result"), ["window_start"], HOURLY_SCHEMA)
    run(
        hourly.writeStream.outputMode("update").foreachBatch(lambda df, epoch: result.upsert(df, epoch)),
        join(root, "_checkpoint"),
    )
    return result.current()


# --------------------------------------------------------------------------
# Two delivery streams in one query
# --------------------------------------------------------------------------

_TAG = "_source"


def orders_and_lines_stream(spark: SparkSession, source_folder: str) -> DataFrame:
    """Headers and lines as one stream of tagged rows (each keeps its own columns).

    One query then sees both deliveries in the same micro-batches and one
    checkpoint covers both sources.
    """
    orders = delivery_stream(spark, source_folder, "purchase_orders")
    lines = delivery_stream(spark, source_folder, "order_lines")
    o = orders.select(F.lit("orders").alias(_TAG), F.struct(*orders.columns).alias("o"), F.lit(None).cast(
        T.StructType(lines.schema.fields)).alias("l"))
    ln = lines.select(F.lit("lines").alias(_TAG), F.lit(None).cast(T.StructType(orders.schema.fields)).alias("o"),
                      F.struct(*lines.columns).alias("l"))
    return o.unionByName(ln)


def customer_changes_stream(spark: SparkSession, source_folder: str) -> DataFrame:
    """What streamed headers and lines add to their customers, each fact once.

    A header row adds an order (o_custkey, order_day). A line adds its net value
    to the customer of each header row of its order as soon as both are in: the
    join remembers headers and lines however long their counterparts take, so a
    micro-batch costs what it brings, not what came before.
    """
    orders = delivery_stream(spark, source_folder, "purchase_orders").where("o_custkey is not null")
    lines = delivery_stream(spark, source_folder, "order_lines").where("l_orderkey is not null")
    headers = orders.select("o_custkey", F.lit(True).alias("is_order"), calendar_date("o_orderdate").alias("order_day"),
                            F.lit(None).cast("decimal(38,4)").alias("net"), F.col("_ingested_at").alias("seen"))
    nets = lines.select("l_orderkey", customers.line_net().cast("decimal(38,4)").alias("net"), F.col("_ingested_at").alias("_line_seen"))
    met = orders.select("o_orderkey", "o_custkey", "_ingested_at").join(nets, F.col("o_orderkey") == F.col("l_orderkey"))
    return headers.unionByName(met.select("o_custkey", F.lit(False).alias("is_order"), F.lit(None).cast("date").alias("order_day"),
                                          "net", F.greatest("_ingested_at", "_line_seen").alias("seen")))


class CustomerTotals:
    """Aggregates per customer, to which every micro-batch adds its changes once."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedKeyedResult(spark, root, ["o_custkey"], bucket_of("o_custkey"), _AGG_SCHEMA)

    def add(self, changes: DataFrame, epoch_id: int) -> DataFrame:
        """Add the changes unless this epoch's are in; returns the totals of the customers they touch."""
        touched = changes.select("o_custkey").distinct()
        if not self.table.done(epoch_id):
            new = changes.groupBy("o_custkey").agg(
                F.min("order_day").alias("first_order"),
                F.max("order_day").alias("last_order"),
                F.count_if("is_order").alias("order_count"),
                F.count("order_day").alias("dated_rows"),
                F.sum("net").cast("decimal(38,4)").alias("ltv_exact"),
                F.max(~F.col("is_order")).alias("has_lines"),
            )
            old = self.table.current().join(touched, "o_custkey", "left_semi")
            both = old.unionByName(new).groupBy("o_custkey").agg(
                F.min("first_order").alias("first_order"),
                F.max("last_order").alias("last_order"),
                F.sum("order_count").alias("order_count"),
                F.sum("dated_rows").alias("dated_rows"),
                F.sum("ltv_exact").cast("decimal(38,4)").alias("ltv_exact"),
                F.max("has_lines").alias("has_lines"),
            )
            self.table.upsert(both, epoch_id)
        return self.table.current().join(touched, "o_custkey", "left_semi")


def customer_spend_stream(spark: SparkSession, source_folder: str, accounts: DataFrame, root: str) -> DataFrame:
    """Lifetime value per customer from streamed headers and lines.

    A line that arrives long before or after its header counts once both are
    in. Totals are kept in hash buckets of the customer key and only touched
    buckets are rewritten.
    """
    totals = CustomerTotals(spark, join(root, "state"))

    def process(batch: DataFrame, epoch_id: int) -> None:
        totals.add(cut_lineage(batch), epoch_id)

    run(customer_changes_stream(spark, source_folder).writeStream.foreachBatch(process), join(root, "_checkpoint"))
    m = customers.metrics_from_aggregates(totals.table.current(), accounts)
    return m.select("c_custkey", "lifetime_value")


_AGG_SCHEMA = T.StructType(
    [
        T.StructField("o_custkey", T.LongType()),
        T.StructField("first_order", T.DateType()),
        T.StructField("last_order", T.DateType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("dated_rows", T.LongType()),
        T.StructField("ltv_exact", T.DecimalType(38, 4)),
        T.StructField("has_lines", T.BooleanType()),
    ]
)

_DAILY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("partkey", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("qty", T.DecimalType(25, 2)),
    ]
)

_BOUNDS_SCHEMA = T.StructType(
    [T.StructField("cal_start", T.DateType()), T.StructField("cal_end", T.DateType())]
)


def product_metrics_stream(spark: SparkSession, source_folder: str, products: DataFrame, root: str) -> DataFrame:
    """Product demand metrics kept current as headers and lines stream in.

    One stateful aggregation keeps, per product and ship day, the summed
    quantity of the lines, and in one further group the first and last order
    date of the headers. Each micro-batch emits the groups it changed with
    their full values; the daily totals replace their rows in a table
    partitioned by day (only touched days are rewritten) and the bounds
    replace the previous bounds, both idempotent. The metrics are then
    computed from that daily state in closed form, because a longer calendar
    changes every product's metrics.
    """
    daily = PartitionedKeyedResult(spark, join(root, "daily"), ["partkey", "date"], month_of("date"), _DAILY_STATE_SCHEMA)
    bounds = KeyedResult(spark, join(root, "bounds"), [], _BOUNDS_SCHEMA)
    stream = orders_and_lines_stream(spark, source_folder)
    is_line = F.col(_TAG) == "lines"
    usable = ~is_line | (F.col("l.l_partkey").isNotNull() & F.col("l.l_shipdate").isNotNull())
    keyed = stream.where(usable).select(
        F.col(_TAG),
        F.when(is_line, F.col("l.l_partkey")).alias("partkey"),
        F.when(is_line, calendar_date("l.l_shipdate")).alias("date"),
        F.when(is_line, F.col("l.l_quantity")).alias("qty"),
        F.when(~is_line, calendar_date("o.o_orderdate")).alias("order_day"),
    )
    state = keyed.groupBy(_TAG, "partkey", "date").agg(
        F.sum("qty").cast("decimal(25,2)").alias("qty"),
        F.min("order_day").alias("cal_start"),
        F.max("order_day").alias("cal_end"),
    )

    def process(batch: DataFrame, epoch_id: int) -> None:
        changed = cut_lineage(batch)
        daily.upsert(changed.where(F.col(_TAG) == "lines").select("partkey", "date", "qty"), epoch_id)
        new_bounds = changed.where(F.col(_TAG) == "orders").select("cal_start", "cal_end")
        if not bounds.done(epoch_id) and new_bounds.limit(1).count() > 0:
            bounds.replace(new_bounds, epoch_id)

    run(state.writeStream.outputMode("update").foreachBatch(process), join(root, "_checkpoint"))
    row = bounds.current().first()
    window = demand.CalendarWindow(row["cal_start"], row["cal_end"]) if row else demand.CalendarWindow(None, None)
    state_lines = daily.current().select(
        F.col("partkey").alias("l_partkey"),
        F.col("date").cast("timestamp_ntz").alias("l_shipdate"),
        F.col("qty").alias("l_quantity"),
    )
    return demand.product_metrics(products, state_lines, window)


def scd2_microbatch_stream(
    spark: SparkSession,
    source_folder: str,
    accounts: DataFrame,
    target: str,
    root: str,
    merge_load,
    floor: str | None = None,
) -> DataFrame | None:
    """Merge the metrics of the customers that each micro-batch touches into the history.

    Every micro-batch is its own type-2 load (completed merge) with an instant
    that increases from batch to batch: the latest arrival time seen, at least
    one microsecond after the previous load, and after ``floor``, an ISO instant
    such as the target history's latest validity time. ``merge_load(snapshot,
    as_of)`` performs and publishes one load; a load repeated after a stop finds
    its values in force and changes nothing.
    """
    totals = CustomerTotals(spark, join(root, "state"))
    clock = join(root, "LAST_AS_OF")

    def process(batch: DataFrame, epoch_id: int) -> None:
        changes = cut_lineage(batch)
        touched, seen = changes.agg(F.count(F.lit(1)), F.max(F.unix_micros("seen"))).first()
        if not touched:
            return
        snapshot = customers.metrics_from_aggregates(totals.add(changes, epoch_id), accounts)
        as_of = _next_instant(seen, read_marker(spark, clock) or floor)
        merge_load(snapshot, as_of)
        write_marker(spark, clock, as_of.isoformat())

    run(customer_changes_stream(spark, source_folder).writeStream.foreachBatch(process), join(root, "_checkpoint"))
    return spark.table(target) if spark.catalog.tableExists(target) else None


def _next_instant(seen_micros: int | None, prev_text: str | None) -> dt.datetime:
    """The load instant after ``prev_text``: the latest arrival seen, or just after the previous load."""
    prev = dt.datetime.fromisoformat(prev_text.strip()) if prev_text else None
    seen = (
        _EPOCH + dt.timedelta(microseconds=int(seen_micros)) if seen_micros is not None else prev
    )
    if seen is None:
        raise ValueError("a micro-batch without arrival times needs a previous load instant")
    if prev is not None and seen <= prev:
        seen = prev + dt.timedelta(microseconds=1)
    return seen


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


# --------------------------------------------------------------------------
# User events
# --------------------------------------------------------------------------

def user_visits_stream(
    spark: SparkSession, source_folder: str, root: str, gap: dt.timedelta = dt.timedelta(minutes=30), max_files_per_trigger: int | None = None
) -> Visits:
    """Visits of all users, kept current as events arrive in any order.

    Nothing is dropped as late: an event that fills the gap between two visits makes them one.
    """
    visits = Visits(spark, join(root, "visits"), gap)
    events = delivery_stream(spark, source_folder, "events", max_files_per_trigger)
    run(events.writeStream.foreachBatch(visits.add), join(root, "_checkpoint"))
    return visits
