"""User events: funnels, visits and distinct users of any range of days. Event times are read as UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.sources.storage import cut_lineage
from curata.streaming.state import PartitionedKeyedResult, bucket_of

SKETCH_BITS = 14  # of a daily summary of users: 16384 registers, a standard error of 0.8 %


def event_micros(ts: str = "ts") -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz`` read as UTC."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', CAST({ts} AS TIMESTAMP_NTZ))")


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def funnel(events: DataFrame, types: tuple[str, str, str], window: dt.timedelta) -> DataFrame:
    """How far each user gets through ``types`` in order, each strictly later and all within ``window``.

    Returns user_id, steps (1 to 3), started_at and reached_at: when such a chain
    first ends, and the latest start of one that ends there. The latest start is
    the best for every event, so running maxima over a user's events suffice. A
    user's events are cut into spans as long as the window, each seen together with
    the one before, so a task never needs all events of a busy user.
    """
    span = _micros(window)
    events = events.where(F.col("event_type").isin(*types) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    events = events.select("user_id", "event_type", event_micros().alias("at"))
    own = F.floor(F.col("at") / F.lit(span))
    events = events.withColumn("own", own).withColumn("part", F.explode(F.array("own", F.col("own") + 1)))
    earlier = Window.partitionBy("user_id", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    is_type = lambda k: F.col("event_type") == types[k]
    events = events.withColumn("second", F.when(is_type(1), F.max(F.when(is_type(0), F.col("at"))).over(earlier)))
    events = events.withColumn("third", F.when(is_type(2), F.max("second").over(earlier))).where("part = own")
    chains = F.array(*[
        F.when(is_type(0), F.struct(F.lit(-1).alias("less"), F.col("at"), (-F.col("at")).alias("start"))),
        *[F.when(F.col("at") - F.col(start) <= span, F.struct(F.lit(less).alias("less"), F.col("at"), (-F.col(start)).alias("start"))) for less, start in ((-2, "second"), (-3, "third"))],
    ])
    best = events.groupBy("user_id").agg(F.min(F.array_min(chains)).alias("best")).where("best IS NOT NULL")
    return best.select("user_id", (-F.col("best.less")).alias("steps"), F.timestamp_micros(-F.col("best.start")).alias("started_at"), F.timestamp_micros("best.at").alias("reached_at"))


class DailyUsers:
    """Stored summaries of each day's distinct users, from which any range of days can be estimated."""

    SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("users", T.BinaryType())])

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = PartitionedKeyedResult(spark, root, ["day"], lambda: F.col("day"), self.SCHEMA)

    def add(self, events: DataFrame, batch: int) -> None:
        """Take in ``events``; only the summaries of their days are written. A ``batch`` that was already taken in changes nothing."""
        events = events.where("user_id IS NOT NULL AND ts IS NOT NULL").withColumn("day", F.col("ts").cast("date"))
        new = events.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        both = new.join(self.table.current().withColumnRenamed("users", "before"), "day", "left")
        self.table.upsert(both.select("day", F.coalesce(F.hll_union("users", "before"), "users").alias("users")), batch)

    def distinct_users(self, ranges: DataFrame) -> DataFrame:
        """Estimated users of each of ``ranges`` (last_day, days: its length), from the summaries alone."""
        days = ranges.withColumn("day", F.explode(F.expr("sequence(date_sub(last_day, days - 1), last_day)")))
        found = days.join(self.table.current(), "day", "left").groupBy("last_day", "days").agg(F.hll_union_agg("users").alias("users"))
        return found.select("last_day", "days", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("est_users"))

    def every_day(self, lengths: tuple[int, ...]) -> DataFrame:
        """Ranges of each of ``lengths`` that end on each day from the first to the last summary."""
        bounds = self.table.current().agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
        return bounds.select(F.explode(F.sequence("first", "last")).alias("last_day")).select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))


class Visits:
    """A stored table of visits: events of one user, each less than ``gap`` after the one before."""

    SCHEMA = T.StructType([*[T.StructField(name, T.LongType()) for name in ("user_id", "start", "end")], T.StructField("ids", T.ArrayType(T.LongType()))])

    def __init__(self, spark: SparkSession, root: str, gap: dt.timedelta) -> None:
        self.gap = _micros(gap)
        self.table = PartitionedKeyedResult(spark, root, ["user_id"], bucket_of("user_id"), self.SCHEMA)

    def add(self, events: DataFrame, batch: int) -> None:
        """Take in ``events``, in any order. Visits of their users grow, begin, or become one where an event fills a gap."""
        if self.table.done(batch):
            return
        events = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "event_id", event_micros().alias("at"))
        near = events.groupBy("user_id", F.floor(F.col("at") / self.gap).alias("slot"))  # these lie less than a gap apart
        new = cut_lineage(near.agg(F.min("at").alias("start"), F.max("at").alias("end"), F.collect_set("event_id").alias("ids")).drop("slot"))
        stored = self.table.current()
        parts = new.unionByName(stored.join(new.select("user_id").distinct(), "user_id", "left_semi"))
        user = Window.partitionBy("user_id").orderBy("start", "end")
        last = F.max("end").over(user.rowsBetween(Window.unboundedPreceding, -1))
        parts = parts.withColumn("opens", F.coalesce(F.col("start") - last >= self.gap, F.lit(True)).cast("int"))
        visits = parts.withColumn("visit", F.sum("opens").over(user.rowsBetween(Window.unboundedPreceding, 0))).groupBy("user_id", "visit")
        self.table.upsert(visits.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")), batch)

    def all(self) -> DataFrame:
        """Every visit so far, open ones as they stand."""
        time = lambda c, name: F.timestamp_micros(c).alias(name)
        return self.table.current().select("user_id", time("start", "session_start"), time("end", "session_end"), F.size("ids").cast("long").alias("events"))

    def closed(self) -> DataFrame:
        """Visits that ended at least a gap before the newest event."""
        newest = self.table.current().agg(F.max("end")).first()[0] or 0
        return self.all().where(F.unix_micros("session_end") <= newest - self.gap)
