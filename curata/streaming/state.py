"""Durable results maintained from micro-batches.

``KeyedResult`` keeps a keyed table that ``foreachBatch`` updates: each
micro-batch's rows replace the rows with the same key (NULL keys match each
other). Each epoch writes a complete new version into a folder named by the
epoch id and then moves the ``CURRENT`` marker to it. Re-running an epoch after
a failure rewrites the same folder, so the result never counts a batch twice,
and a stop before the marker moves leaves the previous version in force.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.sources.storage import children, cut_lineage, join, read_marker, write_marker


class KeyedResult:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.schema = schema
        self.marker = join(root, "CURRENT")

    def current(self) -> DataFrame:
        folder = read_marker(self.spark, self.marker)
        if not folder:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(join(self.root, folder.strip()))

    @staticmethod
    def folder(epoch_id: int) -> str:
        return f"epoch-{epoch_id:012d}"

    def done(self, epoch_id: int) -> bool:
        """True when this epoch's version is already the published one."""
        current = read_marker(self.spark, self.marker)
        return bool(current) and current.strip() == self.folder(epoch_id)

    def publish(self, df: DataFrame, epoch_id: int) -> None:
        folder = self.folder(epoch_id)
        df.write.mode("overwrite").parquet(join(self.root, folder))
        write_marker(self.spark, self.marker, folder)

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        """Replace the rows of the batch's keys with the batch's rows."""
        if self.done(epoch_id):
            return
        old = self.current()
        on = reduce(lambda a, b: a & b, [old[k].eqNullSafe(batch[k]) for k in self.keys])
        kept = old.join(batch.select(*self.keys), on, "left_anti")
        self.publish(kept.unionByName(batch.select(*self.schema.fieldNames())), epoch_id)

    def replace(self, df: DataFrame, epoch_id: int) -> None:
        """Make ``df`` the whole result."""
        if self.done(epoch_id):
            return
        self.publish(df.select(*self.schema.fieldNames()), epoch_id)


def month_of(col: str):
    """Partition value: the first day of the month of a date column."""
    return lambda: F.trunc(F.col(col), "month")


def bucket_of(col: str, buckets: int = 64):
    """Partition value: a hash bucket of a key column."""
    return lambda: F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class PartitionedKeyedResult:
    """A keyed table partitioned by a value derived from each row, updated by replacing rows.

    Each micro-batch carries the full current values of the keys it changed
    (as a stateful aggregation in update mode emits them, or as a recompute
    of the touched keys). Only the partitions that hold those keys are
    rewritten, so the cost of a batch follows the partitions it touches, not
    the table size; the ``rebalance`` hint lets adaptive execution size the
    files of each partition. New partitions go to a folder of their own. One
    manifest entry then names the folder of every partition and the epoch, so
    a stop at any point leaves either the old result or the new one.
    """

    PART = "_part"

    def __init__(self, spark: SparkSession, root: str, keys: list[str], partition, schema: T.StructType):
        self.spark = spark
        self.path = join(root, "data")
        self.manifest = join(root, "MANIFEST")
        self.keys = keys
        self.partition = partition
        self.schema = schema

    def _state(self) -> dict:
        return json.loads(read_marker(self.spark, self.manifest) or '{"epoch": -1, "folders": {}}')

    def current(self) -> DataFrame:
        folders = list(self._state()["folders"].values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def done(self, epoch_id: int) -> bool:
        return self._state()["epoch"] >= epoch_id

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        state = self._state()
        if state["epoch"] >= epoch_id:
            return
        # The batch comes from a stateful step, which must run only once.
        rows = cut_lineage(batch.select(*self.schema.fieldNames()).withColumn(self.PART, self.partition()))
        touched = rows.select(self.PART).distinct()
        old = self.current().withColumn(self.PART, self.partition())
        in_touched = old.join(touched, old[self.PART].eqNullSafe(touched[self.PART]), "left_semi")
        same_key = reduce(lambda a, b: a & b, [in_touched[k].eqNullSafe(rows[k]) for k in self.keys])
        kept = in_touched.join(rows.select(*self.keys), same_key, "left_anti")
        folder = join(self.path, f"epoch-{epoch_id}-{uuid.uuid4().hex}")
        kept.unionByName(rows).hint("rebalance", self.PART).write.partitionBy(self.PART).parquet(folder)
        new = {name: join(folder, name) for name in children(self.spark, folder) if name.startswith(f"{self.PART}=")}
        write_marker(self.spark, self.manifest, json.dumps({"epoch": epoch_id, "folders": state["folders"] | new}))
