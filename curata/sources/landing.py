"""Landing raw tables in a bronze schema.

``land_tables`` copies whole tables, replacing earlier copies atomically per
table (new folder, then a catalog switch), so a rerun or a restart after a
stop ends with the same tables and no table is ever half written.

``append_new_batches`` lands delivery batches incrementally and exactly once.
Each run writes the rows of all batches not landed before into one new
folder (``commit-<id>``), and only then records the run in a ledger
(``_ledger/commit-<id>``: the batch ids and row counts it holds). Readers see
only folders whose ledger entry exists, so a run that stops before its ledger
entry is invisible and its batches are landed again by the next run; a batch
is never visible twice and never half.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.sources import sinks
from curata.sources.storage import join, path_exists
from curata.sources.tables import read_table

DEFAULT_LANDED = ("purchase_orders", "order_lines", "products")


@dataclass(frozen=True)
class LandedTable:
    table_name: str
    row_count: int
    column_count: int


class LandingMismatch(RuntimeError):
    """A landed table's rows differ in number from its source."""


def land_tables(
    spark: SparkSession,
    source_dir: str,
    target_schema: str,
    root: str,
    tables=DEFAULT_LANDED,
) -> list[LandedTable]:
    """Copy each source table unchanged into ``target_schema``; verify row counts.

    Files of each copy live under ``root/<table>/``. Returns one entry per
    landed table, with counts read back from the landed table.
    """
    sinks.ensure_schema(spark, target_schema, join(root, "_schema"))
    landed = []
    for name in tables:
        source = read_table(spark, source_dir, name)
        table = f"{target_schema}.{name}"
        copy = sinks.publish_version(source, table, join(root, name))
        source_rows, copy_rows = source.count(), copy.count()
        if source_rows != copy_rows:
            raise LandingMismatch(f"{table}: {copy_rows} rows landed, source has {source_rows}")
        landed.append(LandedTable(name, copy_rows, len(copy.columns)))
    return landed


def landing_report(spark: SparkSession, landed: list[LandedTable]) -> DataFrame:
    return spark.createDataFrame(
        [(t.table_name, t.row_count, t.column_count) for t in landed],
        "table_name string, row_count bigint, column_count int",
    )


def _ledger(root: str) -> str:
    return join(root, "_ledger")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Committed runs: (commit, _batch_id, row_count); empty before the first run."""
    if not path_exists(spark, _ledger(root)):
        return spark.createDataFrame([], "commit string, _batch_id bigint, row_count bigint")
    return spark.read.option("recursiveFileLookup", "true").parquet(_ledger(root))


def committed_rows(spark: SparkSession, root: str, schema) -> DataFrame:
    """The landed rows: the union of all committed run folders."""
    commits = [r.commit for r in read_ledger(spark, root).select("commit").distinct().collect()]
    if not commits:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[join(root, c) for c in sorted(commits)])


def append_new_batches(spark: SparkSession, source: DataFrame, root: str) -> int:
    """Append every batch of ``source`` not yet committed under ``root``, whole.

    Returns the number of batches this run committed. The list of run
    folders read back is bounded by the number of runs, not by the data.
    """
    done = read_ledger(spark, root).select("_batch_id").distinct()
    new_rows = source.join(done, "_batch_id", "left_anti").select(*source.columns)
    commit = f"commit-{uuid.uuid4().hex}"
    new_rows.write.mode("errorifexists").parquet(join(root, commit))
    written = spark.read.schema(source.schema).parquet(join(root, commit))
    counts = written.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    entry = counts.select(F.lit(commit).alias("commit"), "_batch_id", "row_count")
    pending = entry.count()
    if pending:
        entry.write.mode("errorifexists").parquet(join(_ledger(root), commit))
    return pending


def batch_counts(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Rows per landed batch, counted in the landed rows: (table_name, _batch_id, row_count)."""
    ledger = read_ledger(spark, root)
    commits = [r.commit for r in ledger.select("commit").distinct().collect()]
    if not commits:
        return spark.createDataFrame([], "table_name string, _batch_id bigint, row_count bigint")
    landed = spark.read.parquet(*[join(root, c) for c in sorted(commits)])
    return (
        landed.groupBy("_batch_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "_batch_id", "row_count")
    )
