"""Table sinks: schemas, managed and external tables, views, versioned tables.

Parquet tables cannot be updated in place and a table cannot be overwritten
while a plan still reads it. ``publish_version`` therefore writes each new
content of a table to a fresh folder and only then points the table at it
(``ALTER TABLE ... SET LOCATION``): a failed write leaves the previous
content in place and readable. This assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from curata.sources.storage import children, join, new_name, new_run_dir


def quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the schema (database) if missing, optionally at a location."""
    ddl = f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def overwrite_managed(df: DataFrame, table: str) -> DataFrame:
    """Replace a managed table's data and schema with ``df``; return the table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def overwrite_external(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``df`` as table ``table`` whose files live at ``path``.

    An earlier table of that name is replaced; the files stay at ``path`` after
    the session ends, so ``spark.read.parquet(path)`` finds the same rows.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def publish_view(spark: SparkSession, view: str, select_sql: str) -> DataFrame:
    """Create or replace a persistent view over ``select_sql``; return its rows.

    The view stores the query, not a copy, so it follows the underlying table.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} AS {select_sql}")
    return spark.table(view)


def version_dir(root: str, label: str = "") -> str:
    """A fresh folder for the next content of a versioned table."""
    return join(root, f"v-{label}-{uuid.uuid4().hex}")


def published_label(spark: SparkSession, table: str) -> str | None:
    """The label of the version that ``table`` shows, or None when none was ever published."""
    if not spark.catalog.tableExists(table):
        return None
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'").first()
    folder = place.data_type.rstrip("/").rsplit("/", 1)[-1] if place else ""
    return folder[2:].rpartition("-")[0] if folder.startswith("v-") else None


def create_managed(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Create an empty managed table with the columns of ``df``, ready for its first version."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE {quote(table)} ({columns}) USING parquet")


def publish_version(df: DataFrame, table: str, root: str, label: str = "") -> DataFrame:
    """Write ``df`` as the next content of ``table`` and switch the table to it.

    The first call creates ``table`` over a folder under ``root``; later calls
    write a new folder and move the table's location there. ``df`` may read
    the table itself: the old files are left untouched until the switch. The
    switch also makes ``label`` the table's label, so progress kept there and
    the content change together.
    """
    spark = df.sparkSession
    target = version_dir(root, label)
    df.write.mode("errorifexists").format("parquet").save(target)
    if spark.catalog.tableExists(table):
        same_schema = [(f.name, f.dataType) for f in spark.table(table).schema] == [
            (f.name, f.dataType) for f in df.schema
        ]
        if same_schema:
            spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{target}'")
            spark.sql(f"REFRESH TABLE {quote(table)}")
            return spark.table(table)
        if _is_managed(spark, table):
            raise ValueError(f"{table} is managed; refusing to replace its schema in place")
        # External table: dropping it keeps its files; re-create it over the new folder.
        spark.sql(f"DROP TABLE {quote(table)}")
    spark.sql(f"CREATE TABLE {quote(table)} USING parquet LOCATION '{target}'")
    return spark.table(table)


def publish_table(df: DataFrame, name: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Publish ``df`` as the whole content of ``table``, whose versions lie under ``root``.

    Without a table it goes to one called ``name`` in a new schema, without a
    root to a fresh folder of this run. Until the new version is complete the
    table shows the previous one.
    """
    spark = df.sparkSession
    root = root or new_run_dir(spark, name)
    if table is None:
        schema = new_name("curata_gold")
        ensure_schema(spark, schema, join(root, "_schema"))
        table = f"{schema}.{name}"
    return publish_version(df, table, join(root, "table"))


def _is_managed(spark: SparkSession, table: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Type'").collect()
    return bool(rows) and rows[0].data_type.upper() == "MANAGED"


def refuse_existing(spark: SparkSession, table: str, root: str) -> None:
    """Fail an initial load when the table exists or files already lie where it would go."""
    if spark.catalog.tableExists(table):
        raise FileExistsError(f"{table} already exists; an initial load would replace its history")
    refuse_leftovers(spark, table, root)


def refuse_leftovers(spark: SparkSession, table: str, root: str) -> None:
    """Fail an initial load when foreign files lie where the table would go.

    Version folders of a load that stopped before it published anything don't
    count: every version goes to a folder of its own.
    """
    if not spark.catalog.tableExists(table) and any(not name.startswith("v-") for name in children(spark, root)):
        raise FileExistsError(
            f"{table} does not exist but {root} holds files; refusing to start a new history over them"
        )
