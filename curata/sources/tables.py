"""Reading the input tables.

Tables live as Parquet under a data folder, one ``<name>.parquet`` per table.
``read_table`` reads any of them as stored; ``read_declared`` first checks the
file's column names and types against the declared schema (footer metadata
only, no rows are read) and fails the job before any row is returned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curata.functions.dates import calendar_date
from curata.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A table's stored columns differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``data_dir`` exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types agree."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        retyped = [
            f"{n}: {dict(got)[n].simpleString()} != {t.simpleString()}"
            for n, t in want
            if n in dict(got) and dict(got)[n] != t
        ]
        raise SchemaMismatch(
            f"{name}: stored schema differs from the declared one; "
            f"missing={missing} extra={extra} retyped={retyped}"
        )


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` after checking it against its declared schema."""
    declared = DECLARED[name]
    df = read_table(spark, data_dir, name)
    check_schema(df.schema, declared, name)
    return df


def load_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """purchase_orders, schema-checked, with ``o_orderdate`` as a calendar date."""
    df = read_declared(spark, data_dir, "purchase_orders")
    return df.withColumn("o_orderdate", calendar_date("o_orderdate"))


def load_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_lines, schema-checked, with its three dates as calendar dates."""
    df = read_declared(spark, data_dir, "order_lines")
    return df.withColumns(
        {c: calendar_date(c) for c in ("l_shipdate", "l_commitdate", "l_receiptdate")}
    )
