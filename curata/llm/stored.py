"""Intermediate tables of the operators, kept on storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curata.sources.storage import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as a table of this run under the session's checkpoint folder and read it back.

    What follows starts from the files: it isn't computed twice, and a lost
    executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
