"""Columns computed from whole texts by Python code that takes and gives Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Compute = Callable[[pa.Array], Sequence[pa.Array]]


def with_text_columns(docs: DataFrame, keep: Sequence[str], fields: str, prepare: Callable[[], Compute], at_once: int | None = None) -> DataFrame:
    """The columns `keep` of `docs` and those of `fields` (as in DDL), which `prepare()` computes from the column text.

    `prepare` runs once in each task; its result gets one batch of texts at a
    time, or `at_once` of them, which takes less memory. A kept column that has the name of a new one gives way to it.
    """
    new = T.StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    names = [*keep, *new.names]
    at = keep.index("text") if "text" in keep else len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in (batch.slice(first, at_once) for batch in batches for first in range(0, len(batch), at_once or len(batch) or 1)):
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *compute(batch.column(at))], names)

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], *([] if "text" in keep else [F.col("text")]))
    return rows.mapInArrow(run, T.StructType([*[docs.schema[c] for c in keep], *new.fields]))


def hashed_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """At most `size` rows of (doc_id, ...), the same ones on every run, whatever their order."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(size)
