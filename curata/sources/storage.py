"""Where jobs keep their files.

Jobs that write (landing, sinks, history loads, streams, lineage cuts) put
their files under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names storage every executor
can reach. Only a local session may do without one; its files then go to a
folder inside the warehouse directory.

Each run takes a fresh sub-folder; the library never deletes a folder it did
not create in the same run.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for this library's files, from the session's settings.

    Without a checkpoint folder only a local session may go on: on a cluster,
    files in a folder of the driver's machine would be missing elsewhere.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(base)
    return join(base, "curata")


def join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *[p.strip("/") for p in parts]])


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, under the shared work root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join(work_root(spark), f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")


def new_name(prefix: str) -> str:
    """A catalog identifier no earlier run used (letters, digits, underscores)."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of the folder ``path``; none if it doesn't exist. Storage errors are raised."""
    p, fs = _hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a file or a non-empty folder. Storage errors are raised."""
    return bool(children(spark, path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Record ``text`` as the newest entry of the marker folder ``path``.

    Entries are never overwritten: each update is a new file whose name sorts
    after the earlier ones, written under a hidden temporary name and renamed
    into place (atomic on HDFS-like stores), so readers see either the old or
    the new value, never a partial one.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder, fs = _hadoop_path(spark, path)
    fs.mkdirs(folder)
    hidden = new_path(folder, f".{name}.tmp")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(hidden, new_path(folder, name)):
        raise OSError(f"could not publish marker entry {path}/{name}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The newest entry of the marker folder ``path``, or None when it has none. Storage errors are raised."""
    names = [n for n in children(spark, path) if not n.startswith(".")]
    if not names:
        return None
    jvm = spark.sparkContext._jvm
    folder, fs = _hadoop_path(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, names[-1]))
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a long plan would otherwise be recomputed (iterations, replays);
    a reliable checkpoint survives the loss of any executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
