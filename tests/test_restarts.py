"""Jobs stopped at a bad moment and run again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curata.operators import segments
from curata.plans import incremental, jobs, quality
from curata.plans.inputs import Inputs
from curata.sources import sinks, storage
from curata.streaming import state


class Stop(Exception):
    pass


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("moment", ["before", "after"])
def test_backfill_goes_on_after_a_stop_around_publishing(spark, small_dir, monkeypatch, moment):
    i = Inputs(spark, small_dir)
    first, last = dt.date(2023, 1, 1), dt.date(2023, 9, 30)
    place = lambda: (sinks.ensure_schema(spark, name := storage.new_name("restart")), f"{name}.history", storage.new_run_dir(spark, "restart"))[1:]
    run = lambda table, root: incremental.backfill_monthly(spark, i.orders, i.lines, i.accounts, table, root, first, last, months_per_step=4)
    whole, target = run(*place()), place()
    publish, calls = sinks.publish_version, []

    def stopping(df, table, root, label=""):
        calls.append(label)
        if len(calls) in (1, 3):
            if moment == "before":
                df.write.parquet(sinks.version_dir(root, label))
            else:
                publish(df, table, root, label)
            raise Stop
        return publish(df, table, root, label)

    monkeypatch.setattr(sinks, "publish_version", stopping)
    for _ in range(2):
        with pytest.raises(Stop):
            run(*target)
    assert _rows(run(*target)) == _rows(whole)


def test_managed_history_starts_again_after_a_stop(spark, monkeypatch):
    sinks.ensure_schema(spark, name := storage.new_name("restart"))
    target = jobs.HistoryTarget(f"{name}.h", storage.new_run_dir(spark, "restart"), ["k"], ["v"], managed=True)
    snapshot, as_of = spark.createDataFrame([(1, 2.0), (2, 3.0)], "k long, v double"), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    publish = sinks.publish_version

    def stopping(df, table, root, label=""):
        df.write.parquet(sinks.version_dir(root))
        raise Stop

    monkeypatch.setattr(sinks, "publish_version", stopping)
    with pytest.raises(Stop):
        jobs.load_history(spark, target, snapshot, as_of)
    monkeypatch.setattr(sinks, "publish_version", publish)
    assert jobs.load_history(spark, target, snapshot, as_of).where("is_current").count() == 2


def test_stream_table_keeps_every_key_when_an_upsert_stops(spark, monkeypatch):
    rows = lambda *values: spark.createDataFrame(list(values), "k long, v long")
    result = lambda: state.PartitionedKeyedResult(spark, root, ["k"], state.bucket_of("k", 2), rows((1, 1)).schema)
    root = storage.new_run_dir(spark, "restart")
    result().upsert(rows((1, 1), (2, 1), (3, 1), (4, 1)), 0)

    def stopping(*_):
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(state, "write_marker", stopping)
        result().upsert(rows((1, 9), (5, 9)), 1)
    assert _rows(result().current()) == _rows(rows((1, 1), (2, 1), (3, 1), (4, 1)))
    for _ in range(2):
        result().upsert(rows((1, 9), (5, 9)), 1)
    assert _rows(result().current()) == _rows(rows((1, 9), (2, 1), (3, 1), (4, 1), (5, 9)))


def test_storage_errors_are_raised(spark):
    for call in (storage.path_exists, storage.read_marker):
        with pytest.raises(Exception, match="(?i)no filesystem|UnsupportedFileSystem"):
            call(spark, "nowhere://store/folder")


def test_clean_and_quarantined_lines_are_all_lines(spark, small_dir, tmp_path):
    lines = Inputs(spark, small_dir).lines
    clean, bad = quality.quarantine_clean_lines(spark, small_dir), quality.quarantine_bad_lines(spark, small_dir)
    assert clean.count() + bad.count() == lines.count() and clean.exceptAll(lines).isEmpty() and not bad.isEmpty()
    for name in ("purchase_orders", "products"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    lines.limit(5).withColumn("l_partkey", F.lit(None).cast("long")).write.parquet(str(tmp_path / "order_lines.parquet"))
    assert quality.quarantine_clean_lines(spark, str(tmp_path)).collect() == [] and quality.quarantine_bad_lines(spark, str(tmp_path)).count() == 5


def test_clean_table_has_the_columns_of_lines(spark, small_dir):
    clean = quality.quarantine_clean_lines(spark, small_dir)
    assert spark.read.parquet(*clean.inputFiles()).columns == Inputs(spark, small_dir).lines.columns


def test_segments_of_few_or_no_customers(spark):
    points = lambda values: spark.createDataFrame([(k, v, v, 0.0) for k, v in enumerate(values)], "c_custkey long, f_gap double, f_freq double, f_value double")
    assert segments.kmeans(points([1.0]).where("false"))[0].collect() == []
    with pytest.raises(ValueError):
        segments.kmeans(points([1.0, 1.0, 2.0]), k=3)
    found, centers = segments.kmeans(points([float(x * x % 97) for x in range(300)]), k=5)
    assert found.select("segment").distinct().count() == 5 and len(centers) == 5
