"""Landing, sinks and exactly-once batch appends, including restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from curata.plans import jobs
from curata.sources import landing, sinks
from curata.sources.storage import join, new_name, new_run_dir
from curata.sources.tables import read_table


def _batch_counts(df):
    return {r["_batch_id"]: r["count"] for r in df.groupBy("_batch_id").count().collect()}


def test_landing_replaces_and_is_repeatable(spark, small_dir):
    schema = new_name("bronze_test")
    root = new_run_dir(spark, "landing_test")
    first = landing.land_tables(spark, small_dir, schema, root)
    second = landing.land_tables(spark, small_dir, schema, root)
    assert first == second
    for t in first:
        src = read_table(spark, small_dir, t.table_name)
        landed = spark.table(f"{schema}.{t.table_name}")
        assert landed.schema == src.schema
        assert landed.exceptAll(src).count() == 0 and src.exceptAll(landed).count() == 0


def test_schema_is_replaced_on_overwrite(spark, small_dir):
    schema = new_name("sink_test")
    sinks.ensure_schema(spark, schema, join(new_run_dir(spark, "sink_test"), "_schema"))
    table = f"{schema}.t"
    sinks.overwrite_managed(read_table(spark, small_dir, "products"), table)
    out = sinks.overwrite_managed(read_table(spark, small_dir, "accounts"), table)
    assert out.columns == read_table(spark, small_dir, "accounts").columns


def test_versioned_publish_keeps_old_version_on_failure(spark):
    schema = new_name("publish_test")
    root = new_run_dir(spark, "publish_test")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    table = f"{schema}.t"
    sinks.publish_version(spark.range(5), table, join(root, "t"))
    bad = spark.range(3).withColumn("id", F.when(F.col("id") == 2, F.raise_error("boom")).otherwise(F.col("id")))
    try:
        sinks.publish_version(bad, table, join(root, "t"))
    except Exception:
        pass
    assert spark.table(table).count() == 5


def test_batches_land_exactly_once_across_restarts(spark, small_dir):
    source = read_table(spark, small_dir, "order_lines")
    batches = sorted(r[0] for r in source.select("_batch_id").distinct().collect())
    half = batches[len(batches) // 2]
    root = new_run_dir(spark, "batches_test")
    # First run sees only the early deliveries.
    landing.append_new_batches(spark, source.where(F.col("_batch_id") <= half), root)
    # A run that stops after writing its rows but before recording them: its folder is ignored.
    orphan = join(root, "commit-stopped")
    source.where(F.col("_batch_id") > half).write.parquet(orphan)
    landing.append_new_batches(spark, source, root)
    landing.append_new_batches(spark, source, root)
    landed = landing.committed_rows(spark, root, source.schema)
    assert _batch_counts(landed) == _batch_counts(source)
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_bronze_append_plan_reports_every_batch(spark, small_dir):
    report = jobs.bronze_append_batches(spark, small_dir)
    orders = read_table(spark, small_dir, "purchase_orders")
    got = {r["_batch_id"]: r.row_count for r in report.where("table_name = 'purchase_orders'").collect()}
    assert got == _batch_counts(orders)


def test_initial_load_refuses_leftover_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="leftovers-", dir="/tmp")
    with open(os.path.join(root, "part-0.parquet"), "w") as fh:
        fh.write("not a table")
    schema = new_name("leftover_test")
    sinks.ensure_schema(spark, schema, join(new_run_dir(spark, "leftover_test"), "_schema"))
    try:
        sinks.refuse_leftovers(spark, f"{schema}.h", root)
    except FileExistsError:
        return
    raise AssertionError("an initial load over leftover files must be refused")


def test_product_load_keeps_its_change_feed(spark, small_dir):
    import datetime as dt

    from curata.operators import history as ops

    as_of = dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)
    feed = jobs.product_demand_change_feed(spark, small_dir, as_of)
    published = jobs.product_demand_job(spark, small_dir, as_of)
    derived = ops.change_feed(published, as_of)
    assert sorted(map(repr, feed.collect())) == sorted(map(repr, derived.collect()))
    kinds = {r._change_type: r["count"] for r in feed.groupBy("_change_type").count().collect()}
    assert kinds.get("update_preimage", 0) == kinds.get("update_postimage", 0)
    assert kinds.get("insert", 0) >= kinds.get("update_postimage", 0)


def test_customer_load_keeps_its_change_feed(spark, small_dir):
    import datetime as dt

    from curata.operators import history as ops

    as_of = dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)
    feed = jobs.customer_metrics_change_feed(spark, small_dir, as_of)
    derived = ops.change_feed(jobs.customer_metrics_job(spark, small_dir, as_of), as_of)
    assert sorted(map(repr, feed.collect())) == sorted(map(repr, derived.collect()))


def test_initial_load_refuses_an_existing_table(spark):
    schema = new_name("existing_test")
    root = new_run_dir(spark, "existing_test")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    sinks.publish_version(spark.range(1), f"{schema}.h", join(root, "h"))
    try:
        sinks.refuse_existing(spark, f"{schema}.h", join(root, "other"))
    except FileExistsError:
        return
    raise AssertionError("an initial load over an existing table must be refused")


def test_model_checks_signal_failures(spark, small_dir):
    import pytest

    from curata.operators.quality import ChecksFailed
    from curata.plans import quality as quality_plans

    report = quality_plans.model_checks(spark, small_dir)
    assert report.count() == 8
    if report.where("status = 'fail'").count():
        with pytest.raises(ChecksFailed):
            quality_plans.model_checks(spark, small_dir, fail_on_error=True)
