"""Streaming jobs: a restart after more files arrive gives the batch result, without doubling."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import duckdb_rows
from curata.operators import customers, demand, history
from curata.plans import quality, streams
from curata.sources.storage import new_run_dir
from curata.sources.tables import read_table
from curata.streaming import jobs

TABLES = ("purchase_orders", "order_lines")


def _stage(src_dir: str, dest: str, part: int) -> None:
    """Copy one half of each delivery table (split by batch id) as a new delivery file."""
    for t in TABLES:
        table = pq.read_table(os.path.join(src_dir, f"{t}.parquet"))
        ids = table.column("_batch_id")
        cut = pc.approximate_median(ids).as_py()
        mask = pc.less_equal(ids, cut) if part == 1 else pc.greater(ids, cut)
        pq.write_table(table.filter(mask), os.path.join(dest, f"{t}-{part}.parquet"))


@pytest.fixture()
def arrivals(small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    _stage(small_dir, folder, 1)
    return folder


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_daily_demand_stream_restart(spark, small_dir, arrivals):
    root = new_run_dir(spark, "test_stream_daily")
    first = jobs.daily_demand_stream(spark, arrivals, root)
    assert first.count() > 0
    _stage(small_dir, arrivals, 2)
    again = jobs.daily_demand_stream(spark, arrivals, root)
    batch = demand.daily_part_qty(read_table(spark, small_dir, "order_lines"))
    assert _rows(again) == _rows(batch.select(*again.columns))
    # A restart with nothing new changes nothing.
    assert _rows(jobs.daily_demand_stream(spark, arrivals, root)) == _rows(again)


def test_customer_spend_stream_restart(spark, small_dir, arrivals):
    root = new_run_dir(spark, "test_stream_spend")
    accounts = read_table(spark, small_dir, "accounts")
    jobs.customer_spend_stream(spark, arrivals, accounts, root)
    _stage(small_dir, arrivals, 2)
    out = jobs.customer_spend_stream(spark, arrivals, accounts, root)
    batch = customers.lifetime_value(
        read_table(spark, small_dir, "purchase_orders"), read_table(spark, small_dir, "order_lines"), accounts
    )
    assert _rows(out) == _rows(batch)


def test_customer_spend_of_many_deliveries_with_lines_first(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    root = new_run_dir(spark, "test_stream_lines_first")
    accounts = read_table(spark, small_dir, "accounts")
    tables = {t: pq.read_table(os.path.join(small_dir, f"{t}.parquet")) for t in TABLES}
    for table, part, parts in [("order_lines", 0, 2), ("purchase_orders", 0, 3), ("purchase_orders", 1, 3), ("order_lines", 1, 2), ("purchase_orders", 2, 3)]:
        rows = tables[table]
        size = -(-len(rows) // parts)
        pq.write_table(rows.slice(part * size, size), os.path.join(folder, f"{table}-{part}.parquet"))
        out = jobs.customer_spend_stream(spark, folder, accounts, root)
    batch = customers.lifetime_value(*[read_table(spark, small_dir, t) for t in TABLES], accounts)
    assert _rows(out) == _rows(batch)


def test_totals_count_a_repeated_epoch_once(spark):
    # Made-up changes: an order and a line of one customer, then another line.
    schema = "o_custkey long, is_order boolean, order_day date, net decimal(38,4), seen timestamp"
    day = dt.date(2024, 5, 1)
    first = spark.createDataFrame([(7, True, day, None, None), (7, False, None, Decimal("2.5"), None)], schema)
    later = spark.createDataFrame([(7, False, None, Decimal("1.5"), None)], schema)
    totals = jobs.CustomerTotals(spark, new_run_dir(spark, "test_totals"))
    totals.add(first, 0)
    for _ in range(2):
        row = totals.add(later, 1).first()
        assert (row.order_count, row.dated_rows, row.first_order, row.ltv_exact, row.has_lines) == (1, 1, day, Decimal("4"), True)


def test_streamed_history_ends_with_the_metrics_of_all_rows(spark, small_dir):
    merged = streams.stream_scd2_microbatch(spark, small_dir)
    current = merged.where("is_current")
    metrics = customers.customer_metrics(*[read_table(spark, small_dir, t) for t in (*TABLES, "accounts")])
    of_touched = current.join(metrics.select("c_custkey"), "c_custkey", "left_semi").select(*metrics.columns)
    assert _rows(of_touched) == _rows(metrics)
    before = history.integrity_problems(read_table(spark, small_dir, "customer_metric_versions"), "c_custkey")
    overlaps = lambda found: {r.key for r in found.where("problem = 'overlap'").collect()}
    assert overlaps(history.integrity_problems(merged, "c_custkey")) <= overlaps(before)


def test_product_metrics_stream_restart(spark, small_dir, arrivals):
    root = new_run_dir(spark, "test_stream_products")
    products = read_table(spark, small_dir, "products")
    jobs.product_metrics_stream(spark, arrivals, products, root)
    _stage(small_dir, arrivals, 2)
    out = jobs.product_metrics_stream(spark, arrivals, products, root)
    orders = read_table(spark, small_dir, "purchase_orders")
    batch = demand.product_metrics(products, read_table(spark, small_dir, "order_lines"), demand.full_window(orders))
    assert _rows(out) == _rows(batch)


def test_append_only_streams_restart(spark, small_dir, arrivals):
    roots = {k: new_run_dir(spark, f"test_stream_{k}") for k in ("bronze", "dedupe", "late")}
    jobs.bronze_append_stream(spark, arrivals, roots["bronze"])
    jobs.dedupe_orders_stream(spark, arrivals, roots["dedupe"])
    jobs.late_order_alerts_stream(spark, arrivals, roots["late"])
    _stage(small_dir, arrivals, 2)
    bronze = jobs.bronze_append_stream(spark, arrivals, roots["bronze"])
    lines = read_table(spark, small_dir, "order_lines")
    assert bronze.count() == lines.count()
    assert bronze.exceptAll(lines).count() == 0 and lines.exceptAll(bronze).count() == 0
    deduped = jobs.dedupe_orders_stream(spark, arrivals, roots["dedupe"])
    orders = read_table(spark, small_dir, "purchase_orders")
    assert deduped.count() == orders.select("o_orderkey", "_batch_id").distinct().count()
    alerts = jobs.late_order_alerts_stream(spark, arrivals, roots["late"])
    _, want = duckdb_rows(small_dir, quality.LATE_ARRIVAL_ORDERS_SQL)
    assert alerts.count() == len(want)


@pytest.fixture()
def table_folders(spark, small_dir):
    """The delivery tables as Spark writes them: each a folder of part files."""
    folder = tempfile.mkdtemp(prefix="folders-", dir="/tmp")
    for t in TABLES:
        read_table(spark, small_dir, t).repartition(3).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def test_bronze_stream_reads_folders_of_part_files(spark, small_dir, table_folders, tmp_path):
    assert _rows(streams.stream_bronze_append(spark, table_folders)) == _rows(read_table(spark, small_dir, "order_lines"))
    assert _rows(streams.stream_daily_demand(spark, table_folders)) == _rows(streams.stream_daily_demand(spark, small_dir)) != []
    assert streams.stream_bronze_append(spark, str(tmp_path)).collect() == []


def test_deduped_orders_from_folders_of_part_files(spark, small_dir, table_folders, tmp_path):
    assert _rows(streams.stream_dedupe_orders(spark, table_folders)) == _rows(read_table(spark, small_dir, "purchase_orders").distinct())
    assert streams.stream_dedupe_orders(spark, str(tmp_path)).collect() == []


def test_late_order_alerts_from_folders_of_part_files(spark, small_dir, table_folders, tmp_path):
    assert _rows(streams.stream_late_order_alerts(spark, table_folders)) == _rows(quality.late_arrival_orders(spark, small_dir)) != []
    assert streams.stream_late_order_alerts(spark, str(tmp_path)).collect() == []
