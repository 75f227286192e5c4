"""Product sets, ABC limits, rollbacks and load months on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import subprocess
import sys
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from curata.operators import history, sales
from curata.plans import incremental, jobs
from curata.plans import history as history_plans
from curata.plans.history import CUSTOMER_COMPARE, CUSTOMER_KEY
from curata.plans.inputs import UTC, Inputs
from curata.sources import sinks
from curata.sources.storage import join, new_name, new_run_dir


def test_product_sets_equal_counting_all_subsets(spark):
    rng = random.Random(1)
    baskets = {k: {int(rng.paretovariate(0.8)) % 12 for _ in range(rng.randint(1, 6))} for k in range(200)}
    rows = [(k, p) for k, b in baskets.items() for p in b] + [(0, p) for p in baskets[0]] + [(999, None)]
    counts = {}
    for basket in baskets.values():
        for size in range(1, len(basket) + 1):
            for products in combinations(sorted(basket), size):
                counts[products] = counts.get(products, 0) + 1
    found = {tuple(r.products): r for r in sales.bought_together(spark.createDataFrame(rows, "l_orderkey long, l_partkey long"), 9).collect()}
    assert found.keys() == {p for p, n in counts.items() if n >= 9 and len(p) > 1} and max(map(len, found)) > 2
    for products, r in found.items():
        chance = 1.0
        for p in products:
            chance *= counts[(p,)] / 200
        assert (r.orders, r.size) == (counts[products], len(products)) and r.lift == pytest.approx(counts[products] / 200 / chance)
    assert sales.bought_together(spark.createDataFrame([], "l_orderkey long, l_partkey long")).collect() == []


BASKETS_IN_LITTLE_MEMORY = """
import sys
from pyspark.sql import SparkSession
from curata.operators import sales
conf = {"spark.driver.memory": "512m", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": sys.argv[1], "spark.sql.warehouse.dir": sys.argv[1]}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
lines = spark.range(900_000).selectExpr("id div 6 AS l_orderkey", "CAST(20000 * pow(pmod(xxhash64(id), 1000000) / 1e6, 2) AS long) AS l_partkey")
assert sales.bought_together(lines).count() > 100
"""


def test_product_sets_of_many_orders_need_little_memory(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", BASKETS_IN_LITTLE_MEMORY, str(tmp_path)], env=os.environ | {"PYTHONPATH": repo}, check=True, timeout=300)


def test_abc_limits_are_exact(spark):
    nets = {1: 80, 2: 15, 3: 5, 4: 0, 5: -3, 6: 5}
    products = spark.createDataFrame([(k,) for k in nets], "p_partkey long")
    lines = spark.createDataFrame([(k, Decimal(n), Decimal(0)) for k, n in nets.items()], "l_partkey long, l_extendedprice decimal(15,2), l_discount decimal(15,2)")
    classes = lambda *shares: "".join(r.abc_class for r in sales.abc_classes(products, lines, *shares).orderBy("partkey").collect())
    assert classes() == "AABCCB"  # 80 of 105 lie above the second product, 95 above the third and sixth
    assert classes(Decimal("0.5"), Decimal("0.7")) == "ACCCCC"
    assert [r.share_above for r in sales.abc_classes(products, lines.where("false")).collect()] == [None] * 6


def test_rollback_undoes_loads(spark, small_dir):
    i = Inputs(spark, small_dir)
    root, schema = new_run_dir(spark, "rollback_test"), new_name("rollback_test")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    target = jobs.HistoryTarget(f"{schema}.h", join(root, "h"), CUSTOMER_KEY, CUSTOMER_COMPARE)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    before = i.customer_history.where("NOT is_current OR _end_ts IS NULL")
    as_of = dt.datetime(2025, 1, 1, 2, tzinfo=UTC)
    snapshot = before.where("is_current").select(*CUSTOMER_KEY, *CUSTOMER_COMPARE).dropDuplicates(CUSTOMER_KEY).withColumn("lifetime_value", F.col("lifetime_value") + 1)
    jobs.load_history(spark, target, snapshot, as_of, seed=before)
    assert rows(spark.table(target.table)) != rows(before)
    for _ in range(2):
        assert rows(history_plans.history_rollback_job(spark, small_dir, as_of, target.table, root)) == rows(before)
    assert rows(history.roll_back(before, dt.datetime(2030, 1, 1, tzinfo=UTC))) == rows(before)


def test_loads_a_microsecond_apart_keep_their_feeds(spark):
    root, schema = new_run_dir(spark, "feeds_test"), new_name("feeds_test")
    sinks.ensure_schema(spark, schema, join(root, "_schema"))
    target = jobs.HistoryTarget(f"{schema}.h", join(root, "h"), ["k"], ["v"])
    times = [dt.datetime(2025, 1, 1, 2, 0, 0, micros, tzinfo=UTC) for micros in (0, 1)]
    for value, as_of in enumerate(times):
        jobs.load_history(spark, target, spark.createDataFrame([(1, value)], "k int, v int"), as_of)
    assert [jobs.read_change_feed(spark, target, as_of).count() for as_of in times] == [1, 3]


def test_backfill_keeps_to_its_months(spark, small_dir, tmp_path):
    """One early order counts in the first load; one after the last month changes nothing."""
    i = Inputs(spark, small_dir)
    day = lambda text: F.lit(text).cast("timestamp_ntz")
    few = i.orders.where("o_orderdate < '2018-04-01'")
    moved = few.withColumn("o_orderdate", F.when(F.col("o_orderdate") < "2018-01-15", day("2017-05-05")).otherwise(F.col("o_orderdate")))
    late = few.limit(50).withColumn("o_orderdate", day("2025-02-01"))
    histories = []
    for name, orders in (("a", moved), ("b", moved.unionByName(late))):
        for table, df in (("purchase_orders", orders), ("order_lines", i.lines), ("accounts", i.accounts)):
            df.write.parquet(join(str(tmp_path), name, f"{table}.parquet"))
        histories.append(incremental.history_backfill_monthly(spark, join(str(tmp_path), name), last_month=dt.date(2018, 5, 1)))
    a, b = (sorted(map(tuple, h.collect()), key=str) for h in histories)
    assert a == b and {r[5].month for r in a} == {2, 3, 4}
    sold = i.lines.select("l_orderkey").distinct()
    early = moved.where("o_orderdate < '2018-02-01'").join(sold, F.col("o_orderkey") == F.col("l_orderkey")).join(i.accounts, F.col("o_custkey") == F.col("c_custkey"))
    assert {r[0] for r in a if r[5].month == 2} == {r.o_custkey for r in early.select("o_custkey").distinct().collect()}
