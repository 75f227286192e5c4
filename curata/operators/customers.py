"""Customer ordering cadence, order values and lifetime value.

Money is summed exactly in decimal and turned into a double once at the end,
so results do not depend on partitioning or on the order rows arrive in.
Mean gaps are computed by telescoping (``(last - first) / (k - 1)``), which
needs no per-customer sort: a customer holding a large share of all orders
costs no more than any other, because each map task pre-aggregates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curata.functions.dates import calendar_date
from curata.functions.metrics import interval_bucket, mean_gap, purchase_frequency

NET_TYPE = "decimal(38,4)"

CUSTOMER_METRIC_COLUMNS = [
    "c_custkey",
    "avg_days_between_orders",
    "purchase_freq_per_year",
    "lifetime_value",
    "interval_bucket",
]
CUSTOMER_COMPARE_COLUMNS = CUSTOMER_METRIC_COLUMNS[1:]


# --------------------------------------------------------------------------
# Gaps and cadence
# --------------------------------------------------------------------------

def repeat_rows(df: DataFrame, count_col: str, chunk: int = 1 << 16, index_col: str | None = None) -> DataFrame:
    """Each row repeated ``count_col`` times (0 or less gives none).

    Copies are generated in chunks so that no single array holds more than
    ``chunk`` elements, whatever the count. With ``index_col`` each copy gets
    its 0-based copy number.
    """
    n = F.col(count_col)
    chunks = F.when(n > 0, F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int")))
    # Chunks of a busy key are dealt to all tasks before their rows are made.
    exploded = df.withColumn("_chunk", F.explode(chunks)).hint("rebalance")
    size = F.least(F.lit(chunk), n - F.col("_chunk") * chunk)
    out = exploded.withColumn("_copy", F.explode(F.sequence(F.lit(0), (size - 1).cast("int"))))
    if index_col:
        out = out.withColumn(index_col, F.col("_chunk").cast("long") * chunk + F.col("_copy"))
    return out.drop("_chunk", "_copy")


def order_gaps(orders: DataFrame) -> DataFrame:
    """Every order row with the customer's previous order date and the gap in days.

    Within a customer, rows are ordered by date with NULL dates first. The
    output depends only on how many rows each (customer, date) has: the first
    row of a date follows the previous distinct date, the others follow a row
    of the same date (gap 0). So the rows are counted per (customer, date)
    first (map-side partial aggregation), the previous distinct date is found
    with a window over those counts (at most one row per calendar day per
    customer, however many orders a customer has), and the rows are generated
    again from the counts in one pass.
    """
    counted = orders.groupBy(
        F.col("o_custkey"), calendar_date("o_orderdate").alias("o_orderdate")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    by_day = Window.partitionBy("o_custkey").orderBy(F.col("o_orderdate").asc_nulls_first())
    # NULL dates sort first, so the first dated row follows a NULL or nothing.
    with_prev = counted.withColumn("_prev", F.lag("o_orderdate").over(by_day))
    copies = repeat_rows(with_prev, "_rows", index_col="_i")
    prev = F.when(F.col("_i") == 0, F.col("_prev")).otherwise(F.col("o_orderdate"))
    return copies.select(
        "o_custkey",
        "o_orderdate",
        prev.alias("prev_date"),
        F.datediff("o_orderdate", prev).cast("int").alias("interval_days"),
    )


def cadence_aggregates() -> list:
    """Aggregate expressions of the cadence over a customer's order rows."""
    d = calendar_date("o_orderdate")
    return [
        F.min(d).alias("first_order"),
        F.max(d).alias("last_order"),
        F.count(F.lit(1)).alias("order_count"),
        F.count(d).alias("dated_rows"),
    ]


def order_cadence(orders: DataFrame) -> DataFrame:
    """Per customer (NULL is a group): mean gap, first/last order, count, frequency."""
    agg = orders.groupBy("o_custkey").agg(*cadence_aggregates())
    return agg.select(
        "o_custkey",
        mean_gap("first_order", "last_order", "dated_rows").alias("avg_days_between_orders"),
        "first_order",
        "last_order",
        F.col("order_count").cast("bigint").alias("order_count"),
        purchase_frequency(
            "order_count", F.datediff("last_order", "first_order")
        ).alias("purchase_freq_per_year"),
    )


# --------------------------------------------------------------------------
# Values
# --------------------------------------------------------------------------

def line_net():
    """Net value of a line: price x (1 - discount); NULL if either is."""
    return F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))


def order_net_exact(lines: DataFrame) -> DataFrame:
    """Net value per order key as an exact decimal: sum of price x (1 - discount).

    A line with a NULL discount adds nothing; all NULL gives NULL.
    """
    return lines.groupBy("l_orderkey").agg(F.sum(line_net()).cast(NET_TYPE).alias("order_net"))


def order_net(lines: DataFrame) -> DataFrame:
    """Net value per order key, as the nearest double."""
    return order_net_exact(lines).select(
        "l_orderkey", F.col("order_net").cast("double").alias("order_net")
    )


def lifetime_value(orders: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with at least one order row that has lines: summed order net.

    Orders are summed per customer before meeting the accounts, so a hot
    customer is pre-aggregated on the map side; account keys are unique, which
    makes the inner join after the aggregation equivalent to joining first.
    """
    nets = order_net_exact(lines)
    pairs = orders.select("o_orderkey", "o_custkey").join(
        nets, orders["o_orderkey"] == nets["l_orderkey"], "inner"
    )
    per_customer = pairs.groupBy("o_custkey").agg(F.sum("order_net").alias("ltv"))
    return (
        per_customer.join(
            accounts.select("c_custkey"),
            per_customer["o_custkey"] == accounts["c_custkey"],
            "inner",
        )
        .select("c_custkey", F.col("ltv").cast("double").alias("lifetime_value"))
    )


# --------------------------------------------------------------------------
# Customer metrics
# --------------------------------------------------------------------------

def customer_aggregates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One pass over the orders: cadence and spend per ``o_custkey``.

    Every order row meets its order's net (left join, so orders without lines
    still count towards cadence); ``has_lines`` records whether any of the
    customer's rows found lines.
    """
    nets = order_net_exact(lines).withColumn("_has_lines", F.lit(True))
    joined = orders.select("o_orderkey", "o_custkey", "o_orderdate").join(
        nets, orders["o_orderkey"] == nets["l_orderkey"], "left"
    )
    return joined.groupBy("o_custkey").agg(
        *cadence_aggregates(),
        F.sum("order_net").alias("ltv_exact"),
        F.max("_has_lines").alias("has_lines"),
    )


def metrics_from_aggregates(
    aggs: DataFrame, accounts: DataFrame, extra_account_cols=(), carry=()
) -> DataFrame:
    """Customer metrics from per-customer aggregates and the accounts.

    ``extra_account_cols`` are copied from the account, ``carry`` from the
    aggregate row.
    """
    qualified = aggs.where(F.col("has_lines"))
    acc = accounts.select("c_custkey", *extra_account_cols)
    joined = qualified.join(acc, qualified["o_custkey"] == acc["c_custkey"], "inner")
    gap = mean_gap("first_order", "last_order", "dated_rows")
    return joined.select(
        "c_custkey",
        gap.alias("avg_days_between_orders"),
        purchase_frequency("order_count", F.datediff("last_order", "first_order")).alias(
            "purchase_freq_per_year"
        ),
        F.col("ltv_exact").cast("double").alias("lifetime_value"),
        interval_bucket(gap).alias("interval_bucket"),
        *extra_account_cols,
        *carry,
    )


def customer_metrics(
    orders: DataFrame, lines: DataFrame, accounts: DataFrame, extra_account_cols=()
) -> DataFrame:
    """Per account with ordered lines: cadence, frequency, lifetime value, bucket."""
    return metrics_from_aggregates(customer_aggregates(orders, lines), accounts, extra_account_cols)


def segment_label(col: str = "c_mktsegment"):
    """Market segment without surrounding blanks and tabs, upper case; NULL -> UNKNOWN."""
    return F.coalesce(F.upper(F.btrim(F.col(col), F.lit(" \t"))), F.lit("UNKNOWN"))


def customer_metrics_by_segment(orders: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers, mean lifetime value and mean frequency per segment and nation."""
    m = customer_metrics(orders, lines, accounts, extra_account_cols=("c_mktsegment", "c_nationkey"))
    return (
        m.withColumn("segment", segment_label())
        .groupBy("segment", "c_nationkey")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("lifetime_value").alias("avg_lifetime_value"),
            F.avg("purchase_freq_per_year").alias("avg_purchase_freq"),
        )
    )


def cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month of first order and later month: customers still ordering, their orders and spend.

    ``orders`` and ``lines`` hold each order and line once; orders without a
    customer or a date are left out. Orders are summed per customer and month
    first, so the window that finds a customer's first month sees one row a month.
    """
    known = orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
    month = F.trunc(calendar_date("o_orderdate"), "month").alias("month")
    placed = known.select("o_orderkey", "o_custkey", month).join(order_net_exact(lines), F.col("o_orderkey") == F.col("l_orderkey"), "left")
    monthly = placed.groupBy("o_custkey", "month").agg(F.count("*").alias("orders"), F.sum("order_net").alias("net"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("o_custkey")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = monthly.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.coalesce(F.sum("net").cast("double"), F.lit(0.0)).alias("net_value")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    cells = cells.withColumn("cohort_size", size)
    return cells.select("cohort_month", "months_since", "cohort_size", "customers", "orders", (F.col("customers") / F.col("cohort_size")).alias("retention"), "net_value")


# --------------------------------------------------------------------------
# Incremental refresh
# --------------------------------------------------------------------------

def touched_customers(orders_all: DataFrame, orders_new: DataFrame, lines_new: DataFrame) -> DataFrame:
    """Customer keys whose metrics new deliveries can change.

    A customer is touched by a new order row of its own, or by a new line of
    any order it holds a row for (lines may arrive long after their order).
    """
    new_line_orders = lines_new.select(F.col("l_orderkey").alias("_k")).distinct()
    via_lines = orders_all.join(new_line_orders, orders_all["o_orderkey"] == new_line_orders["_k"], "left_semi")
    return (
        orders_new.select("o_custkey")
        .unionByName(via_lines.select("o_custkey"))
        .where(F.col("o_custkey").isNotNull())
        .distinct()
    )


def recompute_touched(
    orders_all: DataFrame, lines_all: DataFrame, orders_new: DataFrame, lines_new: DataFrame
) -> DataFrame:
    """Aggregates of the customers new deliveries touch, recomputed from all their rows.

    Only the touched customers' order rows and the lines of those orders are
    read through (semi joins on the touched keys), so only their rows are
    shuffled.
    """
    touched = touched_customers(orders_all, orders_new, lines_new)
    their_orders = orders_all.join(touched, "o_custkey", "left_semi")
    their_keys = their_orders.select(F.col("o_orderkey").alias("_k")).distinct()
    their_lines = lines_all.join(their_keys, lines_all["l_orderkey"] == their_keys["_k"], "left_semi")
    return customer_aggregates(their_orders, their_lines)


def refresh_aggregates(
    state: DataFrame,
    orders_all: DataFrame,
    lines_all: DataFrame,
    orders_new: DataFrame,
    lines_new: DataFrame,
) -> DataFrame:
    """Per-customer aggregates after new deliveries, recomputing touched customers only.

    ``state`` holds ``customer_aggregates`` of the rows seen before. Untouched
    customers keep their state rows; touched ones are recomputed.
    """
    touched = touched_customers(orders_all, orders_new, lines_new)
    recomputed = recompute_touched(orders_all, lines_all, orders_new, lines_new)
    kept = state.join(touched, "o_custkey", "left_anti")
    return kept.unionByName(recomputed)
