"""Sales reports: subtotals, how complete a month's figures are, the share of products, and products that sell together."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.dates import calendar_date, utc_date
from curata.operators.customers import line_net
from curata.sources.storage import cut_lineage

DIMENSIONS = ("month", "nation", "segment")


def _net() -> Column:
    """Exact net value of a line; one with a NULL discount adds nothing."""
    return F.coalesce(line_net(), F.lit(0))


def _subtotals(rows: DataFrame, dimensions: tuple[str, ...], always: tuple[str, ...], customers: Column) -> DataFrame:
    """Sums over every combination of ``dimensions`` that keeps those of ``always``."""
    free = [d for d in dimensions if d not in always]
    sets = [[F.col(d) for d in dimensions if d in always or k >> free.index(d) & 1] for k in range(1 << len(free))]
    kept = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions])
    sums = rows.groupingSets(sets, *dimensions).agg(
        kept.alias("level"), F.sum("net_value").cast("double").alias("net_value"), F.sum("orders").alias("orders"), customers.alias("customers")
    )
    missing = {d: F.lit(None).cast("date" if d == "month" else "string") for d in DIMENSIONS if d not in dimensions}
    return sums.withColumns({"level": F.when(F.col("level") == "", "all").otherwise(F.col("level")), **missing}).select("level", *DIMENSIONS, "net_value", "orders", "customers")


def sales_subtotals(lines: DataFrame, orders: DataFrame, accounts: DataFrame, nations: DataFrame) -> DataFrame:
    """Net value, orders and customers by order month, nation and market segment, with all subtotals.

    ``lines`` and ``orders`` hold each line and order once. A missing value is
    NULL and forms its own group. Customers have one nation and segment, so they
    are counted as rows: one per month where the month is kept, else one in all.
    """
    nets = lines.groupBy("l_orderkey").agg(F.sum(_net()).alias("net_value"))
    buyers = accounts.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    buyers = buyers.select("c_custkey", F.col("n_name").alias("nation"), F.upper(F.btrim("c_mktsegment", F.lit(" \t"))).alias("segment"))
    month = F.trunc(calendar_date("o_orderdate"), "month").alias("month")
    sold = nets.join(orders.select("o_orderkey", "o_custkey", month), F.col("l_orderkey") == F.col("o_orderkey"), "left")
    monthly = sold.groupBy("o_custkey", "month").agg(F.sum("net_value").alias("net_value"), F.count("*").alias("orders"))
    monthly = cut_lineage(monthly.join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left"))
    overall = monthly.groupBy("o_custkey", "nation", "segment").agg(F.sum("net_value").alias("net_value"), F.sum("orders").alias("orders"))
    count = F.count("o_custkey")
    return _subtotals(monthly, DIMENSIONS, ("month",), count).unionByName(_subtotals(overall, DIMENSIONS[1:], (), count))


def sales_completeness(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """How much of each order month's sales was known after how many months.

    Both tables hold all deliveries. A line counts as last delivered, and is known
    once it and its order have first arrived.
    """
    last = lambda *columns: F.max(F.struct("_ingested_at", "_batch_id", *columns)).alias("last")
    lines = lines.groupBy("l_orderkey", "l_linenumber").agg(last(_net().alias("net")), F.min("_ingested_at").alias("line_seen"))
    orders = orders.groupBy("o_orderkey").agg(last("o_orderdate"), F.min("_ingested_at").alias("order_seen")).where("last.o_orderdate IS NOT NULL")
    orders = orders.select("o_orderkey", F.trunc(calendar_date("last.o_orderdate"), "month").alias("order_month"), "order_seen")
    known = utc_date(F.greatest("line_seen", "order_seen"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    later = (months(known) - months(F.col("order_month"))).cast("int").alias("months_later")
    found = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("order_month", later).agg(F.count("*").alias("lines"), F.sum("last.net").alias("added"))
    month = Window.partitionBy("order_month")
    found = found.withColumn("known", F.sum("added").over(month.orderBy("months_later"))).withColumn("final", F.sum("added").over(month))
    share = F.when(F.col("final") != 0, F.col("known").cast("double") / F.col("final").cast("double"))
    return found.select("order_month", "months_later", "lines", F.col("added").cast("double").alias("added_value"), F.col("known").cast("double").alias("known_value"), share.alias("known_share"))


def abc_classes(products: DataFrame, lines: DataFrame, a_share: Decimal = Decimal("0.8"), b_share: Decimal = Decimal("0.95")) -> DataFrame:
    """Class products by the share of all sales that better-selling ones make up: partkey, net_value, share_above, abc_class.

    ``lines`` holds each line once. Net values are ranked in ranges whose sums
    give each range what lies above it, so no task sorts all products.
    """
    nets = lines.where("l_partkey IS NOT NULL").groupBy("l_partkey").agg(F.sum(_net()).cast("decimal(30,4)").alias("net"))
    sold = products.select(F.col("p_partkey").alias("partkey")).join(nets, F.col("partkey") == F.col("l_partkey"), "left")
    sold = cut_lineage(sold.select("partkey", F.coalesce("net", F.lit(0).cast("decimal(30,4)")).alias("net")))
    values = sold.where("net > 0").groupBy("net").agg(F.sum("net").alias("sum")).repartitionByRange(F.desc("net")).withColumn("part", F.spark_partition_id())
    values = cut_lineage(values)
    parts = values.groupBy("part").agg(F.sum("sum").alias("part_sum"))
    before = F.sum("part_sum").over(Window.orderBy("part")) - F.col("part_sum")  # one row for each partition
    parts = parts.select("part", before.alias("before"), F.sum("part_sum").over(Window.partitionBy()).alias("total"))
    above = F.col("before") + F.sum("sum").over(Window.partitionBy("part").orderBy(F.desc("net"))) - F.col("sum")
    values = values.join(F.broadcast(parts), "part").select("net", above.cast("decimal(32,4)").alias("above"), F.col("total").cast("decimal(32,4)").alias("total"))
    total = values.agg(F.max("total")).first()[0]
    ranked = sold.join(values.drop("total"), "net", "left")
    whole = F.lit(total).cast("decimal(32,4)")
    above = F.when(F.col("net") <= 0, whole).otherwise(F.col("above"))
    below = lambda share: F.col("above") < whole * F.lit(share).cast("decimal(5,4)")
    abc = F.when(F.col("net") <= 0, "C").when(below(a_share), "A").when(below(b_share), "B").otherwise("C")
    share = above.cast("double") / whole.cast("double")
    return ranked.select("partkey", F.col("net").cast("double").alias("net_value"), share.alias("share_above"), abc.alias("abc_class"))


def bought_together(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Sets of two or more products that at least ``min_orders`` orders contain, with their lift.

    Lift compares a set's share of orders with what its members' shares would give by chance.
    Sets grow by one product at a time, and only those that enough orders contain grow on. They
    start with their rarest product, so few reach the products that most orders contain.
    """
    baskets = lines.where("l_partkey IS NOT NULL").groupBy("l_orderkey").agg(F.collect_set("l_partkey").alias("items"))
    baskets = cut_lineage(baskets)
    n = baskets.count()
    bought = baskets.select("l_orderkey", F.explode("items").alias("item"))
    single = cut_lineage(bought.groupBy("item").agg(F.count("*").alias("item_freq")).where(F.col("item_freq") >= min_orders))
    held, first, sets = bought.join(single, "item"), [], []  # sets in each order: their first members, then one more item
    while True:
        items = F.array_sort(F.collect_list(F.struct("item_freq", "item"))).alias("items")
        alike = cut_lineage(held.groupBy("l_orderkey", *first).agg(items).where("size(items) > 1"))
        pairs = alike.select("l_orderkey", *first, "items", F.posexplode("items").alias("at", "member"))
        member = f"member_{len(first) + 1}"
        later = F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("later")
        larger = pairs.select("l_orderkey", *first, F.col("member.item").alias(member), later).select("l_orderkey", *first, member, "later.*")
        first = [*first, member]
        often = cut_lineage(larger.groupBy(*first, "item").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders))
        sets.append(often.select(F.array_sort(F.array(*first, "item")).alias("products"), "orders"))
        if often.isEmpty():
            break
        held = larger.join(often.drop("orders"), [*first, "item"], "left_semi")
    members = reduce(DataFrame.union, sets).withColumn("item", F.explode("products")).join(single, "item").groupBy("products", "orders")
    chance = F.aggregate(F.array_sort(F.collect_list("item_freq")), F.lit(1.0), lambda product, freq: product * freq / n)
    return members.agg(chance.alias("chance")).select("products", F.size("products").alias("size"), "orders", (F.col("orders") / n / F.col("chance")).alias("lift"))
