"""Data-quality tests and quarantine.

A test returns its failing rows, so an empty result is a pass. Tests are
grouped aggregates or semi/anti joins; none collects rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.sources.storage import cut_lineage


def unique_failures(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values without NULL parts that occur in more than one row, with their count."""
    no_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(no_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null_failures(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Rows with a NULL in ``column`` (optionally only the ``keep`` columns)."""
    rows = df.where(F.col(column).isNull())
    return rows.select(*keep) if keep else rows


@dataclass(frozen=True)
class DeclaredTest:
    table: str
    columns: tuple[str, ...]
    test: str  # 'unique' or 'not_null'


# The declared tests on the key columns of the raw tables, in report order.
MODEL_TESTS = (
    DeclaredTest("purchase_orders", ("o_orderkey",), "unique"),
    DeclaredTest("purchase_orders", ("o_orderkey",), "not_null"),
    DeclaredTest("products", ("p_partkey",), "unique"),
    DeclaredTest("products", ("p_partkey",), "not_null"),
    DeclaredTest("accounts", ("c_custkey",), "unique"),
    DeclaredTest("accounts", ("c_custkey",), "not_null"),
    DeclaredTest("order_lines", ("l_orderkey",), "not_null"),
    DeclaredTest("order_lines", ("l_orderkey", "l_linenumber"), "unique"),
)


class ChecksFailed(AssertionError):
    """At least one declared test found failures."""


def run_model_checks(spark: SparkSession, tables: dict[str, DataFrame], tests=MODEL_TESTS) -> DataFrame:
    """One row per declared test: table, columns, test, failures, status.

    Each table is read once: its rows are counted per combination of all the
    columns its tests mention (map-side partial aggregation), and every test
    on that table is answered from those counts. Every test is reported even
    when another fails.
    """
    by_table: dict[str, list[str]] = {}
    for t in tests:
        cols = by_table.setdefault(t.table, [])
        cols += [c for c in t.columns if c not in cols]
    counted = {
        name: tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        for name, cols in by_table.items()
    }
    rows = []
    for t in tests:
        c = counted[t.table]
        if t.test == "not_null":
            null_any = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in t.columns])
            failures = c.where(null_any).agg(F.sum("_n").alias("failures"))
        else:
            none_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in t.columns])
            per_key = c.where(none_null).groupBy(*t.columns).agg(F.sum("_n").alias("_n"))
            failures = per_key.where(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(
            failures.select(
                F.lit(t.table).alias("table_name"),
                F.lit(",".join(t.columns)).alias("column_name"),
                F.lit(t.test).alias("test"),
                F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
            )
        )
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def raise_on_failures(report: DataFrame) -> DataFrame:
    """Signal a failed run when any test failed; returns the report otherwise."""
    failed = report.where(F.col("status") == "fail").collect()
    if failed:
        names = ", ".join(f"{r.test}({r.table_name}.{r.column_name})={r.failures}" for r in failed)
        raise ChecksFailed(f"model checks failed: {names}")
    return report


def _missing(keys: DataFrame, key: str, referenced: DataFrame, ref_key: str) -> DataFrame:
    """Distinct non-NULL values of ``keys[key]`` that ``referenced[ref_key]`` lacks."""
    k = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    r = referenced.select(F.col(ref_key).alias("_r")).distinct()
    return k.join(r, k["_k"] == r["_r"], "left_anti")


def _counts_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key`` (NULL is a group), counted map-side first."""
    return df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))


def referential_integrity(
    orders: DataFrame, lines: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Counts of broken references, one row per check (always all seven).

    Each side is first reduced to row counts per key (a hot product or a
    reseller account becomes one row), then three full outer joins of those
    counts answer all checks with conditional sums: lines against order keys,
    lines against product keys, orders against account keys.
    """
    lines_by_order = _counts_by(lines, "l_orderkey")
    lines_by_product = _counts_by(lines, "l_partkey")
    orders_by_key = orders.select(F.col("o_orderkey").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    product_keys = products.select(F.col("p_partkey").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    orders_by_account = _counts_by(orders, "o_custkey")
    accounts_by_key = accounts.groupBy(F.col("c_custkey").alias("_r")).agg(F.count(F.lit(1)).alias("_m"))

    def outer(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left["_k"] == right["_r"], "full_outer")

    unmatched = F.col("_r").isNull()
    lo = outer(lines_by_order, orders_by_key.withColumn("_o", F.lit(1))).agg(
        F.sum(F.when(F.col("_n").isNotNull() & unmatched, F.col("_n"))).alias("line_without_order"),
        F.count(F.when(F.col("_k").isNull() & F.col("_o").isNotNull(), F.lit(1))).alias("order_without_lines"),
    )
    lp = outer(lines_by_product, product_keys).agg(
        F.sum(F.when(F.col("_n").isNotNull() & F.col("_k").isNull(), F.col("_n"))).alias("line_null_product"),
        F.sum(F.when(F.col("_k").isNotNull() & unmatched, F.col("_n"))).alias("line_unknown_product"),
    )
    oa = outer(orders_by_account, accounts_by_key).agg(
        F.sum(F.when(F.col("_n").isNotNull() & F.col("_k").isNull(), F.col("_n"))).alias("order_null_account"),
        F.sum(F.when(F.col("_k").isNotNull() & unmatched, F.col("_n"))).alias("order_unknown_account"),
        F.sum(F.when(F.col("_n").isNull(), F.col("_m"))).alias("account_without_orders"),
    )

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("failures")) for n in names])
        return df.select(F.explode(pairs).alias("_c")).select(
            "_c.check", F.coalesce(F.col("_c.failures"), F.lit(0)).cast("bigint").alias("failures")
        )

    return (
        rows(lo, ["line_without_order", "order_without_lines"])
        .unionByName(rows(lp, ["line_null_product", "line_unknown_product"]))
        .unionByName(rows(oa, ["order_null_account", "order_unknown_account", "account_without_orders"]))
    )


QUARANTINE_REASONS = (
    "null_partkey",
    "unknown_order",
    "unknown_product",
    "null_shipdate",
    "null_discount",
    "nonpositive_quantity",
)


FEW_KEYS = 2_000_000  # about 60 MB in the memory of each executor


def _few_or_all(keys: DataFrame) -> DataFrame:
    """The keys, found once; marked to be sent to all executors if they are few."""
    keys = cut_lineage(keys)
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def classify_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first test it fails, NULL when clean.

    The lines meet only the keys that are missing from the orders and the
    products, which are found from distinct keys first. As long as those are
    few, every task gets them all and the lines stay where they are; each line
    keeps its multiplicity.
    """
    no_order = _few_or_all(_missing(lines, "l_orderkey", orders, "o_orderkey")).withColumn("_no_order", F.lit(True))
    no_product = _few_or_all(_missing(lines, "l_partkey", products, "p_partkey")).withColumn("_no_product", F.lit(True))
    flagged = lines.join(no_order, lines["l_orderkey"] == no_order["_k"], "left").drop("_k").join(
        no_product, lines["l_partkey"] == no_product["_k"], "left"
    ).drop("_k")
    reason = (
        F.when(F.col("l_partkey").isNull(), "null_partkey")
        .when(F.col("_no_order").isNotNull() | F.col("l_orderkey").isNull(), "unknown_order")
        .when(F.col("_no_product").isNotNull(), "unknown_product")
        .when(F.col("l_shipdate").isNull(), "null_shipdate")
        .when(F.col("l_discount").isNull(), "null_discount")
        .when(F.col("l_quantity") <= 0, "nonpositive_quantity")
    )
    return flagged.withColumn("reason", reason).drop("_no_order", "_no_product")


def quarantine_columns(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "l_orderkey", "l_linenumber", "l_partkey", "_batch_id", "reason"
    )
