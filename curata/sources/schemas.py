"""Declared schemas of the tables the curation jobs read.

Business dates arrive as ``timestamp_ntz`` at midnight; delivery and validity
times are UTC instants (``timestamp``); money is ``decimal(15,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PURCHASE_ORDERS = _schema(
    ("o_orderkey", T.LongType()),
    ("o_custkey", T.LongType()),
    ("o_orderstatus", T.StringType()),
    ("o_totalprice", _MONEY),
    ("o_orderdate", T.TimestampNTZType()),
    ("o_orderpriority", T.StringType()),
    ("o_clerk", T.StringType()),
    ("o_shippriority", T.IntegerType()),
    ("o_comment", T.StringType()),
    ("_ingested_at", T.TimestampType()),
    ("_batch_id", T.LongType()),
)

ORDER_LINES = _schema(
    ("l_orderkey", T.LongType()),
    ("l_partkey", T.LongType()),
    ("l_suppkey", T.LongType()),
    ("l_linenumber", T.IntegerType()),
    ("l_quantity", _MONEY),
    ("l_extendedprice", _MONEY),
    ("l_discount", _MONEY),
    ("l_tax", _MONEY),
    ("l_returnflag", T.StringType()),
    ("l_linestatus", T.StringType()),
    ("l_shipdate", T.TimestampNTZType()),
    ("l_commitdate", T.TimestampNTZType()),
    ("l_receiptdate", T.TimestampNTZType()),
    ("l_shipinstruct", T.StringType()),
    ("l_shipmode", T.StringType()),
    ("l_comment", T.StringType()),
    ("_ingested_at", T.TimestampType()),
    ("_batch_id", T.LongType()),
)

PRODUCTS = _schema(
    ("p_partkey", T.LongType()),
    ("p_name", T.StringType()),
    ("p_mfgr", T.StringType()),
    ("p_brand", T.StringType()),
    ("p_type", T.StringType()),
    ("p_size", T.IntegerType()),
    ("p_container", T.StringType()),
    ("p_retailprice", _MONEY),
    ("p_comment", T.StringType()),
)

ACCOUNTS = _schema(
    ("c_custkey", T.LongType()),
    ("c_name", T.StringType()),
    ("c_address", T.StringType()),
    ("c_nationkey", T.IntegerType()),
    ("c_phone", T.StringType()),
    ("c_acctbal", _MONEY),
    ("c_mktsegment", T.StringType()),
    ("c_comment", T.StringType()),
)

_VALIDITY = (
    ("_start_ts", T.TimestampType()),
    ("_end_ts", T.TimestampType()),
    ("is_current", T.BooleanType()),
)

CUSTOMER_METRIC_VERSIONS = _schema(
    ("c_custkey", T.LongType()),
    ("avg_days_between_orders", T.DoubleType()),
    ("purchase_freq_per_year", T.DoubleType()),
    ("lifetime_value", T.DoubleType()),
    ("interval_bucket", T.StringType()),
    *_VALIDITY,
)

DEMAND_VERSIONS = _schema(
    ("partkey", T.LongType()),
    ("ADI", T.DoubleType()),
    ("cv2", T.DoubleType()),
    ("avg_qty", T.DoubleType()),
    ("demand_class", T.StringType()),
    *_VALIDITY,
)

EVENTS = _schema(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
    ("value", T.DoubleType()),
    ("props", T.StringType()),
)

DECLARED: dict[str, T.StructType] = {
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "accounts": ACCOUNTS,
    "customer_metric_versions": CUSTOMER_METRIC_VERSIONS,
    "demand_versions": DEMAND_VERSIONS,
    "events": EVENTS,
}

# Columns that identify one delivered copy of a row: rows equal on these are
# exact re-deliveries of each other.
DELIVERY_KEYS: dict[str, list[str]] = {
    "purchase_orders": ["o_orderkey", "_batch_id"],
    "order_lines": ["l_orderkey", "l_linenumber", "_batch_id"],
}
