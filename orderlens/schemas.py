"""Schemas of the order-analytics data model.

Every field is nullable. Ids are text so that leading zeros and case survive;
money is double with two decimals; dates travel as ``yyyy-MM-dd`` text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# Type names accepted in (name, type) field lists, and the Spark type of each.
TYPE_NAMES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "short": T.ShortType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "array_int": T.ArrayType(T.IntegerType()),
    "array_string": T.ArrayType(T.StringType()),
}


def schema_from_fields(fields: Iterable[tuple[str, str]]) -> T.StructType:
    """Build a nullable ``StructType`` from (field name, type name) pairs.

    An unknown type name raises ``KeyError`` naming the accepted ones.
    """
    out = []
    for name, type_name in fields:
        if type_name not in TYPE_NAMES:
            raise KeyError(f"unknown type name {type_name!r} for field {name!r}; accepted: {sorted(TYPE_NAMES)}")
        out.append(T.StructField(name, TYPE_NAMES[type_name], nullable=True))
    return T.StructType(out)


# The order-line event: the five line fields, the order header's fields, the
# product's fields and the customer's fields, in wire order.
EVENT_FIELDS: list[tuple[str, str]] = [
    ("order_item_id", "string"),
    ("order_id", "string"),
    ("product_id", "string"),
    ("quantity", "int"),
    ("unit_price", "double"),
    ("customer_id", "string"),
    ("order_date", "string"),
    ("total_amount", "double"),
    ("payment_method", "string"),
    ("shipping_country", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("product_price", "double"),
    ("brand", "string"),
    ("customer_name", "string"),
    ("country", "string"),
]
EVENT_SCHEMA = schema_from_fields(EVENT_FIELDS)
# Fields of an order message as published: the event fields plus the line's discount code.
WIRE_FIELDS: list[tuple[str, str]] = EVENT_FIELDS[:5] + [("discount_code", "string")] + EVENT_FIELDS[5:]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

# Columns added by enrichment; the archive keeps all but processing_time.
ENRICHED_COLUMNS = EVENT_COLUMNS + ["line_total", "event_timestamp", "processing_time"]
ARCHIVE_COLUMNS = EVENT_COLUMNS + ["line_total", "event_timestamp"]

# Source tables as exported, with declared types.
ORDER_LINES_FIELDS = [
    ("order_item_id", "string"),
    ("order_id", "string"),
    ("product_id", "string"),
    ("quantity", "int"),
    ("unit_price", "double"),
    ("discount_code", "string"),
]
ORDER_HEADERS_FIELDS = [
    ("order_id", "string"),
    ("customer_id", "string"),
    ("order_date", "string"),
    ("total_amount", "double"),
    ("payment_method", "string"),
    ("shipping_country", "string"),
]
CATALOG_FIELDS = [
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("price", "double"),
    ("brand", "string"),
]
SHOPPERS_FIELDS = [
    ("customer_id", "string"),
    ("name", "string"),
    ("country", "string"),
]
SOURCE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "order_lines": ORDER_LINES_FIELDS,
    "order_headers": ORDER_HEADERS_FIELDS,
    "catalog": CATALOG_FIELDS,
    "shoppers": SHOPPERS_FIELDS,
}
# Tables with free text, whose quoted values may hold line breaks in CSV files.
# Such a file is read by a single task; those of other tables are split.
LINE_BREAK_TABLES = frozenset({"catalog", "shoppers"})

# Messages on the order topic, in the column names a stream source delivers.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
ORDER_TOPIC = "ecommerce-orders"

# Stored daily tables: name -> (key columns, all columns in order).
DAILY_TABLES: dict[str, tuple[list[str], list[str]]] = {
    "revenue_by_category": (
        ["window_start", "category"],
        ["window_start", "window_end", "category", "total_revenue", "total_orders", "avg_line_value", "total_units_sold"],
    ),
    "orders_by_country": (
        ["window_start", "shipping_country"],
        ["window_start", "window_end", "shipping_country", "order_count", "total_revenue"],
    ),
    "payment_method_stats": (
        ["window_start", "payment_method"],
        ["window_start", "window_end", "payment_method", "transaction_count", "total_amount"],
    ),
    "payment_method_orders": (
        ["window_start", "payment_method"],
        ["window_start", "window_end", "payment_method", "transaction_count", "total_amount"],
    ),
}
ARCHIVE_TABLE = "orders_raw"
QUARANTINE_TABLE = "rejected_messages"
