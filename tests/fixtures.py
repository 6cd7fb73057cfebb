"""A nine-line shop with known results, covering unmatched joins and each filter.

All rows are made up for the tests.
"""

from __future__ import annotations

from orderlens.schemas import CATALOG_FIELDS, ORDER_HEADERS_FIELDS, ORDER_LINES_FIELDS, SHOPPERS_FIELDS, schema_from_fields

LINES = [
    ("i1", "o1", "p1", 2, 10.00, None),
    ("i2", "o1", "p2", 3, 5.00, None),
    ("i3", "o2", "p1", 4, 10.00, None),
    ("i4", "o3", "p9", 1, 12.50, None),
    ("i5", "o4", "p1", 1, 9.00, None),
    ("i6", "o5", "p2", 1, 5.00, None),
    ("i7", "o9", "p1", 1, 10.00, None),
    ("i8", "o2", "p2", 0, 5.00, None),
    (None, "o1", "p1", 1, 10.00, None),
]
HEADERS = [
    ("o1", "c1", "2024-03-01", 35.00, "card", "MX"),
    ("o2", "c2", "2024-03-01", 40.00, "cash", "US"),
    ("o3", "c9", "2024-03-02", 12.50, "card", "MX"),
    ("o4", "c1", "03/02/2024", 9.00, "card", "MX"),
    ("o5", "c2", None, 5.00, "cash", "US"),
]
PRODUCTS = [
    ("p1", "Lamp", "Home", 11.00, "Acme"),
    ("p2", "Pen", "Office", 5.00, "Bolt"),
]
CUSTOMERS = [
    ("c1", "Ana", "ES"),
    ("c2", "Bo", "US"),
]


def golden_tables(spark):
    """order_lines, order_headers, catalog and shoppers of the nine-line shop."""
    return {
        "order_lines": spark.createDataFrame(LINES, schema_from_fields(ORDER_LINES_FIELDS)),
        "order_headers": spark.createDataFrame(HEADERS, schema_from_fields(ORDER_HEADERS_FIELDS)),
        "catalog": spark.createDataFrame(PRODUCTS, schema_from_fields(CATALOG_FIELDS)),
        "shoppers": spark.createDataFrame(CUSTOMERS, schema_from_fields(SHOPPERS_FIELDS)),
    }
