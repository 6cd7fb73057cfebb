"""Helpers that compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "order_lines",
    "order_headers",
    "catalog",
    "shoppers",
    "topic_messages",
    "lineitem",
    "orders",
    "part",
    "customer",
    "nation",
)


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` with each table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalized(rows) -> list[tuple]:
    """Rows as tuples of comparable values, in a fixed order."""
    out = [tuple(_normal(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def ordered(rows) -> list[tuple]:
    """Rows as tuples of comparable values, in their given order."""
    return [tuple(_normal(v) for v in row) for row in rows]


def assert_same_rows(spark_df, folder: str, sql: str, keep_order: bool = False) -> None:
    """Assert a Spark DataFrame and a DuckDB query give the same columns and rows."""
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = spark_df.collect()
    if keep_order:
        assert ordered(got) == ordered(expected)
    else:
        got_n, expected_n = normalized(got), normalized(expected)
        assert len(got_n) == len(expected_n), (len(got_n), len(expected_n))
        for a, b in zip(got_n, expected_n):
            assert a == b, (a, b)
