"""Source tables read with declared schemas.

Tables come either as Parquet exports, ``<folder>/<table>.parquet``, or as
folders of CSV part files with a header, ``<folder>/<table>/*.csv``. Ids are
declared as text, so leading zeros and case survive, and only the columns an
event needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import LINE_BREAK_TABLES, SOURCE_FIELDS, schema_from_fields
from orderlens.sources.csv_parts import read_source_parts

SOURCE_TABLES = ("order_lines", "order_headers", "catalog", "shoppers")


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Where a table lives: ``<folder>/<table>.parquet``, or the folder ``<folder>/<table>`` of CSV parts."""
    base = f"{folder.rstrip('/')}/{table}"
    return f"{base}.parquet" if fmt == "parquet" else base


def read_source_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet", max_files: int = 0) -> DataFrame:
    """One source table with its declared schema; ``fmt`` is ``parquet`` or ``csv``.

    Of CSV part files, the first ``max_files`` in name order are read, or all for 0.
    """
    fields = SOURCE_FIELDS[table]
    if fmt == "csv":
        return read_source_parts(spark, table_path(folder, table, fmt), fields, max_files, table in LINE_BREAK_TABLES)
    if fmt != "parquet":
        raise ValueError(f"unknown source format {fmt!r}; expected 'parquet' or 'csv'")
    return spark.read.schema(schema_from_fields(fields)).parquet(table_path(folder, table))


def read_source_tables(spark: SparkSession, folder: str, fmt: str = "parquet", max_files: int = 0) -> dict[str, DataFrame]:
    """The four source tables: order_lines, order_headers, catalog and shoppers.

    ``max_files`` holds for the CSV part files of each table.
    """
    return {name: read_source_table(spark, folder, name, fmt, max_files) for name in SOURCE_TABLES}
