"""Reading the stored result tables back as batch tables.

Keyed tables are stored as a log of micro-batch folders, ``batch_id=N``, each
holding the rows that batch inserted or replaced. A key's current row is its
row from the highest batch id. Compaction writes the resolved table as of
batch N inside the table's folder, in ``_snapshots/upto=N``, so that replacing
the table removes it, too. A reader takes the newest finished snapshot and only
the batches after it. The event archive and the
quarantine table are stored in the same folder layout, and every folder's
rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from orderlens.schemas import ARCHIVE_COLUMNS, ARCHIVE_TABLE, DAILY_TABLES, EVENT_SCHEMA, QUARANTINE_TABLE

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "upto"

_DAILY_TYPES = {
    "window_start": T.TimestampType(),
    "window_end": T.TimestampType(),
    "category": T.StringType(),
    "shipping_country": T.StringType(),
    "payment_method": T.StringType(),
    "total_revenue": T.DoubleType(),
    "total_orders": T.LongType(),
    "avg_line_value": T.DoubleType(),
    "total_units_sold": T.LongType(),
    "order_count": T.LongType(),
    "transaction_count": T.LongType(),
    "total_amount": T.DoubleType(),
}
_EXTRA_TYPES = {
    "line_total": T.DoubleType(),
    "event_timestamp": T.TimestampType(),
    "processing_time": T.TimestampType(),
}


def daily_table_schema(table: str) -> T.StructType:
    """Schema of a stored daily table."""
    _, columns = DAILY_TABLES[table]
    return T.StructType([T.StructField(c, _DAILY_TYPES[c]) for c in columns])


def archive_schema() -> T.StructType:
    """Schema of the stored event archive."""
    types = {f.name: f.dataType for f in EVENT_SCHEMA.fields} | _EXTRA_TYPES
    return T.StructType([T.StructField(c, types[c]) for c in ARCHIVE_COLUMNS])


def quarantine_schema() -> T.StructType:
    """Schema of the stored rejected messages."""
    return T.StructType(
        [
            T.StructField("kafka_partition", T.IntegerType()),
            T.StructField("kafka_offset", T.LongType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("reason", T.StringType()),
        ]
    )


def stored_schema(table: str) -> T.StructType:
    """Schema of any stored table."""
    if table == ARCHIVE_TABLE:
        return archive_schema()
    return quarantine_schema() if table == QUARANTINE_TABLE else daily_table_schema(table)


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    with_batch = T.StructType(schema.fields + [T.StructField(column, T.LongType())])
    try:
        return spark.read.schema(with_batch).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], with_batch)
        raise


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _read_partitioned(spark, path, schema, BATCH_COLUMN)


def snapshot_path(path: str) -> str:
    """The folder that holds the compacted snapshots of the keyed table at ``path``."""
    return f"{path.rstrip('/')}/_snapshots"


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The batch id of the newest finished snapshot of the table at ``path``, if any."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{snapshot_path(path)}/{SNAPSHOT_COLUMN}=*/_SUCCESS")
    system = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    finished = [f.getPath().getParent().getName() for f in system.globStatus(pattern) or []]
    return max((int(name.partition("=")[2]) for name in finished), default=None)


def _latest_rows(rows: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(
        *[F.col(f.name) if f.name in keys else F.col("_row").getField(f.name).alias(f.name) for f in schema.fields]
    )


def read_keyed_table(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType, upto: int | None = None
) -> DataFrame:
    """Current rows of an upserted table: per key, the row of the highest batch id.

    Keys compare null-safely: a null key value is a key like any other. The
    newest snapshot, if any, stands for every batch up to its id. ``upto``
    reads the table as of that batch id.
    """
    log = _read_batches(spark, path, schema)
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    snapshot_id = latest_snapshot(spark, path)
    if snapshot_id is not None and (upto is None or snapshot_id <= upto):
        snapshot = spark.read.schema(schema).parquet(f"{snapshot_path(path)}/{SNAPSHOT_COLUMN}={snapshot_id}")
        snapshot = snapshot.withColumn(BATCH_COLUMN, F.lit(snapshot_id).cast("long"))
        log = snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > snapshot_id))
    return _latest_rows(log, keys, schema)


def compact_keyed_table(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> int | None:
    """Write the table as of its newest batch as a snapshot; return that batch id (None if empty).

    A table whose newest snapshot is already up to date is left as it is, and
    a compaction that failed half-way is simply run again. Micro-batches
    written meanwhile land after the snapshot's id and are read on top of it.
    Nothing is deleted.
    """
    newest = _read_batches(spark, path, schema).agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None or newest == latest_snapshot(spark, path):
        return newest
    current = read_keyed_table(spark, path, keys, schema, upto=newest)
    current.write.mode("overwrite").parquet(f"{snapshot_path(path)}/{SNAPSHOT_COLUMN}={newest}")
    return newest


def compact_daily_table(spark: SparkSession, root: str, table: str) -> int | None:
    """Compact a stored daily table under ``root``; see ``compact_keyed_table``."""
    keys, _ = DAILY_TABLES[table]
    return compact_keyed_table(spark, f"{root}/{table}", keys, daily_table_schema(table))


def read_daily_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored daily table under ``root`` (revenue_by_category, orders_by_country or payment_method_stats)."""
    keys, _ = DAILY_TABLES[table]
    return read_keyed_table(spark, f"{root}/{table}", keys, daily_table_schema(table))


def read_appended_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of an append-only table stored as batch folders."""
    return _read_batches(spark, path, schema).select(*[f.name for f in schema.fields])


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The stored event archive under ``root``."""
    return read_appended_table(spark, f"{root}/{ARCHIVE_TABLE}", archive_schema())


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The stored rejected messages under ``root``."""
    return read_appended_table(spark, f"{root}/{QUARANTINE_TABLE}", quarantine_schema())

