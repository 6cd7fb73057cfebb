"""Session settings and the shared folder that jobs write their outputs under."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger("orderlens")

# Settings for large runs: adaptive execution re-plans joins from measured
# sizes (broadcasting only a side it has measured as small) and splits skewed
# partitions, e.g. the lines of one best-selling product.
SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}

PYTHON_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_scale(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``SCALE_SETTINGS`` to a session builder; other settings stay the caller's."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def pin_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC, so days and printed timestamps are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def hash_sketches(spark: SparkSession) -> None:
    """Let a task keep the sketches of 16,384 groups, some 4 KB each, before it sorts its rows by group."""
    spark.conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "16384")


def small_python_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of some 4 MB, unless the session has a size of its own.

    Executors hold each batch several times, in Spark and in Python, so long texts
    would take hundreds of megabytes in batches of the usual 64 MB.
    """
    if spark.conf.get(PYTHON_BATCH_BYTES, None) is None:
        spark.conf.set(PYTHON_BATCH_BYTES, str(4 << 20))


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, where jobs keep their outputs.

    On a cluster this must be a shared file system. Only a local session
    without the setting gets a fresh temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="orderlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """The session's core count, or its shuffle width where the core count is not exposed."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over the session's cores when its scan yields fewer partitions.

    A large input already has more scan partitions than cores and is returned
    as is; a small file with a single row group would otherwise be parsed by
    one task while the other cores idle. Use it before CPU-heavy row work such
    as JSON parsing; a join's own shuffle already spreads its input.
    """
    if df.isStreaming:
        return df
    target = default_parallelism(df.sparkSession)
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the RDD layer keep the input as it is.
        return df
    return df.repartition(target) if partitions < target else df
