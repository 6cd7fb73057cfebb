"""The order topic as a batch table or a stream.

A live deployment reads Kafka. Without a broker the same messages can sit in
a folder of Parquet files with the columns a Kafka source delivers, renamed
as ``topic``, ``kafka_partition``, ``kafka_offset``, ``publish_ts`` and
``value``; a file stream over that folder replays them from the earliest file
and remembers its position in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import ORDER_TOPIC, TOPIC_SCHEMA

# Bounds on one micro-batch, so a first run over a large backlog is consumed
# in many batches of bounded size instead of one batch holding everything.
DEFAULT_MAX_BATCH_BYTES = 1 << 30
DEFAULT_MAX_BATCH_OFFSETS = 5_000_000


def kafka_read_options(servers: str, topic: str = ORDER_TOPIC) -> dict[str, str]:
    """Options of a Kafka source: one topic, from the earliest offset, tolerating lost offsets."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def kafka_stream_options(
    servers: str,
    topic: str = ORDER_TOPIC,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = DEFAULT_MAX_BATCH_OFFSETS,
) -> dict[str, str]:
    """Options of a Kafka stream: the read options plus bounds on each micro-batch."""
    options = kafka_read_options(servers, topic)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def _as_topic_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("publish_ts"),
        "value",
    )


def kafka_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str = ORDER_TOPIC,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = DEFAULT_MAX_BATCH_OFFSETS,
) -> DataFrame:
    """A stream of the topic's messages from a Kafka cluster (needs the Kafka connector).

    ``min_partitions`` splits offset ranges so a micro-batch is decoded by at
    least that many tasks, without a shuffle; ``max_offsets_per_trigger``
    bounds a micro-batch.
    """
    options = kafka_stream_options(servers, topic, min_partitions, max_offsets_per_trigger)
    raw = spark.readStream.format("kafka").options(**options).load()
    return _as_topic_columns(raw)


def kafka_topic_batch(spark: SparkSession, servers: str, topic: str = ORDER_TOPIC) -> DataFrame:
    """All retained messages of the topic as a batch table (needs the Kafka connector)."""
    options = kafka_read_options(servers, topic)
    options.pop("failOnDataLoss")
    options["endingOffsets"] = "latest"
    return _as_topic_columns(spark.read.format("kafka").options(**options).load())


def read_topic(spark: SparkSession, path: str, topic: str = ORDER_TOPIC) -> DataFrame:
    """Messages of ``topic`` stored as Parquet at ``path`` (a file or a folder), as a batch table."""
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(path).where(F.col("topic") == F.lit(topic))


def topic_stream(
    spark: SparkSession,
    folder: str,
    topic: str = ORDER_TOPIC,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    max_bytes_per_trigger: int | None = DEFAULT_MAX_BATCH_BYTES,
) -> DataFrame:
    """Messages of ``topic`` in the Parquet files of ``folder``, read as a stream.

    ``file_glob`` picks files by name. A micro-batch takes at most
    ``max_files_per_trigger`` files when that is given, else files up to
    ``max_bytes_per_trigger`` bytes (always at least one file).
    ``min_partitions`` spreads each micro-batch's messages over that many
    tasks before they are decoded, for folders of a few large files.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    messages = reader.parquet(folder).where(F.col("topic") == F.lit(topic))
    return messages.repartition(min_partitions) if min_partitions else messages


def _is_single_file(spark: SparkSession, path: str) -> bool:
    # A listing without file contents: a file lists as itself, a folder as the files in it.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").limit(2).collect()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(listed) == 1 and listed[0]["path"].rstrip("/").endswith("/" + name)


def topic_table_stream(
    spark: SparkSession,
    path: str,
    topic: str = ORDER_TOPIC,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Messages of ``topic`` stored as Parquet at ``path``, a single file or a folder of files, as a stream.

    ``min_partitions`` spreads a single file's messages over that many tasks;
    a folder's files already split the work and are read as they are.
    """
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return topic_stream(spark, folder, topic, name, max_files_per_trigger, min_partitions)
    return topic_stream(spark, path, topic, None, max_files_per_trigger)
