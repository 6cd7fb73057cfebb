"""The producer: source tables to JSON messages on the order topic.

One lazy plan: read the four tables, join them into events, draw the seeded
sample, encode each event as a JSON object and publish. Executors write the
messages; nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.json_codec import decode_events, encode_events
from orderlens.logs import log_row_count, logger
from orderlens.operators.sample import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED
from orderlens.plans.source_jobs import order_events, sample_order_events
from orderlens.plans.topic_jobs import order_messages
from orderlens.schemas import ORDER_TOPIC
from orderlens.session import new_run_folder
from orderlens.sinks.topic_publish import publish_to_folder, publish_to_kafka
from orderlens.sources.topic import read_topic


def order_messages_to_publish(
    spark: SparkSession,
    source_dir: str,
    records: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    fmt: str = "parquet",
) -> DataFrame:
    """The messages the producer sends: ``records`` sampled events (all for 0) as JSON, in send order."""
    events = sample_order_events(spark, source_dir, records, seed, log_counts=True, fmt=fmt)
    return log_row_count(encode_events(events), "messages to publish")


def publish_order_events(
    spark: SparkSession,
    source_dir: str,
    topic_folder: str | None = None,
    kafka_servers: str | None = None,
    records: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    topic: str = ORDER_TOPIC,
    files: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Publish the producer's messages to Kafka or, without a broker, to a topic folder.

    ``fmt`` names how the source tables are stored: ``parquet`` exports or
    ``csv`` folders of part files, all of which are read.
    """
    send_messages(order_messages_to_publish(spark, source_dir, records, seed, fmt), topic_folder, kafka_servers, topic, files)


def send_messages(
    messages: DataFrame,
    topic_folder: str | None = None,
    kafka_servers: str | None = None,
    topic: str = ORDER_TOPIC,
    files: int | None = None,
) -> None:
    """Publish encoded messages to Kafka or, without a broker, to a topic folder."""
    if kafka_servers:
        publish_to_kafka(messages, kafka_servers, topic)
    elif topic_folder:
        publish_to_folder(messages, topic_folder, topic, files=files)
    else:
        raise ValueError("name a Kafka cluster or a topic folder to publish to")


def publish_order_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the default sample to a fresh topic folder and read the published values back."""
    folder = new_run_folder(spark, "topic")
    publish_order_events(spark, source_dir, topic_folder=folder)
    return read_topic(spark, folder).select("value")


def publish_unsent_events(
    spark: SparkSession,
    source_dir: str,
    sent: DataFrame,
    topic_folder: str | None = None,
    kafka_servers: str | None = None,
    topic: str = ORDER_TOPIC,
    fmt: str = "parquet",
) -> None:
    """Publish the events of the source tables whose order line is in none of the ``sent`` messages.

    A message that can't be decoded marks nothing as sent. Events of one line
    are all sent or all unsent; all of the latter are published.
    """
    known = decode_events(sent).select("order_item_id").where(F.col("order_item_id").isNotNull()).distinct()
    events = log_row_count(order_events(spark, source_dir, fmt=fmt), "order events found")
    marked = events.join(known.withColumn("_sent", F.lit(True)), "order_item_id", "left")
    counts = Observation()
    marked = marked.observe(counts, F.count("_sent").alias("sent"), F.count_if(F.col("_sent").isNull()).alias("unsent"))
    send_messages(encode_events(marked.where(F.col("_sent").isNull())), topic_folder, kafka_servers, topic)
    logger.info("order events already sent: %d, published: %d", counts.get["sent"], counts.get["unsent"])


def publish_unsent_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish what the order topic lacks to a fresh topic folder and read the published values back."""
    folder = new_run_folder(spark, "topic")
    publish_unsent_events(spark, source_dir, order_messages(spark, source_dir), topic_folder=folder)
    return read_topic(spark, folder).select("value")
