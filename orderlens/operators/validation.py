"""Validation outcomes of order-topic messages.

Enrichment silently drops messages that cannot be decoded, carry no valid
order date or have no positive line total. These operators name the first
check each dropped message fails, so rejected input can be kept and counted
instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.json_codec import decode_events
from orderlens.operators.enrich import ACCEPTED, keep_valid_events, validation_outcome, with_event_fields
from orderlens.schemas import ARCHIVE_COLUMNS

MESSAGE_KEY_COLUMNS = ["kafka_partition", "kafka_offset", "value"]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add their ``outcome``: ``accepted`` or the first failing check."""
    decoded = with_event_fields(decode_events(messages, keep=MESSAGE_KEY_COLUMNS))
    return decoded.withColumn("outcome", validation_outcome())


def rejected_messages(classified: DataFrame) -> DataFrame:
    """The rejected rows of ``classify_messages`` as (partition, offset, value, reason)."""
    return classified.where(F.col("outcome") != F.lit(ACCEPTED)).select(
        "kafka_partition", "kafka_offset", "value", F.col("outcome").alias("reason")
    )


def quarantine_rejected_messages(messages: DataFrame) -> DataFrame:
    """Every message enrichment drops, with the first check it fails."""
    return rejected_messages(classify_messages(messages))


def message_rejection_summary(messages: DataFrame) -> DataFrame:
    """Number of messages per validation outcome; outcomes with no message give no row."""
    return (
        classify_messages(messages)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).cast("long").alias("messages"))
    )


def latest_order_lines(messages: DataFrame) -> DataFrame:
    """One event per order line, from its latest valid message, so that resent messages count once.

    The latest message has the largest ``publish_ts``, then partition, then
    offset. All columns come from that message, nulls included. Messages without
    a line id give no row.
    """
    place = ["publish_ts", "kafka_partition", "kafka_offset"]
    valid = keep_valid_events(with_event_fields(decode_events(messages, keep=place)))
    values = [c for c in ARCHIVE_COLUMNS if c != "order_item_id"]
    latest = valid.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id").agg(
        F.max_by(F.struct(*values), F.struct(*place)).alias("_latest")
    )
    return latest.select("order_item_id", "_latest.*")
