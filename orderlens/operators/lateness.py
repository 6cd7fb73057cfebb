"""How late events arrive on the topic, and how many messages are resent copies.

The consumer keeps aggregation state for every day it has seen because events
may arrive long after their order date. The lateness profile shows, per
publish day, how far behind the events were, which is what a retention
period or watermark would have to cover. The resend summary counts messages
whose exact bytes were published before: they count again in every metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lateness buckets: label and the inclusive day range of publish day minus event day.
LATENESS_BUCKETS = [
    ("ahead", None, -1),
    ("same_day", 0, 0),
    ("1_to_7_days", 1, 7),
    ("8_to_30_days", 8, 30),
    ("31_to_365_days", 31, 365),
    ("over_365_days", 366, None),
]


def lateness_bucket(days: Column) -> Column:
    """The bucket label of a lateness in days (publish day minus event day)."""
    label = None
    for name, low, high in reversed(LATENESS_BUCKETS):
        test = F.lit(True)
        if low is not None:
            test = test & (days >= low)
        if high is not None:
            test = test & (days <= high)
        label = F.when(test, F.lit(name)) if label is None else F.when(test, F.lit(name)).otherwise(label)
    return label


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """Per UTC publish day and lateness bucket: accepted events and the largest lateness in days.

    ``events`` are valid events that still carry their message's ``publish_ts``.
    """
    days = F.datediff(F.to_date("publish_ts"), F.to_date("event_timestamp"))
    return (
        events.select(F.to_date("publish_ts").alias("publish_day"), days.alias("_days"))
        .groupBy("publish_day", lateness_bucket(F.col("_days")).alias("lateness"))
        .agg(F.count(F.lit(1)).cast("long").alias("events"), F.max("_days").cast("int").alias("max_lateness_days"))
    )


def resent_message_summary(messages: DataFrame) -> DataFrame:
    """Per UTC publish day: messages, and messages whose exact bytes were published earlier.

    Of each group of identical values, the earliest copy is the original and
    the rest are resends, so a day's resends are its messages minus the
    originals first published that day. Both sides are grouped counts that
    combine map-side; no message is joined back to its group, so one value
    repeated a million times (an empty message, say) still spreads evenly.
    Values are grouped by their SHA-256 digest, so the shuffle moves 32 bytes
    per message rather than the message itself.
    """
    day = F.to_date("publish_ts").alias("publish_day")
    per_day = messages.groupBy(day).agg(F.count(F.lit(1)).cast("long").alias("messages"))
    originals = (
        messages.groupBy(F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"))
        .agg(F.min("publish_ts").alias("publish_ts"))
        .groupBy(day)
        .agg(F.count(F.lit(1)).cast("long").alias("_originals"))
    )
    return per_day.join(originals, on="publish_day", how="left").select(
        "publish_day", "messages", (F.col("messages") - F.coalesce(F.col("_originals"), F.lit(0))).alias("resent_messages")
    )
