"""Strict calendar-date parsing for order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An order date is exactly four digits, two digits and two digits joined by hyphens.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_day_start(order_date: Column) -> Column:
    """Midnight UTC of a strict ``yyyy-MM-dd`` date, else null.

    Unpadded parts, impossible days, surrounding spaces, time suffixes and any
    other shape give null. The result does not depend on the session time zone.
    """
    parsed = F.try_make_timestamp(
        F.substring(order_date, 1, 4).cast("int"),
        F.substring(order_date, 6, 2).cast("int"),
        F.substring(order_date, 9, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(order_date.rlike(ISO_DAY_PATTERN), parsed)


def day_window(timestamp: Column) -> Column:
    """The half-open, epoch-aligned one-day window ``struct<start, end>`` holding ``timestamp``."""
    return F.window(timestamp, "1 day")
