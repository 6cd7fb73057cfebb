"""Enrichment and validation of decoded order-line events.

The same functions serve batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_day_start
from orderlens.schemas import ENRICHED_COLUMNS, EVENT_COLUMNS

# Outcomes of validation, in the order the checks run.
ACCEPTED = "accepted"
UNDECODABLE = "undecodable"
BAD_EVENT_TIME = "bad_event_time"
BAD_LINE_TOTAL = "bad_line_total"


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price as a double, unrounded; null if either is null."""
    return quantity.cast("double") * unit_price


def has_positive_total(total: Column) -> Column:
    """True for a line total above zero; null, NaN, zero and negative give false."""
    return F.coalesce(total.isNotNull() & ~F.isnan(total) & (total > 0), F.lit(False))


def with_event_fields(decoded: DataFrame) -> DataFrame:
    """Add ``line_total``, ``event_timestamp`` and ``processing_time`` without filtering."""
    return decoded.withColumns(
        {
            "line_total": line_total(F.col("quantity"), F.col("unit_price")),
            "event_timestamp": utc_day_start(F.col("order_date")),
            "processing_time": F.current_timestamp(),
        }
    )


def keep_valid_events(events: DataFrame) -> DataFrame:
    """Keep rows with a parsed event time and a positive line total."""
    return events.where(F.col("event_timestamp").isNotNull() & has_positive_total(F.col("line_total")))


def enrich_events(decoded: DataFrame) -> DataFrame:
    """The 19-column valid event table: 16 decoded columns, line total, event time, processing time."""
    return keep_valid_events(with_event_fields(decoded)).select(*ENRICHED_COLUMNS)


def validation_outcome() -> Column:
    """The first failing check of an event row with enrichment columns, or ``accepted``."""
    all_null = F.lit(True)
    for name in EVENT_COLUMNS:
        all_null = all_null & F.col(name).isNull()
    return (
        F.when(all_null, F.lit(UNDECODABLE))
        .when(F.col("event_timestamp").isNull(), F.lit(BAD_EVENT_TIME))
        .when(~has_positive_total(F.col("line_total")), F.lit(BAD_LINE_TOTAL))
        .otherwise(F.lit(ACCEPTED))
    )
