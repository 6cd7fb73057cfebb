"""Batch jobs over the order topic's messages.

These read the topic as a table (``<source_dir>/topic_messages.parquet``),
decode and validate the messages exactly as the streaming consumer does, and
compute the daily metrics, their exact and order-grain variants, validation
reports and rankings in one pass each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.json_codec import decode_events, decode_typed_records
from orderlens.operators.enrich import enrich_events, keep_valid_events, with_event_fields
from orderlens.operators.lateness import event_lateness_profile, resent_message_summary
from orderlens.operators.metrics import (
    daily_brand_revenue,
    daily_category_revenue,
    daily_country_orders,
    daily_payment_stats,
    daily_cross_border_orders,
    daily_discount_usage,
    daily_payment_stats_order_grain,
    null_profile,
)
from orderlens.operators.reports import (
    category_units_mix,
    payment_distribution_amount,
    top_categories,
    top_countries,
    top_countries_revenue,
)
from orderlens.operators.validation import latest_order_lines, message_rejection_summary, quarantine_rejected_messages
from orderlens.schemas import QUARANTINE_TABLE, WIRE_FIELDS
from orderlens.session import hash_sketches, new_run_folder, pin_utc, spread_over_cores
from orderlens.sinks.batch_folders import batch_folder
from orderlens.sources.stored import read_quarantine
from orderlens.sources.tables import table_path
from orderlens.sources.topic import read_topic

TOPIC_TABLE = "topic_messages"


def order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages on the order topic, resent copies included; other topics are left out."""
    return spread_over_cores(read_topic(spark, table_path(source_dir, TOPIC_TABLE)))


def decode_order_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order message decoded into the 16 typed event columns."""
    return decode_events(order_messages(spark, source_dir))


def enrich_order_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid events with line total, event time and processing time."""
    pin_utc(spark)
    return enrich_events(decode_events(order_messages(spark, source_dir)))


def decode_typed_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order messages decoded against the published field list, given as (name, type name) pairs."""
    return decode_typed_records(
        order_messages(spark, source_dir), "value", WIRE_FIELDS, keep=["kafka_partition", "kafka_offset"]
    )


def daily_category_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue, approximate distinct orders, mean line value and units per category."""
    hash_sketches(spark)
    return daily_category_revenue(enrich_order_events_job(spark, source_dir), exact=False)


def daily_category_revenue_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue, exact distinct orders, mean line value and units per category."""
    return daily_category_revenue(enrich_order_events_job(spark, source_dir), exact=True)


def daily_country_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily approximate distinct orders and revenue per shipping country."""
    hash_sketches(spark)
    return daily_country_orders(enrich_order_events_job(spark, source_dir), exact=False)


def daily_country_orders_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily exact distinct orders and revenue per shipping country."""
    return daily_country_orders(enrich_order_events_job(spark, source_dir), exact=True)


def daily_payment_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily line counts and line-grain summed order totals per payment method."""
    return daily_payment_stats(enrich_order_events_job(spark, source_dir))


def daily_payment_stats_order_grain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct orders and once-counted order totals per payment method."""
    return daily_payment_stats_order_grain(enrich_order_events_job(spark, source_dir))


def message_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every decoded message field, as one row."""
    return null_profile(decode_order_messages_job(spark, source_dir))


def message_rejection_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of order messages per validation outcome."""
    pin_utc(spark)
    return message_rejection_summary(order_messages(spark, source_dir))


def write_quarantine(rejected: DataFrame, root: str) -> None:
    """Store rejected messages as the quarantine table under ``root``, replacing an earlier run."""
    rejected.write.mode("overwrite").parquet(batch_folder(f"{root}/{QUARANTINE_TABLE}", 0))


def quarantine_rejected_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order message that validation drops, with its reason, stored and read back."""
    pin_utc(spark)
    root = new_run_folder(spark, "quarantine")
    write_quarantine(quarantine_rejected_messages(order_messages(spark, source_dir)), root)
    return read_quarantine(spark, root)


def top_categories_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the most revenue, with exact order counts summed over days."""
    return top_categories(daily_category_revenue_exact_job(spark, source_dir), k=10)


def top_countries_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five shipping countries with the most orders, with revenue."""
    return top_countries_revenue(daily_country_orders_exact_job(spark, source_dir), k=5)


def top_countries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five shipping countries with the most orders, count only."""
    return top_countries(daily_country_orders_exact_job(spark, source_dir), k=5)


def payment_distribution_order_grain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods by distinct orders over all days, each order's total counted once."""
    return payment_distribution_amount(daily_payment_stats_order_grain_job(spark, source_dir))


def event_lateness_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted events per publish day and lateness bucket, with the largest lateness seen."""
    pin_utc(spark)
    decoded = decode_events(order_messages(spark, source_dir), keep=["publish_ts"])
    return event_lateness_profile(keep_valid_events(with_event_fields(decoded)))


def resent_message_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order messages per publish day, and how many of them repeat earlier bytes."""
    pin_utc(spark)
    return resent_message_summary(order_messages(spark, source_dir))


def daily_category_units_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and category: units sold and their share of the day's units, over valid topic events."""
    return category_units_mix(daily_category_revenue_exact_job(spark, source_dir))


def daily_cross_border_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and shipping country: orders, those shipped outside the buyer's country, and their revenue."""
    return daily_cross_border_orders(enrich_order_events_job(spark, source_dir))


def daily_brand_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and brand: revenue, exact distinct orders and units sold, over valid topic events."""
    return daily_brand_revenue(enrich_order_events_job(spark, source_dir))


def daily_discount_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and discount code: order lines, distinct orders and revenue, over valid topic events."""
    pin_utc(spark)
    decoded = decode_typed_records(order_messages(spark, source_dir), "value", WIRE_FIELDS)
    return daily_discount_usage(keep_valid_events(with_event_fields(decoded)))


def latest_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current state of every order line on the topic."""
    pin_utc(spark)
    return latest_order_lines(order_messages(spark, source_dir))
