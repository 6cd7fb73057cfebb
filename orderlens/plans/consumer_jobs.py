"""Jobs that run the streaming consumer over the order topic and read its stored tables.

Each job consumes the topic with a run-until-caught-up trigger into a fresh
folder under the shared folder, then reads the stored tables back as batch
tables, as a report would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.reports import (
    category_ranking,
    payment_distribution,
    payment_distribution_amount,
    stored_event_count,
    stored_event_peek,
    stored_totals,
    top_categories,
)
from orderlens.plans.topic_jobs import TOPIC_TABLE
from orderlens.schemas import ARCHIVE_TABLE
from orderlens.session import default_parallelism, new_run_folder
from orderlens.sinks.stores import FolderStore, TableStore
from orderlens.sources.stored import read_archive, read_daily_table, read_quarantine
from orderlens.sources.tables import table_path
from orderlens.sources.topic import topic_table_stream
from orderlens.streaming.consumer import ALL_OUTPUTS, consume_until_caught_up


def consume_topic(
    spark: SparkSession, source_dir: str, outputs: Sequence[str] = ALL_OUTPUTS, store: TableStore | None = None
) -> str:
    """Consume ``<source_dir>/topic_messages.parquet`` (a file or a folder) as a stream into a fresh folder; return it.

    With a ``store``, the folder holds only the checkpoints.
    """
    root = new_run_folder(spark, "consumer")
    messages = topic_table_stream(
        spark, table_path(source_dir, TOPIC_TABLE), min_partitions=default_parallelism(spark)
    )
    consume_until_caught_up(messages, root, outputs, store=store)
    return root


def consume_order_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all four consumer outputs; return the stored event archive."""
    return read_archive(spark, consume_topic(spark, source_dir))


def stream_revenue_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily category table the stream leaves."""
    root = consume_topic(spark, source_dir, ["revenue_by_category"])
    return read_daily_table(spark, root, "revenue_by_category")


def stream_orders_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily country table the stream leaves."""
    root = consume_topic(spark, source_dir, ["orders_by_country"])
    return read_daily_table(spark, root, "orders_by_country")


def stream_payment_method_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily payment table the stream leaves."""
    root = consume_topic(spark, source_dir, ["payment_method_stats"])
    return read_daily_table(spark, root, "payment_method_stats")


def stream_event_archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored event archive the stream leaves."""
    return read_archive(spark, consume_topic(spark, source_dir, [ARCHIVE_TABLE]))


def top_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the most revenue, from the stored daily category table."""
    return top_categories(stream_revenue_by_category_job(spark, source_dir), k=10)


def category_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All categories by revenue, from the stored daily category table."""
    return category_ranking(stream_revenue_by_category_job(spark, source_dir))


def payment_distribution_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods by transactions with amounts, from the stored daily payment table."""
    return payment_distribution_amount(stream_payment_method_stats_job(spark, source_dir))


def payment_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods by transactions, from the stored daily payment table."""
    return payment_distribution(stream_payment_method_stats_job(spark, source_dir))


def stored_event_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of events in the stored archive."""
    return stored_event_count(stream_event_archive_job(spark, source_dir))


def stored_event_peek_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The archived event with the smallest line id."""
    return stored_event_peek(stream_event_archive_job(spark, source_dir))


def stored_rejected_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table the archive stream stores: every rejected message with its reason."""
    return read_quarantine(spark, consume_topic(spark, source_dir, [ARCHIVE_TABLE]))


def stream_payment_method_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily payment table that counts each order once, as the stream leaves it."""
    root = consume_topic(spark, source_dir, ["payment_method_orders"])
    return read_daily_table(spark, root, "payment_method_orders")


def consume_into_store_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run all consumer outputs into a store, such as a ``DocumentStore``, and total each table as read back from it.

    Without one, the tables go to a folder behind the same interface.
    """
    store = store or FolderStore(new_run_folder(spark, "store"))
    consume_topic(spark, source_dir, store=store)
    return stored_totals({table: store.read(spark, table) for table in ALL_OUTPUTS})
