"""Jobs over the four source tables: the event table, its null profile and the producer's sample."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.logs import log_row_count
from orderlens.operators.audits import order_total_audit, source_join_audit
from orderlens.operators.events import build_order_events
from orderlens.operators.metrics import null_profile
from orderlens.operators.skew import frequent_keys
from orderlens.operators.sample import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, seeded_sample
from orderlens.operators.shopping import customer_retention, frequently_bought_together
from orderlens.session import pin_utc
from orderlens.sources.tables import read_source_table, read_source_tables, table_path


def order_events(spark: SparkSession, source_dir: str, log_counts: bool = False, fmt: str = "parquet") -> DataFrame:
    """The 16-column order-line event table built from the source tables in ``source_dir``.

    ``fmt`` is ``parquet`` for exported tables or ``csv`` for folders of CSV part files.
    """
    tables = read_source_tables(spark, source_dir, fmt)
    # The two hot-key sketches are small independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        products = pool.submit(frequent_keys, tables["order_lines"], "product_id")
        customers = pool.submit(frequent_keys, tables["order_headers"], "customer_id")
        hot_products, hot_customers = products.result(), customers.result()
    if log_counts:
        tables = {name: log_row_count(df, name) for name, df in tables.items()}
    events = build_order_events(
        tables["order_lines"],
        tables["order_headers"],
        tables["catalog"],
        tables["shoppers"],
        hot_products=hot_products,
        hot_customers=hot_customers,
    )
    return log_row_count(events, "order events") if log_counts else events


def sample_order_events(
    spark: SparkSession,
    source_dir: str,
    n: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    log_counts: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """The producer's sample of the order-line events: ``n`` of them (all for ``n <= 0``), shuffled."""
    # There are about as many events as order lines, which are counted without any join.
    lines = read_source_tables(spark, source_dir, fmt)["order_lines"].count() if n > 0 else None
    return seeded_sample(order_events(spark, source_dir, log_counts, fmt), n, seed, expected_rows=lines)


def build_order_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined with header, product and customer into 16-column events."""
    return order_events(spark, source_dir)


def event_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every event column, as one row."""
    return null_profile(order_events(spark, source_dir))


def seeded_event_sample_job(
    spark: SparkSession, source_dir: str, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The producer's sample: ``n`` events (all for ``n <= 0``) drawn with ``seed``, shuffled."""
    return sample_order_events(spark, source_dir, n, seed)


def order_total_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's billed total beside the sum of its exported lines."""
    # All columns count when equal lines are dropped, also those that no event needs.
    lines = spark.read.parquet(table_path(source_dir, "order_lines"))
    return order_total_audit(lines, read_source_table(spark, source_dir, "order_headers"))


def source_join_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of the source tables lack a partner, by join."""
    tables = read_source_tables(spark, source_dir)
    return source_join_audit(tables["order_lines"], tables["order_headers"], tables["catalog"], tables["shoppers"])


def frequently_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the ten products most strongly tied to it by common orders."""
    return frequently_bought_together(read_source_table(spark, source_dir, "order_lines"))


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who order again, by month of their first order."""
    pin_utc(spark)
    return customer_retention(read_source_table(spark, source_dir, "order_headers"))
