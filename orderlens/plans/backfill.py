"""Backfill: the stored daily tables and the event archive straight from the source tables.

The events are built and validated once and written as the archive; the three
daily tables are then computed from the written archive, which reads only the
columns each needs and does not repeat the joins. Each table is replaced as a
whole, so a rerun into the same folder leaves one copy of every row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.enrich import enrich_events
from orderlens.operators.metrics import daily_category_revenue, daily_country_orders, daily_payment_stats
from orderlens.plans.source_jobs import order_events
from orderlens.schemas import ARCHIVE_COLUMNS, ARCHIVE_TABLE
from orderlens.session import hash_sketches, new_run_folder, pin_utc
from orderlens.sources.stored import BATCH_COLUMN, read_archive, read_daily_table


def _replace_table(df: DataFrame, path: str) -> None:
    df.withColumn(BATCH_COLUMN, F.lit(0).cast("long")).write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(path)


def backfill_daily_metrics(spark: SparkSession, source_dir: str, root: str) -> None:
    """Write orders_raw, revenue_by_category, orders_by_country and payment_method_stats under ``root``."""
    pin_utc(spark)
    hash_sketches(spark)
    root = root.rstrip("/")
    events = enrich_events(order_events(spark, source_dir, log_counts=True))
    _replace_table(events.select(*ARCHIVE_COLUMNS), f"{root}/{ARCHIVE_TABLE}")
    archive = read_archive(spark, root)
    tables = {
        "revenue_by_category": daily_category_revenue(archive, exact=True),
        "orders_by_country": daily_country_orders(archive, exact=True),
        "payment_method_stats": daily_payment_stats(archive),
    }
    # The three tables are independent jobs over the written archive; run them side by side.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(_replace_table, df, f"{root}/{name}") for name, df in tables.items()]:
            done.result()


def backfill_daily_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill into a fresh folder; return the stored daily category table."""
    root = new_run_folder(spark, "backfill")
    backfill_daily_metrics(spark, source_dir, root)
    return read_daily_table(spark, root, "revenue_by_category")
