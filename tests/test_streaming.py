"""The streaming consumer against the batch operators, across micro-batches and restarts."""

import datetime

import pytest
from pyspark.sql import functions as F

from comparison import data_dir, normalized
from orderlens.operators.metrics import daily_payment_stats_order_grain
from orderlens.plans.topic_jobs import order_messages
from orderlens.sources.stored import read_archive, read_daily_table
from orderlens.streaming.consumer import  valid_events

MAR1, MAR2, MAR3 = (datetime.datetime(2024, 3, d) for d in (1, 2, 3))


def table_rows(spark, root, table):
    return normalized(read_daily_table(spark, root, table).collect())


def test_topic_table_stream_reads_a_file_or_a_folder(spark, scratch):
    from orderlens.sources.topic import topic_table_stream
    from orderlens.streaming.consumer import consume_until_caught_up as consume

    single = f"{data_dir('sf0.001')}/topic_messages.parquet"
    expected = order_messages(spark, data_dir("sf0.001")).count()
    folder = f"{scratch}/copy/topic_messages.parquet"
    spark.read.parquet(single).repartition(3).write.parquet(folder)
    for path, root in ((single, f"{scratch}/a"), (folder, f"{scratch}/b")):
        consume(topic_table_stream(spark, path), root, outputs=["orders_raw"])
        assert read_archive(spark, root).count() == valid_events(order_messages(spark, data_dir("sf0.001"))).count()
    assert expected > 0


def test_order_grain_sketches_of_a_large_group(spark):
    # Made-up orders with repeated lines and some refunds.
    columns = "timestamp'2024-01-05' event_timestamp, 'card' payment_method, string(id % 50000) order_id"
    total = "double(hash(id % 50000) % 100000) / 100 + 200 total_amount"
    events = spark.range(150_000).selectExpr(*columns.split(", "), total)
    (exact,) = daily_payment_stats_order_grain(events).collect()
    (close,) = daily_payment_stats_order_grain(events, exact=False).collect()
    absolute = events.selectExpr("order_id", "abs(total_amount) a").distinct().agg(F.sum("a")).first()[0]
    assert abs(close.transaction_count - exact.transaction_count) < 0.05 * exact.transaction_count
    assert abs(close.total_amount - exact.total_amount) < 0.05 * absolute
