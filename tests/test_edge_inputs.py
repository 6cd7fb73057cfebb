"""Inputs at the edge of what the order jobs accept, each with its defined result."""

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_day_start
from orderlens.functions.json_codec import encode_events
from orderlens.operators.metrics import approx_distinct
from orderlens.operators.skew import salted_left_join
from orderlens.schemas import DAILY_TABLES
from orderlens.sources.stored import compact_daily_table, daily_table_schema, read_daily_table
from orderlens.streaming.consumer import await_queries


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-05\n",), ("2024-01-05",)], "d string")
    assert [r[0] is None for r in rows.select(utc_day_start(F.col("d"))).collect()] == [True, False]


def test_nan_is_published_as_null(spark):
    row = encode_events(spark.createDataFrame([(float("nan"), "x")], "unit_price double, brand string"), ["unit_price", "brand"]).first()
    assert json.loads(bytes(row["value"])) == {"unit_price": None, "brand": "x"}


def test_an_empty_order_id_counts_as_an_order(spark):
    rows = spark.createDataFrame([("",), (None,), ("",)], "order_id string")
    assert rows.agg(approx_distinct("order_id")).first()[0] == 1


def test_null_keys_are_spread_and_kept(spark):
    left = spark.range(200).select("id", F.when(F.col("id") % 2 == 0, F.lit("k")).alias("key"))
    right = spark.createDataFrame([("k", 1), (None, 2)], "key string, v int")
    for hot in ([], ["k"]):
        got = salted_left_join(left, right, "key", hot).select("id", "key", "v").collect()
        assert sorted(got) == sorted(left.join(right, "key", "left").select("id", "key", "v").collect(), key=lambda r: r["id"])


def replace_table(spark, root, revenue):
    table = "revenue_by_category"
    values = {"category": "Home", "total_revenue": float(revenue)}
    row = [values.get(f.name) for f in daily_table_schema(table).fields]
    frame = spark.createDataFrame([row], daily_table_schema(table))
    frame.withColumn("batch_id", F.lit(0)).write.mode("overwrite").partitionBy("batch_id").parquet(f"{root}/{table}")


def revenue(spark, root):
    return [r["total_revenue"] for r in read_daily_table(spark, root, "revenue_by_category").collect()]


def test_a_table_replaced_after_compaction_is_read_anew(spark, scratch):
    assert "revenue_by_category" in DAILY_TABLES
    replace_table(spark, scratch, 1)
    compact_daily_table(spark, scratch, "revenue_by_category")
    assert revenue(spark, scratch) == [1]
    replace_table(spark, scratch, 99)
    assert revenue(spark, scratch) == [99]
    compact_daily_table(spark, scratch, "revenue_by_category")
    assert revenue(spark, scratch) == [99]


def test_an_unfinished_snapshot_is_ignored_and_replaced(spark, scratch):
    replace_table(spark, scratch, 5)
    snapshot = f"{scratch}/revenue_by_category/_snapshots/upto=0"
    os.makedirs(snapshot)
    assert revenue(spark, scratch) == [5]
    compact_daily_table(spark, scratch, "revenue_by_category")
    assert os.path.exists(f"{snapshot}/_SUCCESS") and revenue(spark, scratch) == [5]


def test_a_failing_query_stops_the_others_but_no_unrelated_one(spark):
    def fail(batch, batch_id):
        raise ValueError("broken on purpose")

    def start(action):
        return spark.readStream.format("rate").load().writeStream.foreachBatch(action).start()

    unrelated, steady, broken = start(lambda b, i: None), start(lambda b, i: None), start(fail)
    try:
        with pytest.raises(Exception, match="broken on purpose"):
            await_queries([steady, broken])
        assert not steady.isActive and not broken.isActive and unrelated.isActive
    finally:
        unrelated.stop()
