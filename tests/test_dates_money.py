import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_day_start
from orderlens.functions.money import exact_amount, rounded_mean
from orderlens.operators.metrics import (
    daily_brand_revenue,
    daily_category_revenue,
    daily_country_orders,
    daily_payment_stats,
    daily_payment_stats_order_grain,
)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-05", datetime.datetime(2024, 1, 5)),
        ("2024-02-29", datetime.datetime(2024, 2, 29)),
        ("2024-1-5", None),
        ("2024-02-30", None),
        (" 2024-01-05", None),
        ("2024-01-05 10:00:00", None),
        ("03/02/2024", None),
        ("", None),
        ("not-a-date", None),
        ("20240-01-05", None),
        (None, None),
    ],
)
def test_strict_day_start(spark, text, expected):
    row = spark.createDataFrame([(text,)], "d string").select(utc_day_start(F.col("d")).alias("t")).first()
    assert row.t == expected


def test_day_start_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.createDataFrame([("2024-01-05",)], "d string").select(
            F.unix_timestamp(utc_day_start(F.col("d"))).alias("s")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == int(datetime.datetime(2024, 1, 5, tzinfo=datetime.timezone.utc).timestamp())


def test_amounts_and_half_up_means(spark):
    df = spark.createDataFrame(
        [(32.27, 3, 1), (1.005, 201, 2), (-0.05, -5, 2), (float("nan"), 1, 1), (1e300, None, 0)], "a double, c long, n long"
    )
    mean = rounded_mean(F.col("c").cast("decimal(38,10)") / 100, F.col("n"))
    got = df.select(exact_amount(F.col("a")).alias("a"), mean.alias("m")).collect()
    assert got[0].a == Decimal("32.27") and got[0].m == 0.03
    assert got[1].a == Decimal("1.005") and got[1].m == 1.01
    assert got[2].m == -0.03
    assert got[3].a is None
    assert got[4].a is None and got[4].m is None


@pytest.mark.parametrize("metric, column, total", [
    (daily_category_revenue, "total_revenue", 1.0),
    (daily_country_orders, "total_revenue", 1.0),
    (daily_payment_stats, "total_amount", 0.04),
    (daily_payment_stats_order_grain, "total_amount", 0.01),
    (daily_brand_revenue, "total_revenue", 1.0),
])
def test_parts_of_a_cent_are_rounded_once(spark, metric, column, total):
    # Made-up lines of one order: eight times 0.125, and an order total of 0.005.
    line = "timestamp'2024-01-05', 'c', 'US', 'card', 'b', 'o1', 'i', 1, 0.125D, 0.005D, 'DE'"
    names = "event_timestamp, category, shipping_country, payment_method, brand, order_id, order_item_id, quantity, unit_price, total_amount, country"
    events = spark.range(8).selectExpr(f"inline(array(struct({line})))").toDF(*names.split(", "))
    (row,) = metric(events).collect()
    assert row[column] == total
    if "avg_line_value" in row:
        assert row["avg_line_value"] == 0.13
