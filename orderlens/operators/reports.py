"""Rankings over the stored daily tables.

Reports add up the daily rows over all days. Adding daily distinct-order
counts is sound because an order has a single date. Revenue is re-added as
decimals so the totals carry no floating-point drift. Ties rank by the
dimension in binary text order with null last, so every ranking is total.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import exact_amount, rounded_amount
from orderlens.operators.union import union_parts


def _ranked(df: DataFrame, measure: str, dimension: str, limit: int | None) -> DataFrame:
    ordered = df.orderBy(F.col(measure).desc_nulls_last(), F.col(dimension).asc_nulls_last())
    return ordered.limit(limit) if limit is not None else ordered


def category_ranking(daily_categories: DataFrame, limit: int | None = None) -> DataFrame:
    """Categories by revenue over all days, with summed daily order counts."""
    totals = daily_categories.groupBy("category").agg(
        rounded_amount(F.sum(exact_amount(F.col("total_revenue")))).alias("total_revenue"),
        F.sum("total_orders").cast("long").alias("total_orders"),
    )
    return _ranked(totals, "total_revenue", "category", limit)


def top_categories(daily_categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most revenue over all days."""
    return category_ranking(daily_categories, limit=k)


def top_countries_revenue(daily_countries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` shipping countries with the most orders over all days, with revenue."""
    totals = daily_countries.groupBy("shipping_country").agg(
        F.sum("order_count").cast("long").alias("order_count"),
        rounded_amount(F.sum(exact_amount(F.col("total_revenue")))).alias("total_revenue"),
    )
    return _ranked(totals, "order_count", "shipping_country", k)


def top_countries(daily_countries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` shipping countries with the most orders, count only."""
    return top_countries_revenue(daily_countries, k).select(
        "shipping_country", F.col("order_count").alias("total_orders")
    )


def payment_distribution_amount(daily_payments: DataFrame) -> DataFrame:
    """Payment methods by transactions over all days, with summed amounts (counts, not shares)."""
    totals = daily_payments.groupBy("payment_method").agg(
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        rounded_amount(F.sum(exact_amount(F.col("total_amount")))).alias("total_amount"),
    )
    return _ranked(totals, "total_transactions", "payment_method", None)


def payment_distribution(daily_payments: DataFrame) -> DataFrame:
    """Payment methods by transactions over all days, count only."""
    return payment_distribution_amount(daily_payments).select("payment_method", "total_transactions")


def stored_event_count(archive: DataFrame) -> DataFrame:
    """One row: the number of archived events."""
    return archive.agg(F.count(F.lit(1)).cast("long").alias("event_count"))


def stored_event_peek(archive: DataFrame) -> DataFrame:
    """The archived event with the smallest line id (nulls last), or no row for an empty archive."""
    return archive.orderBy(F.col("order_item_id").asc_nulls_last()).limit(1)


def category_units_mix(daily_categories: DataFrame) -> DataFrame:
    """Per day and category: units sold, the day's units over all categories, and the category's share.

    Works on the daily category table, one row per (day, category), so each
    day's window holds only that day's categories. The share is null when the
    day's units add up to zero.
    """
    day = Window.partitionBy("window_start")
    with_day = daily_categories.select(
        "window_start",
        "window_end",
        "category",
        F.col("total_units_sold").alias("units_sold"),
        F.sum("total_units_sold").over(day).cast("long").alias("day_units"),
    )
    share = F.when(F.col("day_units") != 0, F.col("units_sold").cast("double") / F.col("day_units").cast("double"))
    return with_day.withColumn("units_share", share)


# The amount that is added up over a stored table.
TABLE_AMOUNTS = {
    "orders_raw": "line_total",
    "revenue_by_category": "total_revenue",
    "orders_by_country": "total_revenue",
    "payment_method_stats": "total_amount",
}


def stored_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per stored table: its number of rows and its total amount, to compare stores and runs."""
    totals = [
        table.agg(F.count(F.lit(1)).alias("documents"), rounded_amount(F.sum(exact_amount(F.col(TABLE_AMOUNTS[name])))).alias("amount"))
        .select(F.lit(name).alias("collection"), "documents", "amount")
        for name, table in tables.items()
    ]
    return union_parts(totals)
