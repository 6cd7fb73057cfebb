"""Checks of the source tables: billed totals against order lines, and keys without a partner."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact_amount, exact_line, rounded_amount


def order_total_audit(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each order's billed total beside the sum of its lines.

    Equal lines, in all columns of ``lines``, are one line, and equal headers one
    order; an order billed with two totals gives two rows. Rows without an order
    id are left out. An order that has only lines has ``has_header`` false.
    ``difference`` is the billed total less the lines, such as a shipping fee.
    """
    # Dealt by order first, the lines need no further shuffle to drop repeats and to add up.
    lines = lines.where(F.col("order_id").isNotNull()).repartition("order_id").distinct()
    amount = exact_line(F.col("quantity"), F.col("unit_price"))
    sums = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum(amount), F.lit(0)).alias("_lines"))
    billed = headers.where(F.col("order_id").isNotNull())
    billed = billed.select("order_id", exact_amount(F.col("total_amount")).alias("_billed"), F.lit(True).alias("has_header")).distinct()
    lines_total = F.coalesce("_lines", F.lit(0))
    return billed.join(sums, "order_id", "full").select(
        "order_id",
        F.col("_billed").cast("double").alias("total_amount"),
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        rounded_amount(lines_total).alias("lines_total"),
        rounded_amount(F.col("_billed") - lines_total).alias("difference"),
    )


def _cleaned(key: Column) -> Column:
    return F.translate(F.trim(key), string.ascii_uppercase, string.ascii_lowercase)


def join_audit(rows: DataFrame, key: str, partners: DataFrame, relation: str) -> DataFrame:
    """One row on how a left join of ``rows`` with ``partners`` on ``key`` would turn out.

    Counts rows, null keys, keys without a partner, those of them that would find
    one without outer spaces and in lower case, and the rows that repeated
    partners add. Both sides are counted by key before they meet, so a key that
    many rows share is joined once.
    """
    counted = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    found = partners.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_partners"))
    cleaned = found.select(_cleaned(F.col("_key")).alias("_clean"), F.lit(True).alias("_repairable")).distinct()
    joined = counted.join(found, "_key", "left").withColumn("_clean", _cleaned(F.col("_key"))).join(cleaned, "_clean", "left")
    null, unmatched = F.col("_key").isNull(), F.col("_key").isNotNull() & F.col("_partners").isNull()

    def total(condition: Column, value: Column = F.col("_rows")) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")

    return joined.agg(
        total(F.lit(True)).alias("total_rows"),
        total(null).alias("null_keys"),
        total(unmatched).alias("unmatched_rows"),
        total(unmatched & F.col("_repairable")).alias("repairable_rows"),
        total(F.col("_partners").isNotNull(), F.col("_rows") * (F.col("_partners") - 1)).alias("added_rows"),
    ).select(F.lit(relation).alias("relation"), "*")


def source_join_audit(lines: DataFrame, headers: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``join_audit`` of the three joins that build the order-line events."""
    orders = join_audit(lines, "order_id", headers, "order_lines.order_id")
    products = join_audit(lines, "product_id", catalog, "order_lines.product_id")
    return orders.unionByName(products).unionByName(join_audit(headers, "customer_id", shoppers, "order_headers.customer_id"))
