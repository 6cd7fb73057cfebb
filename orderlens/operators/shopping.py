"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_day_start


def frequently_bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products with the largest share of common orders.

    ``strength`` is the number of orders that hold both products, divided by
    those that hold either. Ties go to the larger number of common orders, then
    to the smaller partner id. Products that are always bought alone give no row.
    """
    held = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    partner = held.select("order_id", F.col("product_id").alias("partner_id"))
    # Each pair is counted once and mirrored afterwards.
    pairs = held.join(partner, "order_id").where("product_id < partner_id")
    pairs = pairs.groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    partner_orders = orders.select(F.col("product_id").alias("partner_id"), F.col("_orders").alias("_partner_orders"))
    pairs = pairs.join(orders, "product_id").join(partner_orders, "partner_id")
    strength = F.col("orders_together") / (F.col("_orders") + F.col("_partner_orders") - F.col("orders_together"))
    pairs = pairs.select("product_id", "partner_id", "orders_together", strength.alias("strength"))
    both = pairs.union(pairs.select("partner_id", "product_id", "orders_together", "strength"))
    strongest = Window.partitionBy("product_id").orderBy(F.desc("strength"), F.desc("orders_together"), "partner_id")
    ranked = both.withColumn("partner_rank", F.row_number().over(strongest)).where(F.col("partner_rank") <= k)
    return ranked.select("product_id", "partner_rank", "partner_id", "orders_together", "strength")


def customer_retention(headers: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered, and the size of their cohort.

    Orders without a customer or a valid date are ignored.
    """
    month = F.trunc(utc_day_start(F.col("order_date")), "month")
    # At most one row per customer and month, so even a shared account stays small.
    active = headers.select("customer_id", month.alias("_month")).where("customer_id IS NOT NULL AND _month IS NOT NULL").distinct()
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    since = F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort ordered in its first month.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", cohort)
