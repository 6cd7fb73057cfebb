"""Daily metrics over valid order-line events, and the null profile.

Every metric groups by a half-open, epoch-aligned one-day window of
``event_timestamp`` and one dimension; a null dimension is its own group and
text compares exactly. Money is summed as decimals and rounded once, at the
end, half away from zero to a cent.

The approximate forms count orders with a HyperLogLog sketch (Apache
DataSketches, 2^12 registers, about 1.6% relative standard error). While a
group is small the sketch keeps the hashed ids themselves, so small groups
are counted exactly; Spark's older HyperLogLog++ at its default 5% error
merges colliding ids even in groups of two or three orders. Sketches combine
map-side and keep bounded state (a few kilobytes per group at most), so they
serve streaming queries too. The exact forms
first group by (day, dimension, order) and then by (day, dimension): the first
shuffle is keyed by the order as well, so one busy day or category cannot pile
all of its rows into one task, and the second shuffle moves one partial row
per group and task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import day_window
from orderlens.functions.money import exact_amount, exact_line, rounded_amount, rounded_mean

# log2 of the sketch's register count: about 1.6% relative standard error.
SKETCH_LG_K = 12


def approx_distinct(column: str):
    """Approximate number of distinct non-null values of ``column``, as a long."""
    # The sketch skips empty text, so it gets hashes; a null stays null and isn't counted.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LG_K))


# An order total is added up from its bits; totals above 2^43 cents count as that.
AMOUNT_BITS = 43
# A sketch of 1 KB for each bit, with about 3.3% relative standard error.
AMOUNT_SKETCH_LG_K = 10


def approx_sum_distinct(item: Column, amount: Column) -> Column:
    """Approximate sum of ``amount`` over distinct values of ``item``, in bounded space.

    ``item`` is a hash that stands for its amount. For each bit of an amount in
    cents, a sketch counts the distinct items that have it set, and the counts
    add up with the bits' values. Amounts below zero have sketches of their own.
    Like other sketches, these are exact for small groups and merge in any order.
    """
    cents = F.rint(amount * 100).cast("long")
    size = F.least(F.abs(cents), F.lit((1 << AMOUNT_BITS) - 1))
    terms = []
    for bit in range(AMOUNT_BITS):
        is_set = size.bitwiseAND(F.lit(1 << bit)) != 0
        above, below = (F.hll_sketch_agg(F.when(is_set & side, item), AMOUNT_SKETCH_LG_K) for side in (cents > 0, cents < 0))
        terms.append((F.hll_sketch_estimate(above) - F.hll_sketch_estimate(below)) * F.lit((1 << bit) / 100))
    return reduce(Column.__add__, terms)


def _with_day(events: DataFrame, *columns) -> DataFrame:
    window = day_window(F.col("event_timestamp"))
    return events.select(window.start.alias("window_start"), window.end.alias("window_end"), *columns)


def daily_category_revenue(events: DataFrame, exact: bool = False) -> DataFrame:
    """Per day and category: revenue, distinct orders, mean line value and units sold.

    ``exact=False`` counts orders with a HyperLogLog sketch, which also works
    on streams.
    """
    day = ["window_start", "window_end"]
    base = _with_day(
        events,
        "category",
        "order_id",
        "quantity",
        exact_line(F.col("quantity"), F.col("unit_price")).alias("_amount"),
    )
    if exact:
        per_order = base.groupBy(*day, "category", "order_id").agg(
            F.sum("_amount").alias("_amount"),
            F.count("_amount").alias("_lines"),
            F.sum("quantity").alias("_units"),
        )
        grouped = per_order.groupBy(*day, "category").agg(
            F.sum("_amount").alias("_amount"),
            F.count("order_id").alias("total_orders"),
            F.sum("_lines").alias("_lines"),
            F.sum("_units").alias("total_units_sold"),
        )
    else:
        grouped = base.groupBy(*day, "category").agg(
            F.sum("_amount").alias("_amount"),
            approx_distinct("order_id").alias("total_orders"),
            F.count("_amount").alias("_lines"),
            F.sum("quantity").alias("total_units_sold"),
        )
    return grouped.select(
        *day,
        "category",
        rounded_amount(F.col("_amount")).alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        rounded_mean(F.col("_amount"), F.col("_lines")).alias("avg_line_value"),
        F.col("total_units_sold").cast("long").alias("total_units_sold"),
    )


def daily_country_orders(events: DataFrame, exact: bool = False) -> DataFrame:
    """Per day and shipping country (the order's, not the buyer's): distinct orders and revenue."""
    day = ["window_start", "window_end"]
    base = _with_day(
        events, "shipping_country", "order_id", exact_line(F.col("quantity"), F.col("unit_price")).alias("_amount")
    )
    if exact:
        per_order = base.groupBy(*day, "shipping_country", "order_id").agg(F.sum("_amount").alias("_amount"))
        grouped = per_order.groupBy(*day, "shipping_country").agg(
            F.count("order_id").alias("order_count"), F.sum("_amount").alias("_amount")
        )
    else:
        grouped = base.groupBy(*day, "shipping_country").agg(
            approx_distinct("order_id").alias("order_count"), F.sum("_amount").alias("_amount")
        )
    return grouped.select(
        *day,
        "shipping_country",
        F.col("order_count").cast("long").alias("order_count"),
        rounded_amount(F.col("_amount")).alias("total_revenue"),
    )


def daily_payment_stats(events: DataFrame) -> DataFrame:
    """Per day and payment method: lines with an id, and the lines' order totals summed.

    Every line carries its whole order's total, so an order with k lines adds
    its total k times. That line-grain sum is what the stored table keeps;
    ``daily_payment_stats_order_grain`` counts each order once.
    """
    day = ["window_start", "window_end"]
    base = _with_day(events, "payment_method", "order_item_id", exact_amount(F.col("total_amount")).alias("_amount"))
    grouped = base.groupBy(*day, "payment_method").agg(
        F.count("order_item_id").alias("transaction_count"), F.sum("_amount").alias("_amount")
    )
    return grouped.select(
        *day,
        "payment_method",
        F.col("transaction_count").cast("long").alias("transaction_count"),
        rounded_amount(F.col("_amount")).alias("total_amount"),
    )


def daily_payment_stats_order_grain(events: DataFrame, exact: bool = True) -> DataFrame:
    """Per day and payment method: distinct orders, and each distinct (order, total) pair summed once.

    ``exact=False`` estimates both from sketches, which also works on streams:
    the state of a group does not grow with its orders.
    """
    day = ["window_start", "window_end"]
    if not exact:
        # Only totals that belong to an order count.
        total = F.when(F.col("order_id").isNotNull(), F.col("total_amount"))
        base = _with_day(events, "payment_method", "order_id", total.alias("_total"))
        pair = F.xxhash64("order_id", "_total")
        return base.groupBy(*day, "payment_method").agg(
            approx_distinct("order_id").alias("transaction_count"),
            F.when(F.count("_total") > 0, F.round(approx_sum_distinct(pair, F.col("_total")), 2)).alias("total_amount"),
        )
    base = _with_day(events, "payment_method", "order_id", exact_amount(F.col("total_amount")).alias("_amount"))
    per_order = base.groupBy(*day, "payment_method", "order_id").agg(F.sum_distinct("_amount").alias("_amount"))
    grouped = per_order.groupBy(*day, "payment_method").agg(
        F.count("order_id").alias("transaction_count"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("_amount"))).alias("_amount"),
    )
    return grouped.select(
        *day,
        "payment_method",
        F.col("transaction_count").cast("long").alias("transaction_count"),
        rounded_amount(F.col("_amount")).alias("total_amount"),
    )


def daily_discount_usage(events: DataFrame) -> DataFrame:
    """Per day and discount code: order lines, exact distinct orders and revenue; no code is a group of its own."""
    day = ["window_start", "window_end"]
    amount = exact_line(F.col("quantity"), F.col("unit_price")).alias("_amount")
    base = _with_day(events, "discount_code", "order_id", amount)
    per_order = base.groupBy(*day, "discount_code", "order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("_amount").alias("_amount"))
    grouped = per_order.groupBy(*day, "discount_code").agg(
        F.sum("_lines").alias("order_lines"), F.count("order_id").alias("total_orders"), F.sum("_amount").alias("_amount")
    )
    return grouped.select(*day, "discount_code", "order_lines", "total_orders", rounded_amount(F.col("_amount")).alias("total_revenue"))


def daily_brand_revenue(events: DataFrame) -> DataFrame:
    """Per day and brand: revenue, exact distinct orders and units sold.

    Brands compare as exact text, accents and case included; a null brand
    (an unknown product) is its own group. Orders are counted exactly,
    grouping by order first.
    """
    day = ["window_start", "window_end"]
    base = _with_day(
        events, "brand", "order_id", "quantity", exact_line(F.col("quantity"), F.col("unit_price")).alias("_amount")
    )
    per_order = base.groupBy(*day, "brand", "order_id").agg(
        F.sum("_amount").alias("_amount"), F.sum("quantity").alias("_units")
    )
    grouped = per_order.groupBy(*day, "brand").agg(
        F.sum("_amount").alias("_amount"), F.count("order_id").alias("orders"), F.sum("_units").alias("units_sold")
    )
    return grouped.select(
        *day,
        "brand",
        rounded_amount(F.col("_amount")).alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("units_sold").cast("long").alias("total_units_sold"),
    )


def daily_cross_border_orders(events: DataFrame) -> DataFrame:
    """Per day and shipping country: orders, orders shipped outside the buyer's country, and that revenue.

    Only lines whose buyer account country is known count. An order is cross
    border when any of its lines ships to a known country other than the
    buyer's (an unknown destination is not counted as crossing);
    ``cross_border_revenue`` adds those lines. Orders are counted exactly,
    grouping by order first so a busy country is spread by order id.
    """
    day = ["window_start", "window_end"]
    crossing = F.col("country") != F.col("shipping_country")
    base = _with_day(
        events.where(F.col("country").isNotNull()),
        "shipping_country",
        "order_id",
        crossing.alias("_cross"),
        F.when(crossing, exact_line(F.col("quantity"), F.col("unit_price"))).alias("_amount"),
    )
    per_order = base.groupBy(*day, "shipping_country", "order_id").agg(
        F.max("_cross").alias("_cross"), F.sum("_amount").alias("_amount")
    )
    grouped = per_order.groupBy(*day, "shipping_country").agg(
        F.count("order_id").alias("orders"),
        F.count_if(F.col("_cross") & F.col("order_id").isNotNull()).alias("cross_border_orders"),
        F.sum("_amount").alias("_amount"),
    )
    return grouped.select(
        *day,
        "shipping_country",
        F.col("orders").cast("long").alias("orders"),
        F.col("cross_border_orders").cast("long").alias("cross_border_orders"),
        F.coalesce(rounded_amount(F.col("_amount")), F.lit(0.0)).alias("cross_border_revenue"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding, under each column's own name, the number of null values in it.

    NaN and empty text are values, not nulls. An empty input gives zeros.
    """
    return df.select(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
