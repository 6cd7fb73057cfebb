"""Exact money arithmetic on amounts that arrive as doubles.

Adding doubles drifts, and a rounded mean of drifted sums can land on the wrong
cent. Sums are therefore taken on decimals with ten places, and rounded once,
at the end: half away from zero, to a cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Room for sums of 10^18 and for parts of a cent.
_AMOUNT = "decimal(28,10)"


def exact_amount(amount: Column) -> Column:
    """The decimal that a double amount stands for; null for null, NaN or infinite input."""
    return amount.try_cast(_AMOUNT)


def exact_line(quantity: Column, unit_price: Column) -> Column:
    """Quantity × unit price as a decimal; null if either side is null."""
    return (quantity.cast("decimal(10,0)") * unit_price.try_cast("decimal(24,10)")).cast(_AMOUNT)


def rounded_amount(total: Column) -> Column:
    """A decimal sum as a double amount with two decimals."""
    return F.round(total, 2).cast("double")


def rounded_mean(total: Column, n: Column) -> Column:
    """The mean of ``n`` amounts that add up to the decimal ``total``, as a double with two decimals; null for ``n = 0``."""
    # Twice the cents plus one per amount, divided without a remainder: a quotient would be rounded twice.
    count = F.nullif(n, F.lit(0)).cast("decimal(19,0)")
    doubled = F.abs(total).cast(_AMOUNT) * F.lit(200).cast("decimal(3,0)") + count
    cents = F.call_function("div", doubled, count * F.lit(2).cast("decimal(1,0)"))
    return F.signum(total) * cents / F.lit(100.0)
