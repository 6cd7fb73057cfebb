"""A running number for the rows of a table in a given order, without one task that holds them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

_ROW = "_row"
_PART = "_part"


def number_rows(df: DataFrame, order: list[str], column: str = "position") -> DataFrame:
    """Add the ``column`` 0, 1, 2, ... in ascending ``order``, nulls first.

    The rows are dealt out by ranges of ``order`` and sorted within each range.
    Rows equal in ``order`` follow each other as they are stored, so however
    many there are, they spread over several ranges. Name enough columns that
    such rows can change places.
    """
    stored = materialize(df.withColumn(_ROW, F.monotonically_increasing_id()), "unordered")
    keys = [*order, _ROW]
    ranges = stored.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The number holds the range in its upper bits and the row within the range in its lower 33.
    ranges = materialize(ranges.withColumn(_ROW, F.monotonically_increasing_id()), "ordered")
    ranges = ranges.withColumn(_PART, F.shiftright(_ROW, 33))
    # One row for each range.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(_PART).agg(F.count(F.lit(1)).alias("rows"))
    starts = materialize(sizes.select(_PART, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start")), "ranges")
    within = F.col(_ROW).bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.join(starts, _PART).withColumn(column, F.col("_start") + within).drop(_PART, _ROW, "_start")
