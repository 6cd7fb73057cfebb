"""Joins that stay balanced when one key holds a large share of the rows.

A hash-partitioned join sends every row of a key to one task, so a key with a
third of the rows makes one task do a third of the work. ``frequent_keys``
finds the keys that hold at least a given share of a table; there can be at
most ``1 / share`` of them, so the list is small by construction.
``salted_left_join`` then spreads each frequent key's left rows over
``buckets`` salt values, chosen by a hash of the row so that a retried task
picks the same bucket, and copies only that key's right rows once per bucket.
The join runs on (key, salt) in a single pass; rows of other keys carry salt
0 and join exactly as before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01
DEFAULT_SALT_BUCKETS = 64
_SALT = "_salt"
# Items the frequent-items sketch tracks per partial aggregate.
_SKETCH_ITEMS = 10000


def frequent_keys(df: DataFrame, key: str, min_share: float = DEFAULT_HOT_SHARE) -> list:
    """Non-null values of ``key`` held by about ``min_share`` of the rows or more, most frequent first.

    One pass over the key column: the row count and a frequent-items sketch
    (``approx_top_k``), both combined map-side with bounded state. At most
    ``1 / min_share`` values come back to the Spark driver. Counts are
    estimates, so a key right at the threshold may be missed; that only
    changes how evenly a join spreads, never its result.
    """
    slots = math.ceil(1 / min_share)
    try:
        summary = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.expr(f"approx_top_k(`{key}`, {slots}, {max(_SKETCH_ITEMS, 4 * slots)})").alias("top"),
        ).first()
    except AnalysisException:
        return _frequent_keys_by_count(df, key, min_share, slots)
    if not summary or not summary["rows"]:
        return []
    threshold = min_share * summary["rows"]
    return [item["item"] for item in summary["top"] or [] if item["item"] is not None and item["count"] >= threshold]


def _frequent_keys_by_count(df: DataFrame, key: str, min_share: float, slots: int) -> list:
    # For runtimes without the frequent-items sketch: an exact grouped count, combined map-side.
    keys = df.select(key)
    total = keys.count()
    if total == 0:
        return []
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = counts.where(F.col("_rows") >= min_share * total).orderBy(F.col("_rows").desc()).limit(slots)
    return [row[key] for row in frequent.collect()]


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: Sequence,
    buckets: int = DEFAULT_SALT_BUCKETS,
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """``left.join(right, key, "left")`` with each hot key's rows spread over ``buckets`` tasks.

    ``salt_columns`` (default: all left columns) feed the hash that picks a
    left row's bucket. Null keys match nothing and are spread as well. The result equals the plain left join, row for row.
    """
    is_hot = F.col(key).isin(list(hot_keys)) if hot_keys else F.lit(False)
    hashed = F.xxhash64(*[F.col(c) for c in (salt_columns or left.columns)])
    salted_left = left.withColumn(_SALT, F.when(is_hot | F.col(key).isNull(), F.pmod(hashed, F.lit(buckets))).otherwise(F.lit(0)).cast("long"))
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    salted_right = right.withColumn(_SALT, F.explode(copies))
    return salted_left.join(salted_right, on=[key, _SALT], how="left").drop(_SALT)
