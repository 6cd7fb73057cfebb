"""Mixing sources to target weights without sorting the documents.

Every source gets a share of the corpus by weight, but at most ``cap`` times
its own words. A source whose target is ``r`` times its size has every document
taken ``floor(r)`` times, and the documents whose hash lies below a threshold
once more. The threshold comes from histograms of words by hash bucket: the
bucket in which the budget runs out is split into finer buckets, and only its
documents are read again, until the buckets are single hash values. A larger
budget has a larger threshold, so its documents include those of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BITS_PER_LEVEL = 12


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3.0, share: float = 1.0) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn. Targets
    are ``weight * level`` up to ``cap * source_size``, with the level at which
    they add up to ``share`` of all words: what a capped source leaves over goes
    to the others by weight.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    turn = (F.row_number().over(order) - 1) % len(weights)
    most = F.col("source_size") * F.lit(float(cap))
    filled = (
        sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(min(share, cap))))
        .withColumn("_ratio", most / F.col("_weight"))
        .withColumn("_capped", F.sum(most).over(by_ratio))
        .withColumn("_others", F.sum("_weight").over(everything) - F.sum("_weight").over(by_ratio))
    )
    # If every source up to this one is capped and the level is this one's ratio, is the budget used up?
    enough = F.col("_capped") + F.col("_ratio") * F.col("_others") >= F.col("_budget") * (1 - 1e-12)
    level = (F.col("_budget") - F.col("_capped") + most) / (F.col("_others") + F.col("_weight"))
    first = F.min(F.when(enough, F.struct(F.col("_ratio"), level.alias("level")))).over(everything)
    return filled.withColumn("target", F.least(most, F.col("_weight") * F.coalesce(first["level"], F.lit(0.0)))).select(
        *sizes.columns, "target"
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    cap: float = 3.0,
    share: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    Columns of these names are replaced; all rows and other columns stay, and
    ``taken`` is 0 for what the mix leaves out. A null source is a source of its
    own. Null and empty texts have size 0. The choice depends on the seed, id and
    text alone, so reruns agree; exact repeats of a row are taken or left
    together. An empty table gives an empty result.
    """
    added = ("size", "source_size", "target", "taken")
    hashed = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    sized = docs.select(
        *[c for c in docs.columns if c not in added],
        word_count(F.col(text_column)).alias("size"),
        F.shiftrightunsigned(hashed, 64 - HASH_BITS).alias("_hash"),
    )
    words = materialize(sized.select(F.col(source_column).alias("source"), "_hash", "size").where("size > 0"), "mix-words")
    per_source = sized.groupBy(F.col(source_column).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, cap, share)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # The small step keeps a ratio that is whole but for rounding from losing a repeat.
    targets = targets.withColumn("_repeats", F.floor(ratio + 1e-12)).withColumn(
        "_need", F.greatest(F.lit(0.0), F.col("target") - F.col("_repeats") * F.col("source_size"))
    )
    targets = materialize(targets, "mix-targets")
    cuts = _thresholds(words, targets)
    plan = targets.join(cuts.withColumnRenamed("source", "_other"), F.col("source").eqNullSafe(F.col("_other")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_repeats", F.coalesce("_cut", F.lit(0)).alias("_cut")
    )
    plan = materialize(plan, "mix-plan")
    taken = F.col("size") * (F.col("_repeats") + (F.col("_hash") < F.col("_cut")).cast("long"))
    return sized.join(plan, F.col(source_column).eqNullSafe(F.col("_source")), "left").select(
        *[c for c in docs.columns if c not in added], "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def _thresholds(words: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the hash below which its documents hold ``_need`` words, as near as whole documents allow."""
    edge = targets.where("_need > 0").select("source", F.lit(0).cast("long").alias("_prefix"), "_need")
    for bits in range(BITS_PER_LEVEL, HASH_BITS + 1, BITS_PER_LEVEL):
        edge = edge.select(F.col("source").alias("_edge"), "_prefix", "_need")
        inside = F.col("source").eqNullSafe(F.col("_edge")) & (
            F.shiftright("_hash", HASH_BITS - bits + BITS_PER_LEVEL) == F.col("_prefix")
        )
        histogram = (
            words.join(edge, inside)
            .groupBy("source", F.shiftright("_hash", HASH_BITS - bits).alias("_bucket"))
            .agg(F.sum("size").alias("_words"), F.max("_need").alias("_need"))
        )
        running = Window.partitionBy("source").orderBy("_bucket")
        summed = histogram.withColumn("_upto", F.sum("_words").over(running))
        # Rounding may ask for a hair more than there is; then the last bucket is the edge.
        last = F.row_number().over(Window.partitionBy("source").orderBy(F.col("_bucket").desc())) == 1
        reached = summed.withColumn("_last", last).where((F.col("_upto") >= F.col("_need")) | F.col("_last"))
        edge = reached.groupBy("source").agg(
            F.min(F.struct("_bucket", (F.col("_need") - F.col("_upto") + F.col("_words")).alias("left"), "_words")).alias("_first")
        )
        edge = materialize(
            edge.select("source", F.col("_first._bucket").alias("_prefix"), F.col("_first.left").alias("_need"), F.col("_first._words").alias("_words")),
            "mix-edge",
        )
    whole = (F.col("_need") * 2 >= F.col("_words")).cast("long")
    return edge.select("source", (F.col("_prefix") + whole).alias("_cut"))
