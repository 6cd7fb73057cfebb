"""The corpus pipeline: from raw documents to a deduplicated, clean mix.

Each stage is a function of (spark, documents, folder of tables) and works on
everything the stage before it kept; its result is written to the shared folder
and read again. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.benchmark_leaks import find_leaks
from orderlens.llm.jobs import TOXIC_FROM, read_table, train_on_labels
from orderlens.llm.line_dedup import remove_repeated_lines
from orderlens.llm.minhash_dedup import drop_near_duplicates
from orderlens.llm.source_mix import mix_sources
from orderlens.llm.storage import materialize
from orderlens.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject the documents that the toxicity chain finds toxic."""
    scored = score_toxicity(docs, train_on_labels(spark, folder))
    return scored.where(F.col("p_toxic") < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that occurred before, and the documents that hold nothing else."""
    cut = remove_repeated_lines(docs)
    return cut.where("repeated_spans = 0 or trim(text) != ''").select(*_with_length(docs))


def _with_length(docs: DataFrame) -> list:
    return [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject the documents that hold a benchmark item, edited or not."""
    return find_leaks(docs, read_table(spark, folder, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; documents that the mix leaves out go."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
