"""The corpus operations applied to a folder of tables; each job takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.benchmark_leaks import find_leaks
from orderlens.llm.embedding_dedup import near_duplicate_vectors
from orderlens.llm.katz_model import score_texts
from orderlens.llm.language_id import identify_language, train_language_model
from orderlens.llm.line_dedup import remove_repeated_lines
from orderlens.llm.minhash_dedup import near_duplicates
from orderlens.llm.repeated_text import remove_repeated_text
from orderlens.llm.source_mix import mix_sources
from orderlens.llm.toxicity import ChainModel, score_toxicity, train_toxicity_chain
from orderlens.llm.url_reputation import ALLOW, BLOCK, filter_urls
from orderlens.llm.warc import read_archive, with_originals, write_archive
from orderlens.session import new_run_folder

# Rules of the page filter, by host and path.
PAGE_RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)

# Documents with at least this probability of being toxic are rejected.
TOXIC_FROM = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(column: str, divisor: int) -> Column:
    """The remainder of the CRC-32 of an id written as text: a fixed way to hold documents out."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(0))


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", id_remainder("doc_id", 4) == 2)
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs.drop("lang"), model).drop("text")


def train_on_labels(spark: SparkSession, folder: str) -> ChainModel:
    """The toxicity chain fitted on the labelled documents of a folder: low quality first, then toxic."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    labels = labels.select("doc_id", "toxic", (1 - F.col("quality")).alias("low_quality"))
    return train_toxicity_chain(read_table(spark, folder, "documents").select("doc_id", "text"), labels)


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities along the toxicity chain, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on_labels(spark, folder)).drop("text")
    return scored.withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def filter_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url, by rule or by host reputation."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).drop("url")


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the source mix takes."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def remove_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that occurred before."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def find_benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in every document, one row per document and item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by the similarity of its word pairs."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), words_per_shingle=2)


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every embedding, and its number of links."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's score of every document, learned from the six sevenths that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs, id_remainder("doc_id", 7) != 2)
    held_out = (id_remainder("doc_id", 7) == 2).alias("held_out")
    return scores.select("doc_id", held_out, *[c for c in scores.columns if c != "doc_id"])


def remove_repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document, as a digest."""
    kept = remove_repeated_text(read_table(spark, folder, "documents").select("doc_id", "text"), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, equal pages once, and list the records read back from them."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    path = new_run_folder(spark, "archive")
    write_archive(with_originals(pages), path)
    page_id, refers_to = (F.col(c).cast(pages.schema["page_id"].dataType).alias(c) for c in ("page_id", "refers_to"))
    records = read_archive(spark, path, payloads=False)
    return records.select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to, "target_uri", "problem")
