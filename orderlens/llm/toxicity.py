"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each classifier sees which of
the telling words a text holds, and the probabilities of the categories before
it. Those probabilities are out-of-fold in training, so that a later classifier
learns to trust them as far as they can be trusted on unseen texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of the training sample and of the vocabulary.
MAX_TRAINING_TEXTS = 20_000
MAX_WORDS = 300
MIN_TEXTS_PER_WORD = 5
_FOLDS = 5


@dataclass(frozen=True)
class ChainModel:
    """Per category: the weight of each word, of each earlier category's probability, and a constant."""

    categories: list[str]
    words: list[str]
    word_weights: np.ndarray
    chain_weights: np.ndarray
    constants: np.ndarray


def distinct_words(text: Column) -> Column:
    """The distinct runs of letters of a text, in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.2, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression with a quadratic penalty (Newton's method); the last one is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curvature, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train_toxicity_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("low_quality", "toxic"), text_column: str = "text", id_column: str = "doc_id"
) -> ChainModel:
    """Fit the chain on at most about ``MAX_TRAINING_TEXTS`` labelled texts, drawn by a hash of their text.

    ``labels`` has the id and a 0/1 column per category; ids must be unique
    there. Repeated texts count once. Words are kept if texts with and without
    a category differ clearly in how often they hold them.
    """
    columns = [F.col(c).cast("int").alias(c) for c in categories]
    usable = labels.where(" and ".join(f"{c} is not null" for c in categories)).select(F.col(id_column), *columns)
    pairs = docs.where(F.col(text_column).isNotNull()).select(id_column, F.col(text_column).alias("_text")).join(usable, id_column)
    share = min(1.0, MAX_TRAINING_TEXTS / max(usable.count(), 1))
    draw = F.pmod(F.xxhash64("_text"), F.lit(1 << 30))
    sample = pairs.where(draw < int(share * (1 << 30))).groupBy(F.xxhash64("_text").alias("_key")).agg(
        F.first("_text").alias("_text"), *[F.max(c).alias(c) for c in categories]
    )
    sample = sample.select("_key", *categories, distinct_words(F.col("_text")).alias("_words")).persist()
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = (
        sample.select(*categories, F.explode("_words").alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
        .where(F.col("n") >= MIN_TEXTS_PER_WORD)
    )
    # How many standard deviations a word's texts are away from the expected number of each category.
    scores = []
    for c in categories:
        rate = (totals[c] or 0) / max(totals["n"], 1)
        if 0 < rate < 1:
            scores.append(F.abs(F.col(c) - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)) + 1))
    words: list[str] = []
    if scores:
        strongest = F.greatest(*scores) if len(scores) > 1 else scores[0]
        telling = counts.withColumn("_score", strongest).where("_score > 4").orderBy(F.desc("_score"), "word").limit(MAX_WORDS)
        words = sorted(r["word"] for r in telling.collect())
    found = sample.select("_key", *categories, F.array_intersect("_words", _word_list(words)).alias("_words"))
    rows = sorted(found.collect(), key=lambda r: r["_key"])
    sample.unpersist()
    return _fit_chain(rows, list(categories), words)


def _word_list(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")


def _fit_chain(rows: list, categories: list[str], words: list[str]) -> ChainModel:
    index = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(rows), len(words)))
    for i, r in enumerate(rows):
        x[i, [index[w] for w in r["_words"]]] = 1
    fold = np.arange(len(rows)) % _FOLDS
    n = len(categories)
    word_weights, chain_weights, constants = np.zeros((n, len(words))), np.zeros((n, n)), np.full(n, -30.0)
    earlier = np.zeros((len(rows), 0))
    for k, category in enumerate(categories):
        y = np.array([float(r[category]) for r in rows])
        inputs = np.hstack([x, earlier])
        out_of_fold = np.zeros(len(rows))
        if len(rows) and y.any():
            weights = fit_logistic(inputs, y)
            word_weights[k], chain_weights[k, :k], constants[k] = weights[: len(words)], weights[len(words) : -1], weights[-1]
            for f in range(_FOLDS):
                if (fold == f).any() and (fold != f).any():
                    part = fit_logistic(inputs[fold != f], y[fold != f])
                    out_of_fold[fold == f] = _sigmoid(inputs[fold == f] @ part[:-1] + part[-1])
        earlier = np.hstack([earlier, out_of_fold[:, None]])
    return ChainModel(categories, words, word_weights, chain_weights, constants)


def _sum_of(positions: Column, weights: np.ndarray) -> Column:
    table = F.array(*[F.lit(float(w)) for w in weights], F.lit(0.0))
    return F.aggregate(positions, F.lit(0.0), lambda total, i: total + F.element_at(table, i.cast("int")))


def score_toxicity(docs: DataFrame, model: ChainModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``p_<category>`` for each category of the chain.

    Columns of these names are replaced. The words of the whole text count;
    null and empty texts have none. A category never seen in training has
    probability 0, near enough.
    """
    added = [f"p_{c}" for c in model.categories]
    hits = F.coalesce(F.array_intersect(distinct_words(F.col(text_column)), _word_list(model.words)), F.array().cast("array<string>"))
    positions = F.transform(hits, lambda w: F.array_position(_word_list(model.words), w))
    scored = docs.select(*[c for c in docs.columns if c not in added], positions.alias("_hits"))
    for k, name in enumerate(added):
        total = _sum_of(F.col("_hits"), model.word_weights[k]) + float(model.constants[k])
        for j in range(k):
            total = total + float(model.chain_weights[k, j]) * F.col(added[j])
        scored = scored.withColumn(name, 1 / (1 + F.exp(-total)))
    return scored.drop("_hits")
