"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier per bit, over
hashed character n-grams, predicts that bit; the codeword with the least loss
over all bits, each weighted by how well its classifier separates the training
texts, names the language. A few wrong bits therefore still decode to the right
one. Where the second codeword is nearly as close, the text is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 2048
# Texts that the classifiers are fitted on, per language and in all; many languages get fewer each, but one at least.
TEXTS_PER_LANGUAGE = 400
TRAINING_TEXTS = 40_000
_PIECE = 1 << 21  # code points hashed at a time, which bounds memory for any length of text
_LETTERS = np.array([chr(i).isalpha() for i in range(0x10000)])


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords (+1/-1), and the weights of the bit classifiers."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def _hashes(points: np.ndarray) -> np.ndarray:
    """Bucket of every character bigram and trigram; anything but letters counts as a space."""
    points = np.where((points >= 0x10000) | _LETTERS[np.minimum(points, 0xFFFF)], points, 32).astype(np.uint32)
    two = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + points[2:] * np.uint32(0x27D4EB2F)
    half = DIMENSIONS // 2
    return np.concatenate([two >> np.uint32(22), (three >> np.uint32(22)) + np.uint32(half)])


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the n-gram frequencies of a whole text."""
    counts = np.zeros(DIMENSIONS)
    for start in range(0, max(len(text), 1), _PIECE):
        piece = f" {text[start : start + _PIECE].lower()} "
        counts += np.bincount(_hashes(np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)), minlength=DIMENSIONS)
    return np.sqrt(counts / counts.sum())


def codewords(n: int) -> np.ndarray:
    """A row of +1/-1 for each of ``n`` classes.

    Up to 6 classes use every way to split them in two; more use the best of
    some random codes, judged by the least distance between two rows.
    """
    if n <= 6:
        splits = np.arange(1, max(2 ** (n - 1), 2))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    bits = int(np.ceil(10 * np.log2(n)))
    rng = np.random.default_rng(0)
    found = [np.where(rng.random((n, bits)) < 0.5, 1.0, -1.0) for _ in range(30)]
    return max(found, key=lambda c: -(c @ c.T - 2 * bits * np.eye(n)).max())


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [ngram_profile(t).astype(np.float16).tobytes() for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), batch.column(1)], ["profile", "lang"])


def train_language_model(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Fit the bit classifiers on a bounded sample of labelled texts.

    Every language is learned. About ``TEXTS_PER_LANGUAGE`` texts of each, or an
    equal share of ``TRAINING_TEXTS`` if that is less, are drawn by a hash of id
    and text. Rows without a language or a letter teach nothing.
    """
    draw = F.pmod(F.xxhash64(F.col(id_column), F.col(text_column)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    usable = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    usable = usable.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"), draw.alias("draw"))
    found = usable.groupBy("lang").agg(F.count("*").alias("texts"), F.min("draw").alias("least")).collect()
    if not found:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((DIMENSIONS + 1, 1)), np.ones(1))
    wanted = min(TEXTS_PER_LANGUAGE, TRAINING_TEXTS / len(found))
    limits = docs.sparkSession.createDataFrame([(r["lang"], max(wanted / r["texts"], r["least"])) for r in found], "lang string, most double")
    sample = usable.join(F.broadcast(limits), "lang").where("draw <= most").select("text", "lang")
    rows = sample.mapInArrow(_profiles, "profile binary, lang string").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["profile"])))
    languages, which = np.unique([r["lang"] for r in rows], return_inverse=True)
    codes = codewords(len(languages))
    bits = codes[which]

    def features(part: slice) -> np.ndarray:
        x = np.stack([np.frombuffer(r["profile"], np.float16) for r in rows[part]]).astype(float)
        return np.hstack([x, np.ones((len(x), 1))])

    # Ridge regression of the bits, with each language weighing the same.
    weight = len(rows) / len(languages) / np.bincount(which)[which]
    squares, products = 0.1 * np.eye(DIMENSIONS + 1), np.zeros((DIMENSIONS + 1, codes.shape[1]))
    parts = [slice(i, i + 4096) for i in range(0, len(rows), 4096)]
    for part in parts:
        x = features(part)
        scaled = x.T * weight[part]
        squares += scaled @ x
        products += scaled @ bits[part]
    weights = np.linalg.solve(squares, products)
    right = sum((np.sign(features(part) @ weights) == bits[part]).sum(axis=0) for part in parts) / len(rows)
    return LanguageModel(languages.tolist(), codes, weights, np.maximum(2 * right - 1, 0.01))


def decode(model: LanguageModel, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest codeword, its probability, and that of the runner-up."""
    margins = profiles @ model.weights[:-1] + model.weights[-1]
    losses = (np.exp(-2 * margins) * model.trust) @ (model.codes > 0).T + (np.exp(2 * margins) * model.trust) @ (model.codes < 0).T
    losses /= model.trust.sum()
    odds = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
    odds /= odds.sum(axis=1, keepdims=True)
    order = np.argsort(-odds, axis=1, kind="stable")
    second = odds[np.arange(len(odds)), order[:, 1]] if len(model.codes) > 1 else np.zeros(len(odds))
    return order[:, 0], odds.max(axis=1), second


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text", ambiguous_margin: float = 0.2) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``lang_ambiguous``.

    Columns of these names are replaced. Null texts and texts without a letter
    get ``und``, score 0, not ambiguous; so does everything if the model has
    learned no language. Whole texts count, whatever their length.
    """
    added = ("lang_pred", "score", "lang_ambiguous")

    @F.arrow_udf("lang_pred string, score double, lang_ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        names, score, unsure = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        known = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False)) if model.languages else []
        for start in range(0, len(known), 512):
            rows = known[start : start + 512]
            best, first, second = decode(model, np.stack([ngram_profile(texts[int(i)].as_py()) for i in rows]))
            score[rows], unsure[rows] = first, first - second < ambiguous_margin
            for i, k in zip(rows, best):
                names[i] = model.languages[k]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(unsure)], list(added))

    lettered = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    predicted = docs.select(*[c for c in docs.columns if c not in added], predict(lettered).alias("_predicted"))
    return predicted.select("*", "_predicted.*").drop("_predicted")
