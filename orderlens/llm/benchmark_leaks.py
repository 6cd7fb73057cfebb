"""Benchmark items that leaked into training documents, edited or not.

All word trigrams of the test items are seeds, common ones too: an edited copy may
have no other left. Where a document holds one, its surroundings are aligned with
the whole item (Smith-Waterman on words), so copies with changed, missing or added
words still score high. Many passages are aligned at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tokens import ngram_hashes, text_blocks, word_hashes
from orderlens.session import small_python_batches

SEED_WORDS = 3
# Test items handled in one pass over the documents; larger benchmarks take several passes.
ITEMS_PER_PASS = 20_000
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
# Words of the passages aligned at a time; a single longer passage is aligned alone.
PASSAGE_WORDS = 1 << 15


def align(item: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of two word sequences, and the passage position where it ends.

    Words lie along the last axis; with more axes, each item is aligned with the
    passage at its place.
    """
    steps = np.arange(passage.shape[-1] + 1) * -GAP
    row = np.zeros((*passage.shape[:-1], len(steps)))
    best, end = np.zeros(passage.shape[:-1]), np.zeros(passage.shape[:-1], int)
    for i in range(item.shape[-1]):
        new = np.maximum(row + GAP, 0.0)
        np.maximum(new[..., 1:], row[..., :-1] + np.where(passage == item[..., i, None], MATCH, MISMATCH), out=new[..., 1:])
        row = np.maximum.accumulate(new + steps, axis=-1) - steps  # gaps along the passage
        top = row.max(axis=-1)
        if (top > best).any():
            end = np.where(top > best, row.argmax(axis=-1), end)
            best = np.maximum(top, best)
    return best, end


def _padded(sequences: list[np.ndarray], word: int) -> np.ndarray:
    """The sequences as rows of one array, filled up with ``word``."""
    rows = np.full((len(sequences), max(map(len, sequences))), word, np.uint64)
    for row, sequence in zip(rows, sequences):
        row[: len(sequence)] = sequence
    return rows


class _Items:
    """The items of one pass, with their seeds sorted by hash."""

    def __init__(self, ids: list, texts: list[str | None]):
        words, bounds = word_hashes(pa.array(texts, pa.string()), plain=True)
        self.ids = ids
        self.words = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        grams, at = ngram_hashes(words, bounds, SEED_WORDS)
        owner = np.searchsorted(bounds, at, "right") - 1
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.offset = grams[order], owner[order], (at - bounds[owner])[order]

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Which of ``grams`` are seeds."""
        if not len(self.grams):
            return np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.flatnonzero(self.grams[place] == grams)


def _leaks(items: _Items, words: np.ndarray, bounds: np.ndarray, least: float) -> Iterator[tuple[int, dict]]:
    grams, at = ngram_hashes(words, bounds, SEED_WORDS)
    found: dict[tuple[int, int], list[int]] = {}
    for i in items.hits(grams):
        doc = int(np.searchsorted(bounds, at[i], "right")) - 1
        first, last = np.searchsorted(items.grams, grams[i], "left"), np.searchsorted(items.grams, grams[i], "right")
        for k in range(first, last):
            found.setdefault((doc, int(items.owner[k])), []).append(int(at[i] - items.offset[k]))
    passages = []
    for (doc, k), starts in found.items():
        length, start = len(items.words[k]), None
        slack = length // 2 + 1
        for begin in sorted(set(starts)):
            if start is None or begin > start + slack:  # else the passage around the last seed covers this one, too
                start = begin
                low, high = max(int(bounds[doc]), begin - slack), min(int(bounds[doc + 1]), begin + length + 2 * slack)
                passages.append((length, doc, k, low, high))
    passages.sort(reverse=True)  # items of like length together
    best, done = dict.fromkeys(found, (0.0, 0)), 0
    while done < len(passages):
        some = passages[done : done + max(1, PASSAGE_WORDS // (3 * passages[done][0]))]
        done += len(some)
        # The two fillings match neither each other nor a word.
        scores, ends = align(_padded([items.words[k] for _, _, k, _, _ in some], 0), _padded([words[low:high] for *_, low, high in some], 1))
        for (length, doc, k, low, _), score, end in zip(some, scores.tolist(), ends.tolist()):
            best[doc, k] = max(best[doc, k], (score / (MATCH * length), low + end - int(bounds[doc])))
    for (doc, k), (score, end) in best.items():
        if score >= least:
            yield doc, {"item_id": items.ids[k], "score": score, "end_word": end}


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with ``leaks``: for every benchmark item found, its id, score and the word where the passage ends.

    The score is the alignment's share of a perfect copy's; items from
    ``least_score`` on are listed. A column of this name is replaced. Case and
    punctuation don't count. Items of fewer than three words and null texts
    match nothing; an item listed twice is reported twice.
    """
    small_python_batches(docs.sparkSession)
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text).alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    empty = f"array<struct<item_id:{kind},score:double,end_word:int>>"
    passes = math.ceil(items.count() / ITEMS_PER_PASS)
    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        seeds = _Items([r["item_id"] for r in part], [r["text"] for r in part])
        found.append(_leak_column(seeds, least_score, empty)(F.col(text_column)))
    leaks = F.concat(*found) if found else F.array().cast(empty)
    return docs.select(*[c for c in docs.columns if c != "leaks"], leaks.alias("leaks"))


def _leak_column(items: _Items, least: float, kind: str):
    @F.arrow_udf(kind)
    def leaks(texts: pa.Array) -> pa.Array:
        lists: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, block in text_blocks(texts):
            words, bounds = word_hashes(block, plain=True)
            for doc, leak in _leaks(items, words, bounds, least):
                lists[first + doc].append(leak)
        entry = pa.struct([("item_id", pa.array(items.ids).type), ("score", pa.float64()), ("end_word", pa.int32())])
        return pa.array(lists, pa.list_(entry))

    return leaks
