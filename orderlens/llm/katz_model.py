"""A Katz backoff model of word n-grams, and the scores it gives to texts.

Counts are discounted by Good-Turing's estimate, order by order. What a context's
seen words leave over goes to the words not seen after it, in proportion to their
probability after the context without its first word, which may back off again;
backoff weights make the probabilities after every context add up to 1. Without
context, the mass left over is that of one unknown word. A text's beginning is
part of the contexts of its first words.

Texts are read in blocks of some megabytes. A block holds each of its n-grams
once and sends them, dealt by hash, to the table of counts, which answers with
the counts in the whole corpus. N-grams of one length are sent at a time, and what
they took on disk is free before the next. The first block to hold an n-gram adds
it to its context's sums, so that each distinct n-gram counts once in the backoff
weights.
Texts that are learned from never back off, so only contexts that other texts hold
have sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize
from orderlens.llm.tokens import text_blocks, word_hashes

# Counts up to this one are discounted; of larger ones SPARE is taken off, so that every context leaves something over.
MAX_DISCOUNTED = 5
SPARE = 0.1
END = np.uint64(0)
# Words of the longest n-grams.
ORDER = 3
# Tokens and texts of a block; a single longer text makes a larger one.
BLOCK_TOKENS, BLOCK_TEXTS = 1_000_000, 200_000
# Tokens of the corpus for each part of the table of counts.
PART_TOKENS = 2_500_000


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _one_row(columns: dict[str, pa.Array]) -> pa.Table:
    """A table of one row that holds each array as a list."""
    return pa.table({name: pa.ListArray.from_arrays([0, len(c)], c) for name, c in columns.items()})


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows of id, training flag and text: blocks of texts as places in the sorted hashes of their words."""
    made = 0

    def block(held: list[tuple]) -> pa.RecordBatch:
        nonlocal made
        made += 1
        ids, train, lengths, tokens = zip(*held)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        lists = _one_row({"ids": pa.concat_arrays(ids), "train": pa.concat_arrays(train)})
        columns = {"lengths": np.concatenate(lengths).astype(np.int32), "words": np.diff(words, prepend=END), "tokens": places.astype(np.int32)}
        table = lists.add_column(0, "block", pa.array([(TaskContext.get().partitionId() << 32) + made]))
        for name, values in columns.items():
            table = table.append_column(name, pa.array([squeeze(values)]))
        return table.append_column("n_tokens", pa.array([len(places)])).to_batches()[0]

    held, size, rows = [], 0, 0
    for batch in batches:
        for first, texts in text_blocks(batch.column(2), 2 << 20):
            words, bounds = word_hashes(texts)
            tokens = np.insert(np.maximum(words, 1), bounds[1:], END)
            held.append((batch.column(0).slice(first, len(texts)), batch.column(1).slice(first, len(texts)), np.diff(bounds) + 1, tokens))
            size, rows = size + len(tokens), rows + len(texts)
            if size >= BLOCK_TOKENS or rows >= BLOCK_TEXTS:
                yield block(held)
                held, size, rows = [], 0, 0
    if held:
        yield block(held)


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values, where the first of each is, and the place of every value among them."""
    order = np.argsort(grams, kind="stable")
    placed = grams[order]
    begins = np.append(np.ones(min(len(grams), 1), bool), placed[1:] != placed[:-1])
    places = np.empty(len(grams), np.int32)
    places[order] = np.cumsum(begins, dtype=np.int32) - 1
    return placed[begins], order[begins], places


def _extended(grams: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams that end at each token, from those of one word less and those of the last words."""
    # The end of a text, word 0, is also what comes before the next.
    grams = np.append(END, grams[:-1])
    grams *= np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xC2B2AE3D27D4EB4F)
    grams += last
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    return grams


class _Block:
    """The texts of a block: the sorted hashes of their words, ``keys``, and the word at each token, ``places``."""

    def __init__(self, lengths: bytes, words: bytes, tokens: bytes):
        self.lengths = unsqueeze(lengths, np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.keys = np.cumsum(unsqueeze(words, np.uint64), dtype=np.uint64)
        self.places = unsqueeze(tokens, np.int32)
        self.position = np.arange(len(self.places), dtype=np.int32) - np.repeat(self.starts.astype(np.int32), self.lengths)

    def _placed(self, grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted distinct hashes of n-grams, a token for each, and the place among them of the one at each token."""
        there = np.flatnonzero(self.position >= n - 2)
        keys, one, found = _distinct(grams[there])
        places = np.full(len(grams), len(keys), np.int32)
        places[there] = found
        return keys, there[one], places

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of the distinct n-grams of ``n`` words, and the one that ends at each token, as in ``longer``."""
        if n == 1:
            return self.keys, self.places
        last = grams = self.keys[self.places]
        for _ in range(n - 1):
            grams = _extended(grams, last)
        keys, _, places = self._placed(grams, n)
        return keys, places

    def longer(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The distinct n-grams of two up to ``order`` words, one length at a time: only the latest is held in memory.

        With each length come the n-grams' sorted hashes, a token for each of
        them, the n-gram that ends at each token, and what precedes its last
        word, an n-gram of the length before. A place past the last hash stands
        for none: the text begins too late for it.
        """
        last = grams = self.keys[self.places]
        shorter, none = self.places, len(self.keys)
        for n in range(2, order + 1):
            grams = _extended(grams, last)
            keys, one, places = self._placed(grams, n)
            contexts = np.where(self.position >= n - 2, np.append(np.int32(0), shorter[:-1]), np.int32(none))
            yield n, keys, one, places, contexts
            shorter, none = places, len(keys)


def _bounds(parts: int) -> np.ndarray:
    """Where in the range of hashes the parts after the first begin."""
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def _send_ngrams(parts: int, order: int):
    """From blocks: for each part of the table of counts, the n-grams of ``order`` words and how often training texts hold them.

    A count is doubled, and one more where another text holds the n-gram.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row["lengths"], row["words"], row["tokens"])
                train = np.repeat(np.array(row["train"], bool), block.lengths)
                keys, places = block.ngrams(order)
                counts = np.bincount(places[train], minlength=len(keys))[: len(keys)] * 2
                others = np.zeros(len(keys) + 1, np.int64)
                others[places[~train]] = 1
                counts += others[:-1]
                cuts = np.searchsorted(keys, _bounds(parts))
                sent = [(p, k, n) for p, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
                if not sent:
                    continue
                part, keys_, counts_ = zip(*sent)
                columns = [[order] * len(sent), part, [row["block"]] * len(sent)]
                columns += [[squeeze(np.diff(k, prepend=END)) for k in keys_], [squeeze(n) for n in counts_]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["order", "part", "block", "ngrams", "counts"])

    return send


_COUNTED = "order long, part long, block long, counts binary, frequencies array<long>, tokens long"


def _count(table: pa.Table) -> pa.Table:
    """For one part of the table of counts, each block's n-grams with their counts in the whole corpus.

    A count is taken four times, with two more where the block is the first to
    hold the n-gram and one more where a text outside training holds it. The first row has the part's number of n-grams by count, and their sum.
    """
    own = [unsqueeze(c.as_py(), np.int64) for c in table["counts"]]
    ends, own = np.cumsum([len(c) for c in own]), np.concatenate(own)
    _, one, places = _distinct(np.concatenate([np.cumsum(unsqueeze(k.as_py(), np.uint64), dtype=np.uint64) for k in table["ngrams"]]))
    counts = np.bincount(places, own >> 1).astype(np.int64)
    found = (counts * 4 + (np.bincount(places, own & 1) > 0))[places]
    found[one] += 2
    answers = [squeeze(c) for c in np.split(found, ends[:-1])]
    frequencies = np.bincount(np.minimum(counts, MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3).tolist()
    rest = len(answers) - 1
    result = table.select(["order", "part", "block"]).append_column("counts", pa.array(answers, pa.binary()))
    result = result.append_column("frequencies", pa.array([frequencies] + [None] * rest, pa.list_(pa.int64())))
    return result.append_column("tokens", pa.array([int(counts.sum())] + [None] * rest, pa.int64()))


def discounts(frequencies: dict[int, int]) -> list[float]:
    """Good-Turing's factor for each count from 1 to ``MAX_DISCOUNTED``, from how many n-grams have each count.

    Where the estimate is not between 0 and 1, as happens in small corpora, a
    constant part of a count is taken off instead.
    """
    n = [frequencies.get(r, 0) for r in range(MAX_DISCOUNTED + 2)]
    if n[1]:
        tail = (MAX_DISCOUNTED + 1) * n[-1] / n[1]
        if tail < 1 and all(n[1:]):
            found = [((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) for r in range(1, MAX_DISCOUNTED + 1)]
            if all(0 < d < 1 for d in found):
                return found
    part = min(0.9, max(0.1, n[1] / (n[1] + 2 * n[2]))) if n[1] + n[2] else 0.5
    return [1 - part / r for r in range(1, MAX_DISCOUNTED + 1)]


def taken_off(frequencies: list[int]) -> np.ndarray:
    """What is taken off each count from 0 to ``MAX_DISCOUNTED``, and off all larger ones."""
    factors = discounts(dict(enumerate(frequencies[: MAX_DISCOUNTED + 2])))
    return np.array([0.0, *[r * (1 - d) for r, d in enumerate(factors, 1)], SPARE])


# Rows of three kinds: a text's scores, a context's part of its sums, or a number of backoffs that a text is due.
_SCORED = """block long, place int, id {}, n_tokens long, n_known long, base_score double, score double,
    order int, context long, left double, seen double, n long, total long"""
# Rows that are handed over at a time.
_ROWS = 1 << 16


def _joined(columns: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    """A table from the parts of its columns."""
    return pa.table({name: np.concatenate(parts) for name, parts in zip(names, zip(*columns))})


def _score(taken: dict[int, np.ndarray], tokens: int, known: int, unknown: float) -> Callable:
    """From a block and its counts: its texts' scores without backoff weights, its part of their sums, and where they are due."""

    def off(counts: np.ndarray, order: int) -> np.ndarray:
        return taken[order][np.minimum(counts, MAX_DISCOUNTED + 1)]

    def score(blocks: pa.Table, counted: pa.Table) -> pa.Table:
        row = blocks.drop_columns(["ids", "train"]).to_pylist()[0]
        block = _Block(row["lengths"], row["words"], row["tokens"])
        answers = sorted(counted.select(["order", "part", "counts"]).to_pylist(), key=lambda a: (a["order"], a["part"]))

        def answer(order: int) -> np.ndarray:
            return np.concatenate([*(unsqueeze(a["counts"], np.int64) for a in answers if a["order"] == order), [0]])  # the last for no n-gram

        c = answer(1)
        wanted, c = (c & 1) > 0, c >> 2
        words, shorter = block.places, block.keys
        alone = np.where(c > 0, c - off(c, 1), unknown) / tokens if tokens else np.ones(len(c))
        is_known, word_score = (c > 0).astype(np.int64), np.log10((c + 1) / (tokens + known + 1))
        # Each token's probability by its longest known n-gram.
        probability = alone[words]
        text = np.repeat(np.arange(len(block.starts), dtype=np.int32), block.lengths)
        sums, unseen = [], []
        for order, keys, one_each, places, contexts in block.longer(max(taken)):
            r = answer(order)
            new, wanted_next, r = (r & 2) > 0, (r & 1) > 0, r >> 2
            hashes = shorter.view(np.int64)

            # A known n-gram's shorter form is known as well, so its probability holds no backoff weight.
            mine = np.flatnonzero(new & (r > 0))
            mine = mine[wanted[contexts[one_each[mine]]]]
            one = one_each[mine]
            left = np.bincount(contexts[one], off(r[mine], order), len(c))
            seen = np.bincount(contexts[one], probability[one], len(c))
            some = np.flatnonzero(left)
            sums.append([np.full(len(some), order, np.int32), hashes[some], left[some].astype(float), seen[some].astype(float)])

            due = np.flatnonzero((r == 0)[places] & (c > 0)[contexts])
            both, n = np.unique(text[due] * np.int64(len(c)) + contexts[due], return_counts=True)
            before = both % len(c)
            unseen.append([(both // len(c)).astype(np.int32), np.full(len(both), order, np.int32), hashes[before], n, c[before]])

            found = np.flatnonzero((r > 0)[places])
            probability[found] = (r - off(r, order))[places[found]] / np.maximum(c[contexts[found]], 1)
            c, wanted, shorter = r, wanted_next, keys
            del places, contexts, one_each, found, due, both, before  # not needed while the next length is made

        # One after the other, as each has a value for every token.
        totals = [np.add.reduceat(values[words], block.starts) for values in (is_known, word_score)]
        totals.append(np.add.reduceat(np.log10(probability), block.starts))
        texts = {"place": np.arange(len(block.starts), dtype=np.int32), "id": blocks["ids"].combine_chunks().flatten()}
        texts |= dict(zip(["n_tokens", "n_known", "base_score", "score"], [block.lengths.astype(np.int64), *totals]))
        tables = [pa.table(texts), _joined(sums, ["order", "context", "left", "seen"]), _joined(unseen, ["place", "order", "context", "n", "total"])]
        rows = pa.concat_tables(tables, promote_options="default")
        rows = rows.add_column(0, "block", pa.repeat(blocks["block"][0], len(rows)))
        return pa.Table.from_batches(rows.to_batches(_ROWS), rows.schema)

    return score


def score_texts(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER) -> DataFrame:
    """Learn from the rows of ``docs`` where ``train`` holds, and score all rows.

    ``order`` is the number of words of the longest n-grams, two at least.
    Returns per row: the id, ``n_tokens`` (words and the end of the text),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one estimate of single words) and ``score`` (the model), both the log10
    probability of the whole text. Null texts count as empty. Rows with equal id
    and text are scored alike, and each is learned from.
    """
    if order < 2:
        raise ValueError("A backoff model needs n-grams of two words at least")
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_column).alias("text"))
    kind = f"block long, ids array<{id_type}>, train array<boolean>, lengths binary, words binary, tokens binary, n_tokens long"
    blocks = materialize(rows.mapInArrow(_read_blocks, kind), "lm-blocks")
    parts = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_TOKENS
    counts = []
    for n in range(1, order + 1):
        sent = blocks.mapInArrow(_send_ngrams(parts, n), "order long, part long, block long, ngrams binary, counts binary")
        counts.append(materialize(sent.groupBy("order", "part").applyInArrow(_count, _COUNTED), "lm-counts", spare_disk=True))
    counted = reduce(DataFrame.union, counts)

    by_count = [F.coalesce(F.sum(F.col("frequencies")[i]), F.lit(0)) for i in range(MAX_DISCOUNTED + 3)]
    found = counted.where("frequencies is not null").groupBy("order").agg(F.array(*by_count).alias("n"), F.sum("tokens").alias("tokens")).collect()
    frequencies = {n: [0] * (MAX_DISCOUNTED + 3) for n in range(1, order + 1)} | {f["order"]: f["n"] for f in found}
    tokens = max([f["tokens"] for f in found], default=0)
    taken = {n: taken_off(f) for n, f in frequencies.items()}
    # Counts above MAX_DISCOUNTED lie in the last two places.
    known, unknown = frequencies[1][1:], float(np.dot(frequencies[1][:-1], taken[1]) + frequencies[1][-1] * SPARE)

    score = _score(taken, tokens, sum(known), unknown)
    halves = []
    # Only one half of the blocks is shuffled at a time. The shuffle deals by another hash.
    for half in range(2):
        mine = F.pmod(F.xxhash64("block"), F.lit(2)) == half
        answered = blocks.where(mine).groupBy("block").cogroup(counted.where(mine).groupBy("block"))
        halves.append(materialize(answered.applyInArrow(score, _SCORED.format(id_type)), "lm-scores", spare_disk=True))
    scored = reduce(DataFrame.union, halves)

    unseen = scored.where("total is not null").select("block", "place", "order", "context", "n", "total")
    sums = scored.where("left is not null").groupBy("order", "context").agg(F.sum("left").alias("left"), F.sum("seen").alias("seen"))
    # Written, so that a common context's rows can be split over tasks in the join; in halves as well.
    halves = [sums.where(F.pmod("context", F.lit(2)) == half) for half in range(2)]
    contexts = reduce(DataFrame.union, [materialize(half, "lm-contexts", spare_disk=True) for half in halves])
    weight = F.log10(F.col("left") / F.col("total") / (1 - F.col("seen")))
    weights = unseen.join(contexts, ["order", "context"]).groupBy("block", "place").agg(F.sum(F.col("n") * weight).alias("backoff"))
    texts = scored.where("n_tokens is not null").select("block", "place", "id", "n_tokens", "n_known", "base_score", "score")
    return texts.join(materialize(weights, "lm-backoff", spare_disk=True), ["block", "place"], "left").select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )
