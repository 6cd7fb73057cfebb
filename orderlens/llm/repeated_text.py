"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor, the place with the least hash in
it, and equal strings have equal anchors. So only stretches around anchors that
occur more than once can hold repeats, and stretches of different anchors need
not meet. The stretches of some anchors are joined into one text, and a
Burrows-Wheeler transform of it gives the common prefixes of neighbouring
suffixes by breadth-first backward extension: from the boundaries between
suffixes that share ``n`` bytes follow those that share ``n + 1``. It begins with
the few bytes that the first rounds of sorting compare and stops at ``length``; suffixes without a boundary by then start with a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

# Rows of the transform whose letter counts are kept relative to the first of them.
BLOCK = 128
# Bytes of the texts that are transformed together; a single anchor's stretches may make a longer one.
TRANSFORM_BYTES = 1 << 16


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def stretches(data: bytes, length: int) -> list[tuple[int, int, int]]:
    """(anchor hash, start, stop) of the stretches of a text; together they hold each string of ``length`` bytes once."""
    if len(data) < length:
        return []
    grams, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while size * 6 <= length:  # hashes of 2, 4, 8 bytes and so on; long anchors are seldom equal by chance
        grams = (grams[:-size] * np.uint64(0x9E3779B97F4A7C15)) ^ (grams[size:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
        size *= 2
    places = ((grams >> np.uint64(20)) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    window, size = length - size + 1, 1
    while size * 2 <= window:
        places, size = np.minimum(places[:-size], places[size:]), size * 2
    if window > size:
        places = np.minimum(places[: size - window], places[window - size :])
    at = (places & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, np.diff(at) != 0))
    stops = np.append(starts[1:], len(at)) - 1 + length
    return list(zip(grams[at[starts]].view(np.int64).tolist(), starts.tolist(), stops.tolist()))


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the keys, the rank of each, and where in the order a new key begins; equal keys have equal ranks."""
    order, rank = np.argsort(keys), np.empty(len(keys), np.int64)
    placed = keys[order]
    begins = np.append(True, placed[1:] != placed[:-1])
    rank[order] = begins.cumsum() - 1
    return order, rank, begins


def _counts_before(before: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each letter comes before a row: the counts up to the row's block, and those within the block."""
    rows = np.flatnonzero(before >= letters[0])
    inner = np.zeros((len(before) // BLOCK + 1, BLOCK, len(letters)), np.uint8)
    inner.reshape(-1, len(letters))[rows + 1, np.searchsorted(letters, before[rows])] = 1
    np.cumsum(inner, axis=1, dtype=np.uint8, out=inner)
    blocks = inner[:, -1].cumsum(axis=0, dtype=np.int32) - inner[:, -1]
    return blocks, inner.reshape(-1, len(letters))


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that also start elsewhere in ``texts``."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    joined[ends - 1] = np.arange(len(texts))  # a different end for each text, below all bytes
    n, symbols = len(joined), len(texts) + 256
    step = max(1, min(length, int(62 / np.log2(symbols))))  # as many symbols as fit into one number
    key = np.zeros(n, np.int64)
    for i in range(step):
        key *= symbols
        key[: n - i] += joined[i:]
    order, rank, begins = _sorted(key)
    known, edges, shared = begins, np.flatnonzero(begins), step  # where suffixes begin that share fewer bytes with the one before
    while step < length and rank[order[-1]] < n - 1:  # sort the suffixes by twice as many bytes each time
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order, rank, begins = _sorted(key)
        step *= 2
        if step <= length // 8:
            known, edges, shared = begins, np.flatnonzero(begins & ~known), step
    before = joined[order - 1]
    letters, counts = np.unique(joined[joined >= len(texts)], return_counts=True)
    first = np.cumsum(counts) - counts + len(texts)
    blocks, inner = _counts_before(before, letters)
    known = np.append(known, True)
    for _ in range(length - shared):
        ahead = blocks[edges // BLOCK] + inner[edges]
        reached = (first + ahead)[ahead < counts]
        edges = np.sort(reached[~known[reached]])
        if not len(edges):
            break
        edges = edges[np.append(True, edges[1:] != edges[:-1])]
        known[edges] = True
    same = np.flatnonzero(~known)
    found = np.unique(np.concatenate([order[same], order[same - 1]])) if len(same) else np.zeros(0, np.int64)
    parts = np.split(found, np.searchsorted(found, ends[:-1]))
    return [part - (end - len(text) - 1) for part, end, text in zip(parts, ends, texts)]


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cuts + 1)].tolist(), (starts[np.append(cuts, len(starts) - 1)] + length).tolist()))


def _anchors(length: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = stretches((text.as_py() or "").encode(), length)
                if found:
                    anchor, start, stop = zip(*found)
                    columns = [pa.array([key] * len(found)), pa.array(anchor), pa.array(start, pa.int32()), pa.array(stop, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["text_key", "anchor", "start", "stop"])

    return anchors


_CUT = "text_key long, anchor long, content long, starts array<int>, data binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted stretches of each text; equal ones come once, with all their starts."""
    for batch in batches:
        for key, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data, found = text.as_py().encode(), {}
            for w in wanted.as_py():
                found.setdefault((w["anchor"], data[w["start"] : w["stop"]]), []).append(w["start"])
            anchor, parts = zip(*found)
            columns = [pa.array([key] * len(found)), pa.array(anchor), pa.array(map(_hash, parts)), pa.array(found.values(), pa.list_(pa.int32())), pa.array(parts)]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "anchor", "content", "starts", "data"])


def _transform(length: int):
    """From distinct stretches sorted by anchor, the parts of each that are repeated within its anchor's stretches."""

    def found_in(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        starts = repeated_starts([h[2] for h in held], length) if held else []
        rows = [(h[1], _runs(s, length)) for h, s in zip(held, starts) if len(s)]
        spans = pa.array([[{"low": a, "high": b} for a, b in r[1]] for r in rows], pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), spans], ["content", "spans"])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group, size = [], [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if group and group[0][0] != row[0]:
                    if len(group) > 1:  # a single stretch has nothing to be compared with
                        held, size = held + group, size + sum(len(g[2]) for g in group)
                    group = []
                    if size >= TRANSFORM_BYTES:
                        yield found_in(held)
                        held, size = [], 0
                group.append(row)
        yield found_in(held + group if len(group) > 1 else held)

    return transform


def remove_repeated_text(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``kept_bytes`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte of the UTF-8 text that lies in a string of ``length`` bytes which
    also starts elsewhere, in any row or the same one, is removed. Null texts
    count as empty. Added names replace columns. Rows that repeat are elsewhere
    to each other, so both lose all of a long enough text.
    """
    added = ("kept_bytes", "n_bytes", "n_removed", "n_spans")
    texts = docs.select(F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    anchors = materialize(texts.mapInArrow(_anchors(length), "text_key long, anchor long, start int, stop int"), "text-anchors")
    place = F.struct("text_key", "start")
    shared = anchors.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("anchor")
    wanted = anchors.join(materialize(shared, "text-shared"), "anchor").groupBy("text_key").agg(F.collect_set(F.struct("anchor", "start", "stop")).alias("wanted"))
    wanted = materialize(wanted, "text-wanted")
    parts = materialize(texts.join(wanted, "text_key").select("text_key", "text", "wanted").mapInArrow(_cut, _CUT), "text-stretches")

    contents = parts.groupBy("content").agg(
        F.first("anchor").alias("anchor"), F.first("data").alias("data"), F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.max(F.size("starts")).alias("n")
    )
    contents = materialize(contents, "text-contents")
    whole = contents.where("a != b or n > 1").select("content", F.array(F.struct(F.lit(0).alias("low"), F.length("data").alias("high"))).alias("spans"))
    rows = contents.select("anchor", "content", "data").repartition("anchor").sortWithinPartitions("anchor", "content")
    partly = rows.mapInArrow(_transform(length), "content long, spans array<struct<low:int,high:int>>")
    repeated = materialize(whole.unionByName(partly), "text-repeated").withColumn("span", F.explode("spans"))
    spans = parts.drop("data").join(repeated.select("content", "span"), "content").withColumn("start", F.explode("starts"))
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct((F.col("start") + F.col("span.low")).alias("low"), (F.col("start") + F.col("span.high")).alias("high"))).alias("spans"))
    copies = texts.where(F.octet_length("text") >= length).groupBy("text_key").count().where("count > 1")
    removed = materialize(spans.join(copies, "text_key", "full"), "text-removed")
    removed = removed.select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans"), F.col("count").alias("_copies"))

    kept = F.arrow_udf(_keep, "kept_bytes binary, n_bytes long, n_removed long, n_spans long")(text_column, "_spans", F.col("_copies").isNotNull())
    joined = docs.select(*[c for c in docs.columns if c not in added]).join(removed, F.xxhash64(text_column) == F.col("_key"), "left")
    return joined.withColumn("_kept", kept).drop("_key", "_spans", "_copies").select("*", "_kept.*").drop("_kept")


def _keep(texts: pa.Array, spans: pa.Array, copied: pa.Array) -> pa.Array:
    rows = []
    for text, own, copy in zip(texts, spans, copied.to_pylist()):
        data = (text.as_py() or "").encode()
        ranges = [(0, len(data))] if copy else sorted((s["low"], s["high"]) for s in own.as_py() or [])
        pieces, end, runs = [], 0, 0
        for low, high in ranges:
            if low > end or not runs:
                pieces.append(data[end:low])
                runs += 1
            end = max(end, high)
        kept = b"".join([*pieces, data[end:]])
        rows.append({"kept_bytes": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs})
    kind = pa.struct([("kept_bytes", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    return pa.array(rows, kind)
