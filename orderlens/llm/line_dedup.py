"""Removal of runs of lines that occurred before.

Documents are taken in the order of their ids. A run of lines is repeated if it
has at least ``min_words`` words and occurs earlier, in another document or in
the same one. The shortest such runs are windows; the line with the least hash in
a window is its fingerprint, so two equal windows always share one. Fingerprints
that occur once rule out most of the text. Around the others, equal windows are
joined by position, and those after the first are deleted; as windows overlap,
a match grows both ways to the whole repeated run.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize
from orderlens.session import small_python_batches

_WINDOWS = "array<struct<fingerprint:long,again:boolean,windows:array<struct<start:int,stop:int,content:long>>>>"


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def line_windows(text: str, min_words: int) -> dict[int, set[tuple[int, int, int]]]:
    """By fingerprint, the windows of a text: first line, last line and hash. Blank lines don't count.

    There is one for each first line and one for each last line, so that every
    line of a run with enough words is in a window of that run.
    """
    lines = [(i, s.strip()) for i, s in enumerate(text.split("\n")) if s.strip()]
    hashes = [_hash(s) for _, s in lines]
    before = [0, *accumulate(len(s.split()) for _, s in lines)]
    spans = {(i, bisect_left(before, before[i] + min_words) - 1) for i in range(len(lines))}
    spans |= {(bisect_right(before, before[j + 1] - min_words) - 1, j) for j in range(len(lines))}
    found: dict[int, set[tuple[int, int, int]]] = {}
    for i, j in spans:
        if i >= 0 and j < len(lines):
            window = hashes[i : j + 1]
            content = _hash(repr(window)) if j > i else window[0]
            found.setdefault(min(window), set()).add((lines[i][0], lines[j][0], content))
    return found


def _windows_column(min_words: int):
    @F.udf(_WINDOWS, useArrow=True)
    def windows(text: str | None) -> list:
        found = line_windows(text or "", min_words)
        return [(f, len({w[2] for w in ws}) < len(ws), sorted(ws)) for f, ws in found.items()]

    return windows


def without_lines(text: str | None, spans: list | None) -> str | None:
    """The text without the lines of ``spans``; null where either is."""
    if text is None or spans is None:
        return None
    gone = {i for s in spans for i in range(s["start"], s["stop"] + 1)}
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def remove_repeated_lines(docs: DataFrame, min_words: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with later repeats of line runs cut from the text, and ``repeated_spans``, the number of windows cut.

    White space around a line doesn't count. All rows stay, also those whose
    text is cut to nothing. Rows with equal id and text are one document and
    keep the same lines; rows with equal ids only are ordered by a hash of their
    text. A null id comes first. Null and empty texts stay as they are.
    """
    small_python_batches(docs.sparkSession)
    owner = [F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_text_hash")]
    fingerprints = docs.select(*owner, F.inline(_windows_column(min_words)(F.col(text_column))))
    fingerprints = materialize(fingerprints, "line-fingerprints")
    shared = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    # Written, so that a frequent fingerprint's rows can be split over tasks in the join.
    shared = materialize(shared.where("n > 1 or again").select("fingerprint"), "line-shared")
    windows = (
        fingerprints.drop("again")
        .join(shared, "fingerprint")
        .select("_id", "_text_hash", F.inline("windows"))
    )
    windows = materialize(windows, "line-windows")
    place = F.struct("_id", "_text_hash", "start")
    first = windows.groupBy("content").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first != _last")
    first = materialize(first, "line-first")
    later = windows.join(first.drop("_last"), "content").where(~place.eqNullSafe(F.col("_first")))
    spans = later.groupBy("_id", "_text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    spans = materialize(spans.withColumnsRenamed({"_id": "_own_id", "_text_hash": "_own_hash"}), "line-spans")
    same = F.col(id_column).eqNullSafe(F.col("_own_id")) & (F.xxhash64(text_column) == F.col("_own_hash"))
    # Only texts that lose lines go through Python.
    touched = F.when(F.col("_spans").isNotNull(), F.col(text_column))
    # Called nondeterministic, as Spark would otherwise cut each text again for a later filter on it.
    shorten = F.udf(without_lines, "string", useArrow=True).asNondeterministic()
    cut = F.coalesce(shorten(touched, "_spans"), F.col(text_column))
    columns = [cut.alias(c) if c == text_column else F.col(c) for c in docs.columns if c != "repeated_spans"]
    return docs.join(spans, same, "left").select(*columns, F.coalesce(F.size("_spans"), F.lit(0)).alias("repeated_spans"))
