"""Words and word n-grams of Arrow text columns, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 6 << 20


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of at most ``most`` bytes, or a single longer text, each with its first row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def _random_codes() -> np.ndarray:
    """A number for each byte: capital letters share those of small ones."""
    codes = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _random_codes()
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Bytes that are hashed in one go.
_PIECE = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hashes of parts of ``data`` in order: differences of running sums, moved to the same power."""
    hashes, first = np.zeros(len(starts), np.uint64), 0
    longest = max(_PIECE, int((stops - starts).max(initial=0))) if len(data) > _PIECE else len(data)
    up, down = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, low + _PIECE, "right")))
        part = data[low : stops[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[: len(part)], out=sums[1:])
        begin, end = starts[first:last] - low, stops[first:last] - low
        hashes[first:last] = (sums[end] - sums[begin]) * down[begin]
        first = last
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(texts: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end.

    Words are separated by ASCII white space and A-Z is lowered. ``plain`` also
    lowers all other letters and takes anything but letters and digits for space.
    """
    texts = pc.fill_null(texts, "")
    if plain:
        texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " ")
    ends = np.cumsum(np.append(0, pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)))
    joined = pa.concat_arrays([texts.cast(pa.large_binary())])
    low = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset] if len(joined) else 0
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[low : low + ends[-1]]
    letter = np.append(~_SPACE[data], False)
    before, edge = np.append(False, letter[:-1]), np.zeros(len(letter), bool)
    edge[ends] = True
    starts, stops = np.flatnonzero(letter & (edge | ~before)), np.flatnonzero(before & (edge | ~letter))
    return _hash_spans(data, starts, stops), np.searchsorted(starts, ends)


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-grams within each text, and the position of their first words."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words) - n + 1
    grams = np.zeros(last, np.uint64)
    for i in range(n):
        grams = (grams ^ words[i : last + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    inside = np.ones(last, bool)
    for i in range(1, n):
        starts = bounds[1:-1] - i
        inside[starts[(starts >= 0) & (starts < last)]] = False
    return grams[inside], np.flatnonzero(inside)
