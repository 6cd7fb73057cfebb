"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. For each of many hash functions the
least hash of the set is its minimum; two sets agree in a minimum with a
probability equal to their similarity. Bands of minima bring candidates
together. Of each minimum only the low bits are kept, packed into a signature;
the share of equal fields, corrected for chance, drops hopeless candidates, and
the full shingle sets decide on the rest.

Documents with equal sets are one class. In each band's bucket, every class is
compared with the least one. The strays, which end up in another component than
most of their bucket, are then compared with all of it by signature. Components
with a likely link form a family, in which strays and all others are compared
once more, now by their full sets. Both happen where the classes meet. What
leaves a task are only links that join components, at most one fewer than it
has components. So no link between components is lost, and no list of pairs
grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.graph import connected_components
from orderlens.llm.storage import materialize
from orderlens.llm.tokens import ngram_hashes, text_blocks, word_hashes
from orderlens.session import small_python_batches

# With 32 bands of 5 minima, a pair of similarity 0.8 is missed three times in a million.
BANDS, ROWS = 32, 5
LOW_BITS = 4
# Four standard deviations of the estimate: pairs estimated further below the threshold are not checked.
MARGIN = 0.13
# A bucket's members and strays meet in parts of about so many each.
SLICE = 512
_FIELDS = 0x1111111111111111
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text with fewer words is one shingle."""
    words, bounds = word_hashes(texts)
    grams, at = ngram_hashes(words, bounds, words_per_shingle)
    cuts = np.searchsorted(at, bounds)
    sets = []
    for i in range(len(texts)):
        own = words[bounds[i] : bounds[i + 1]]
        if 0 < len(own) < words_per_shingle:
            sets.append(np.array([xxhash.xxh3_64_intdigest(own.tobytes())], np.uint64))
        else:
            sets.append(np.unique(grams[cuts[i] : cuts[i + 1]]))
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minima for each set; the sets must not be empty."""
    joined = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(joined * m, starts) for m in _MULTIPLIERS], axis=1)


def pack(rows: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, sixteen to a 64-bit word."""
    mixed = (rows ^ (rows >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    low = (mixed >> np.uint32(32 - LOW_BITS)).astype(np.uint8)
    return (low[:, 0::2] | (low[:, 1::2] << 4)).view(np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures, corrected for fields that agree by chance."""
    differ = a ^ b
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & np.uint64(_FIELDS)).sum(axis=-1) / (BANDS * ROWS)
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


_SIGNED = "doc long, text_hash long, n_shingles long, set_key long, bands array<long>, signature binary"


def _sign(words_per_shingle: int):
    """From rows of id, text hash and text: the set's size and hash, a bucket for each band, and the signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(2)):
                sets = shingle_sets(block, words_per_shingle)
                keys: list = [None] * len(sets)
                bands, packed = list(keys), list(keys)
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    rows = minima([sets[i] for i in full])
                    buckets, words = band_buckets(rows), pack(rows)
                    for k, i in enumerate(full):
                        keys[i] = xxhash.xxh3_64_intdigest(sets[i].tobytes()) - (1 << 63)
                        bands[i], packed[i] = buckets[k], words[k].tobytes()
                made = [pa.array([len(s) for s in sets]), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())]
                ids = [batch.column(c).slice(first, len(block)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *made], ["doc", "text_hash", "n_shingles", "set_key", "bands", "signature"])

    return sign


def band_buckets(rows: np.ndarray) -> np.ndarray:
    """A hash for each band of minima, different for each band."""
    banded = rows.reshape(len(rows), BANDS, ROWS).astype(np.uint64)
    mixed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2])
    for r in range(ROWS):
        mixed = (mixed ^ banded[:, :, r]) * np.uint64(0x9E3779B97F4A7C15)
        mixed = mixed ^ (mixed >> np.uint64(31))
    return mixed.view(np.int64)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting, from rows sorted by the three columns that name it."""
    held, meeting = [], None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for low, high in zip([0, *changes], [*changes, len(keys)]):
            if low < high:
                if held and meeting != tuple(keys[low]):
                    yield pa.Table.from_batches(held)
                    held = []
                meeting = tuple(keys[low])
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def _strays_and_members(meeting: pa.Table) -> tuple[np.ndarray, ...]:
    """Where the strays and the members stand, all nodes and components, and which pairs are how similar by signature."""
    stray, node, component = (meeting.column(i).to_numpy() for i in (3, 4, 5))
    signature = np.frombuffer(b"".join(meeting.column(6).to_pylist()), np.uint64).reshape(len(node), -1)
    strays, members = np.flatnonzero(stray), np.flatnonzero(~stray)
    return strays, members, node, component, estimate(signature[strays][:, None], signature[members][None])


def _in_batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of rows that come as small groups of arrays."""
    held, size = [], 0
    for columns in rows:
        held.append(columns)
        size += len(columns[0])
        if size > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _similar_to(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets share at least so many percent of their union with a set; all are sorted."""
    sizes, joined = np.array([len(o) for o in others]), np.concatenate(others)
    within = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
    shared = np.add.reduceat(within, np.append(0, np.cumsum(sizes)[:-1]), dtype=np.int64)
    return 100 * shared >= percent * (len(own) + sizes - shared)


def _joining_links(percent: int, by_sets: bool):
    """Links that join the components of each meeting, as few as will do.

    ``by_sets``, they are between similar classes; otherwise between components
    that have likely partners in each other.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for meeting in _meetings(batches):
            strays, members, node, component, similar = _strays_and_members(meeting)
            ends, component = node if by_sets else component, component.copy()
            sets = [np.frombuffer(s, np.uint64) for s in meeting.column(7).to_pylist()] if by_sets else []
            for stray, likely in zip(strays, similar >= percent / 100 - MARGIN):
                linked = members[likely & (component[members] != component[stray])]
                if by_sets and len(linked):
                    linked = linked[_similar_to(sets[stray], [sets[i] for i in linked], percent)]
                if len(linked):
                    joined, first = np.unique(component[linked], return_index=True)
                    yield np.full(len(first), ends[stray]), ends[linked[first]]
                    component[np.isin(component, joined)] = component[stray]

    return lambda batches: _in_batches(found(batches), ["a", "b"])


def _with_sets(words_per_shingle: int):
    """From rows of class and text, the class and its sorted shingles as bytes."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(block, words_per_shingle)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(block)), pa.array(sets, pa.binary())], ["node", "shingles"])

    return make


def _estimated(a: pa.Array, b: pa.Array) -> pa.Array:
    rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (a, b)]
    return pa.array(estimate(*rows))


def _confirmed(percent: int, words_per_shingle: int):
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = np.zeros(len(a), bool)
        for start in range(0, len(a), 64):
            pairs = zip(shingle_sets(a.slice(start, 64), words_per_shingle), shingle_sets(b.slice(start, 64), words_per_shingle))
            for i, (x, y) in enumerate(pairs, start):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                found[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
        return pa.array(found)

    return similar


def _known_first() -> Column:
    """Orders documents by id and text, null ids last."""
    return F.struct(F.col("doc").isNull().alias("unknown"), "doc", "text_hash")


def _without_most_others(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those that aren't ``wanted``, so that they needn't be shuffled to be joined.

    A bit map marks the hashes of the wanted texts. Its size is fixed: at most
    2^18 words of 64 bits are broadcast. A full map would only let more texts pass.
    """
    bits = wanted.select(*_place_of("own_hash")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = texts.select("*", *_place_of("text_hash")).join(F.broadcast(bits), "_word")
    return marked.where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(*texts.columns)


def _place_of(text_hash: str) -> tuple[Column, Column]:
    word = F.shiftrightunsigned(text_hash, 46)
    return word.alias("_word"), F.expr(f"shiftleft(1L, int({text_hash} & 63))").alias("_bit")


def _components(docs: DataFrame, percent: int, words_per_shingle: int, id_column: str, text_column: str) -> DataFrame:
    """Per row: id, text hash and size of the set, with the component's key and least id (null without shingles)."""
    small_python_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    signed = materialize(texts.mapInArrow(_sign(words_per_shingle), _SIGNED), "minhash-signatures")
    classes = signed.where("set_key is not null").groupBy(F.col("set_key").alias("node")).agg(
        F.min(_known_first()).alias("one"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    )
    classes = materialize(classes, "minhash-classes")

    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    members = materialize(members.join(materialize(shared.drop("most"), "minhash-buckets"), "bucket"), "minhash-members")
    # The text of one document of each class that shares a bucket.
    wanted = members.select("node").distinct().join(classes, "node").select("node", F.col("one.doc").alias("own"), F.col("one.text_hash").alias("own_hash"))
    same = F.col("doc").eqNullSafe(F.col("own")) & (F.col("text_hash") == F.col("own_hash"))
    wanted = materialize(wanted, "minhash-wanted")
    passages = _without_most_others(texts, wanted).join(wanted, same).select("node", "text").dropDuplicates(["node"])
    passages = materialize(passages, "minhash-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
        likely = F.arrow_udf(_estimated, "double")("signature_a", "signature_b") >= percent / 100 - MARGIN
        pairs = materialize(pairs.where(likely).select("a", "b"), "minhash-pairs")
        for side in ("a", "b"):
            pairs = pairs.join(passages.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
        similar = F.arrow_udf(_confirmed(percent, words_per_shingle), "boolean")("text_a", "text_b")
        return materialize(pairs.where(similar).select("a", "b"), "minhash-links")

    first_pairs = materialize(members.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct(), "minhash-stars")
    links = confirm(first_pairs)
    linked = materialize(connected_components(links), "minhash-linked")
    own = classes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "signature")
    placed = materialize(members.select("bucket", "node").join(own, "node"), "minhash-placed")
    # Components with likely partners in each other form a family. Its classes meet once, with their full sets.
    likely = _bring_together(placed).mapInArrow(_joining_links(percent, by_sets=False), "a long, b long")
    families = connected_components(materialize(likely, "minhash-likely")).select(F.col("node").alias("component"), F.col("component").alias("bucket"))
    kin = materialize(own.join(families, "component"), "minhash-families")
    sets = passages.join(kin.select("node"), "node").select("node", "text").mapInArrow(_with_sets(words_per_shingle), "node long, shingles binary")
    kin = materialize(kin.join(materialize(sets, "minhash-sets"), "node"), "minhash-kin")
    joining = _bring_together(kin).mapInArrow(_joining_links(percent, by_sets=True), "a long, b long")
    links = links.unionByName(materialize(joining, "minhash-joining"))

    linked = connected_components(links)
    rooted = classes.join(linked, "node", "left").select("node", "one", F.coalesce("component", "node").alias("root"))
    rooted = materialize(rooted, "minhash-rooted")
    least_ids = materialize(rooted.groupBy("root").agg(F.min("one.doc").alias("component_id")), "minhash-least")
    named = materialize(rooted.join(least_ids, "root").select("node", "root", "component_id"), "minhash-named")
    return signed.join(named, F.col("set_key") == F.col("node"), "left").select("doc", "text_hash", "n_shingles", "root", "component_id")


def _bring_together(placed: DataFrame) -> DataFrame:
    """The members of each bucket, or family, with several components, and its strays again, as they meet.

    A meeting is a part of the strays and a part of the members. Its rows follow
    each other, with the columns ``bucket``, ``strays``, ``members`` and ``stray``
    before those of ``placed``.
    """
    counts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket")
    mixed = counts.agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size")).where("size > main.n")
    parts = [F.ceil(n / SLICE).alias(name) for n, name in ((F.col("size") - F.col("main.n"), "stray_parts"), (F.col("size"), "member_parts"))]
    placed = placed.join(materialize(mixed.select("bucket", F.col("main.component").alias("main"), *parts), "minhash-mixed"), "bucket")

    def one(parts: str) -> Column:
        return F.pmod(F.xxhash64("node"), parts)

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    columns = [c for c in ("node", "component", "signature", "shingles") if c in placed.columns]
    strays = placed.where("component != main").withColumn("members", each("member_parts"))
    strays = strays.select("bucket", one("stray_parts").alias("strays"), "members", F.lit(True).alias("stray"), *columns)
    members = placed.withColumn("strays", each("stray_parts"))
    members = members.select("bucket", "strays", one("member_parts").alias("members"), F.lit(False).alias("stray"), *columns)
    meeting = ["bucket", "strays", "members"]
    return strays.unionByName(members).repartition(*meeting).sortWithinPartitions(*meeting)


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, words_per_shingle: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least id among the documents that links of at least
    ``similarity`` reach, and ``kept`` marks the documents with that id. Null
    texts and texts without a word have no shingles and no links, and are kept.
    Ids are whole numbers; null ids count only where a component has no other.
    Rows that repeat an id are all returned, each judged by its own text.
    """
    found = _components(docs, round(similarity * 100), words_per_shingle, id_column, text_column)
    component = F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.col("component_id"))
    return found.select(F.col("doc").alias(id_column), "n_shingles", component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, words_per_shingle: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the least id; rows without a word all stay."""
    found = _components(docs, round(similarity * 100), words_per_shingle, id_column, text_column).where("root is not null")
    chosen = found.groupBy("root").agg(F.min(_known_first()).alias("one")).select(F.col("one.doc").alias("_doc"), F.col("one.text_hash").alias("_hash"))
    wordless = ~F.coalesce(F.col(text_column), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    same = F.col(id_column).cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64(text_column) == F.col("_hash"))
    once = docs.where(~wordless).join(materialize(chosen, "minhash-chosen"), same).dropDuplicates(["_doc", "_hash"])
    return once.drop("_doc", "_hash").unionByName(docs.where(wordless))
