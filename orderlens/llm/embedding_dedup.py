"""Near-duplicate vectors by a pivot-permutation index.

Some vectors serve as pivots. Every vector is entered in an inverted list for each
of its nearest pivots. In a list, the pivots that two vectors share are counted;
those with enough of them are candidates, compared in the list of the first pivot
they share. Their cosine, in double precision, decides. Equal vectors are indexed
once. Each length of vectors has pivots of its own.

Pivots lie at least twice the angle of a link apart, so that a dense group shares
its pivot however large it is. All that links with a vector this near to a pivot
lies within twice that angle of the pivot, so such a vector needs no other lists
than those of the pivots within that reach.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.graph import connected_components
from orderlens.llm.storage import materialize

NEAREST = 12
# Candidates share as many pivots, unless one of the two is entered in fewer lists than NEAREST.
LEAST_SHARED = 2
# The pivots are chosen from a sample that grows with the root of the number of vectors. This bound, reached at
# some 17 million vectors, keeps what every task holds small; beyond it the lists grow, and so does the number of slices.
MAX_PIVOTS = 1 << 14
# Longer lists are cut into slices, and every two slices meet in a task of their own.
SLICE = 2048


def _matrix(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _reach(least_cosine: float) -> float:
    """Cosine of twice the angle of a link."""
    return 2 * least_cosine**2 - 1 if least_cosine > 0 else -1.0


def spread_pivots(sample: np.ndarray, least_cosine: float) -> np.ndarray:
    """The unit vectors of ``sample`` that lie further than twice the angle of a link from all chosen before."""
    chosen, covered = [], np.zeros(len(sample), bool)
    for i in range(len(sample)):
        if not covered[i]:
            chosen.append(i)
            covered |= sample @ sample[i] >= _reach(least_cosine)
    return sample[chosen]


def _nearest_pivots(pivots: dict[int, np.ndarray], least_cosine: float):
    """The pivots in whose lists each vector is entered, filled up with -1.

    Pivots are numbered through all lengths. A length without pivots is so rare
    that a single list, numbered past all pivots, holds its vectors.
    """
    first, n_pivots = {}, 0
    for length, rows in pivots.items():
        first[length], n_pivots = n_pivots, n_pivots + len(rows)

    def chosen(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        cosines = rows @ points.T
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST]
        near = np.take_along_axis(cosines, order, axis=1)
        return np.where((near[:, :1] < least_cosine) | (near >= _reach(least_cosine)), order, -1)

    def nearest(vectors: pa.Array) -> pa.Array:
        lists = np.full((len(vectors), NEAREST), -1, np.int32)
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            if length not in pivots:
                lists[same, 0] = n_pivots + length
                continue
            for start in range(0, len(same), 512):
                some = same[start : start + 512]
                found = chosen(_matrix(vectors.take(pa.array(some))), pivots[length])
                lists[some, : found.shape[1]] = np.where(found >= 0, found + first[length], -1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * NEAREST), pa.array(lists.ravel()))

    return nearest


def _candidates(order: np.ndarray, pivot: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which vectors of ``left`` and ``right``, rows of ``order`` that share ``pivot``, share enough pivots and none before it."""
    shared = np.ones((len(left), len(right)), np.uint8)
    counted_before = np.zeros(shared.shape, bool)
    sides = []
    for rows in (left, right):
        at, column = np.nonzero((order[rows] >= 0) & (order[rows] != pivot))
        others = order[rows][at, column]
        by_pivot = np.argsort(others, kind="stable")
        names, starts = np.unique(others[by_pivot], return_index=True)
        sides.append(dict(zip(names.tolist(), np.split(at[by_pivot], starts[1:]))))
    for other in sides[0].keys() & sides[1].keys():
        both = np.ix_(sides[0][other], sides[1][other])
        shared[both] += 1
        if other < pivot:
            counted_before[both] = True
    full = (order >= 0).all(axis=1)
    return ((shared >= LEAST_SHARED) | ~full[left][:, None] | ~full[right]) & ~counted_before


def _links_in_list(least_cosine: float):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        pivot, left, right = (table[c][0].as_py() for c in ("pivot", "left", "right"))
        node, copies, part = (table[c].to_numpy() for c in ("node", "copies", "slice"))
        rows = _matrix(table["embedding"].combine_chunks())
        order = table["pivots"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        i, j = np.flatnonzero(part == left), np.flatnonzero(part == right)
        near = _candidates(order, pivot, i, j)
        near &= rows[i] @ rows[j].T >= least_cosine
        a, b = np.nonzero(np.triu(near, 1) if left == right else near)
        a, b = i[a], j[b]
        partners = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        label, before = np.arange(len(node)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
        linked = np.flatnonzero(partners)
        return pa.table({"node": node[linked], "links": partners[linked].astype(np.int64), "root": node[label[linked]]})

    return links


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding", pivots: int | None = None
) -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a cosine of at least
    ``least_cosine``; ``component_id`` is the least id reachable over such links.
    Null and zero vectors and those with null or non-finite components link with
    nothing, and vectors link with those of their own length only. Rows that repeat an id are
    judged one by one. Pivots are chosen from a sample drawn by hash, of about
    four times the root of the number of distinct vectors unless ``pivots`` says
    how many.
    """
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    keyed = given.withColumn("node", F.when(F.coalesce(finite, F.lit(False)), F.xxhash64("embedding")))
    classes = keyed.where("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("id").alias("least_id")
    )
    classes = materialize(classes, "vector-classes")
    n = classes.count()
    wanted = min(MAX_PIVOTS, pivots or max(16, math.ceil(4 * math.sqrt(n))))
    sample = classes.orderBy(F.xxhash64(F.lit(1), "node"), "node").limit(wanted).select("embedding")
    drawn = sample.toArrow()["embedding"].combine_chunks()
    lengths = pc.list_value_length(drawn)
    points = {n: spread_pivots(_matrix(drawn.filter(pc.equal(lengths, n))), least_cosine) for n in lengths.unique().to_pylist()}

    described = classes.select("node", "copies", "embedding", F.arrow_udf(_nearest_pivots(points, least_cosine), "array<int>")("embedding").alias("pivots"))
    postings = materialize(described.select("*", F.explode(F.filter("pivots", lambda p: p >= 0)).alias("pivot")), "vector-postings")
    sizes = postings.groupBy("pivot").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    cut = postings.join(materialize(sizes, "vector-lists"), "pivot").withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    cut = cut.withColumns({"left": F.least("slice", "other"), "right": F.greatest("slice", "other")}).drop("other", "slices")
    found = cut.groupBy("pivot", "left", "right").applyInArrow(_links_in_list(least_cosine), "node long, links long, root long")
    found = materialize(found, "vector-links")

    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.drop("embedding").join(components, "node", "left").join(counts, "node", "left")
    named = materialize(named.withColumn("component", F.coalesce("component", "node")), "vector-components")
    least = materialize(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "vector-least")
    named = materialize(named.join(least, "component").select("node", "copies", "links", "component_id"), "vector-named")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    links = F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return keyed.select("id", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column), links.alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
