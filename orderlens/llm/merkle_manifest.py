"""A Merkle tree over a table: one digest for all rows, and for each row a proof that it belongs to it.

The rows of each group are the leaves of a tree in which every three nodes in
a row make the next level's node. The tops of these trees, in the order of
their groups, are the leaves of one more tree, whose top is the root.

Levels are built seven at a time. The nodes are cut into superblocks of 3^7 in
a row, and each superblock is reduced to its top by itself. Once the tops have
their proofs, superblocks and the outer nodes of their proofs are cogrouped,
which gives each node its own proof. A task never holds more than a superblock.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.ordering import number_rows
from orderlens.llm.storage import materialize

FANOUT = 3
LEVELS = 7
SUPERBLOCK = FANOUT**LEVELS
# Leaves that are told their tree together.
SLICE = 100_000

# A step of a proof: the digests left and right of a node in its run. ``upper`` steps lie above the group's tree.
_STEP = "tree long, position long, step int, upper boolean, left string, right string"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The SHA-256 of a row: each field as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def merkle_manifest(
    rows: DataFrame, fields: Sequence[str], group: str, order: str, found: Mapping[str, str] | None = None
) -> DataFrame:
    """The manifest of ``rows``, and a check of the values ``found`` in a copy of them.

    ``fields`` are the columns that count, ``group`` and ``order`` the columns
    that place a row. ``found`` maps fields to columns with the copy's values;
    other fields count as unchanged.

    Returns ``order``, ``leaf``, ``subroot`` (the top of the group's tree),
    ``root``, ``proof``, ``folded_root`` (what the copy's row and the proof
    give) and ``verified`` (that it is the root). A proof has a word for each
    level, the nodes to the left, ``:`` and those to the right.

    A null group is one and comes first, as a null in ``order`` does. Rows equal
    in ``order`` go by their digests. A table without rows has no manifest.
    """
    values = {field: F.col((found or {}).get(field, field)) for field in fields}
    leaves = rows.select(
        F.col(group).alias("_group"),
        F.col(order).alias("_order"),
        leaf_digest([F.col(field) for field in fields]).alias("digest"),
        leaf_digest(list(values.values())).alias("found"),
    )
    leaves = materialize(number_rows(leaves, ["_group", "_order", "digest", "found"], "_at"), "leaves")
    nodes = _in_trees(leaves)
    schema = "_order string, leaf string, subroot string, root string, proof string, folded_root string"
    proved = _cogroup(nodes, _outer_steps(nodes), _prove_leaves, schema)
    names = [F.col("_order").cast(rows.schema[order].dataType).alias(order), *proved.columns[1:]]
    return proved.select(*names, (F.col("folded_root") == F.col("root")).alias("verified"))


def _in_trees(leaves: DataFrame) -> DataFrame:
    """Name each leaf's ``tree`` by its first leaf, and add its ``position`` there and the tree's ``size``."""
    # A group is joined in slices, as it may hold most of the rows.
    part = F.floor(F.col("_at") / SLICE)
    slices = leaves.groupBy(F.col("_group").alias("_of"), part.alias("_slice")).agg(F.min("_at").alias("at"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("_of")
    slices = slices.select("_of", "_slice", F.min("at").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"))
    same = F.col("_group").eqNullSafe(F.col("_of")) & (part == F.col("_slice"))
    joined = leaves.join(materialize(slices, "slices"), same)
    # As text, since pandas would turn whole numbers with a null among them into floats.
    order = F.col("_order").cast("string").alias("_order")
    return joined.select("tree", (F.col("_at") - F.col("tree")).alias("position"), "size", "digest", "found", order)


def _block() -> Column:
    return F.floor(F.col("position") / SUPERBLOCK)


def _outer_steps(nodes: DataFrame, upper: bool = False) -> DataFrame:
    """The proof of the top of each superblock of ``nodes``; its ``position`` is the superblock's number.

    With ``upper``, the nodes are the groups' tops, and nothing lies above their tree.
    """
    tops = nodes.select("tree", "position", "size", "digest").groupBy("tree", _block())
    tops = materialize(tops.applyInPandas(_reduce, "tree long, position long, size long, digest string"), "tops")
    largest, trees = tops.agg(F.max("size"), F.count_if(F.col("position") == 0)).first()
    if (largest or 0) > 1:
        return _cogroup(tops.withColumn("upper", F.lit(upper)), _outer_steps(tops, upper), _prove_nodes, _STEP)
    if upper or trees < 2:
        return nodes.sparkSession.createDataFrame([], _STEP)
    subroots = number_rows(tops.select(F.col("tree").alias("of"), "digest"), ["of"])
    subroots = materialize(subroots.select(F.lit(0).cast("long").alias("tree"), "position", F.lit(trees).alias("size"), "digest", "of"), "subroots")
    steps = _cogroup(subroots.withColumn("upper", F.lit(True)), _outer_steps(subroots, True), _prove_nodes, _STEP)
    return steps.drop("tree").join(subroots.select("position", F.col("of").alias("tree")), "position").withColumn("position", F.lit(0))


def _cogroup(nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
    """Bring the nodes of each superblock and the steps above it together."""
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", F.col("position").cast("long"))).applyInPandas(function, schema)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: pd.DataFrame) -> list[list[str]]:
    """The digests of a superblock's nodes, and of each level above them up to its top."""
    levels, size = [nodes["digest"].tolist()], int(nodes["size"].iloc[0])
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _reduce(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    tree, position, size = (int(nodes[c].iloc[0]) for c in ("tree", "position", "size"))
    top = _levels(nodes)[-1][0]
    return pd.DataFrame({"tree": [tree], "position": [position // SUPERBLOCK], "size": [-(-size // SUPERBLOCK)], "digest": [top]})


def _inner_steps(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """The digests left and right of a node in its run, on each level of its superblock but the top."""
    for level in levels[:-1]:
        first = at - at % FANOUT
        yield "".join(level[first:at]), "".join(level[at + 1 : first + FANOUT])
        at //= FANOUT


def _prove_nodes(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    levels, above = _levels(nodes), outer.sort_values("step")
    above = list(zip(above["upper"], above["left"], above["right"]))
    steps = []
    for at, (tree, position, upper) in enumerate(zip(nodes["tree"], nodes["position"], nodes["upper"])):
        path = [(upper, *step) for step in _inner_steps(levels, at)] + above
        steps += [(tree, position, number, *step) for number, step in enumerate(path)]
    return pd.DataFrame(steps, columns=["tree", "position", "step", "upper", "left", "right"])


def fold(digest: str, steps: Sequence[tuple[str, str]]) -> str:
    """The top that a node and the digests left and right of it on each level lead to."""
    for left, right in steps:
        digest = _hash(left + digest + right)
    return digest


def _prove_leaves(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    levels, outer = _levels(nodes), outer.sort_values("step")
    in_tree, above = ([*zip(part["left"], part["right"])] for part in (outer[~outer["upper"].astype(bool)], outer[outer["upper"].astype(bool)]))
    subroot = fold(levels[-1][0], in_tree)
    root = fold(subroot, above)
    paths = [[*_inner_steps(levels, at), *in_tree, *above] for at in range(len(nodes))]
    return pd.DataFrame(
        {
            "_order": nodes["_order"],
            "leaf": nodes["digest"],
            "subroot": subroot,
            "root": root,
            "proof": [" ".join(f"{left}:{right}" for left, right in path) for path in paths],
            "folded_root": [fold(digest, path) for digest, path in zip(nodes["found"], paths)],
        }
    )
