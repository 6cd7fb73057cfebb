import hashlib
import random

import pytest

from orderlens.llm import merkle_manifest as merkle
from orderlens.llm.merkle_manifest import fold, merkle_manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, copy string, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_by_hand(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_by_hand(nodes):
    """Reference: the top of a list of nodes, and the proof of each."""
    proofs, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, at in zip(proofs, places):
            first = at // 3 * 3
            proof.append(("".join(level[first:at]), "".join(level[at + 1 : first + 3])))
        places = [at // 3 for at in places]
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], proofs


def manifest_by_hand(rows):
    groups = {}
    for i, source, text, copy, _ in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, leaf_by_hand(i, source, text), leaf_by_hand(i, source, copy), i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_by_hand([r[2] for r in sorted(groups[name])]) for name in names]
    root, upper = tree_by_hand([top for top, _ in trees])
    result = []
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for (_, _, leaf, copy, i), proof in zip(sorted(groups[name]), proofs):
            path = [*proof, *above]
            result.append((i, leaf, subroot, root, " ".join(f"{a}:{b}" for a, b in path), fold(copy, path), fold(copy, path) == root))
    return sorted(result, key=str)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SUPERBLOCK", 3**levels)
    monkeypatch.setattr(merkle, "SLICE", 10)
    rng = random.Random(levels)
    sources = [None, "", "é", "z", "hot", "hot", "hot", "A", "single"]
    rows = []
    for i in range(130):
        text = rng.choice(["a\nb", "", None, f"text {i}\n", "ü"])
        rows.append((i, rng.choice(sources[:-1]), text, text and text.replace("\n", "") if i % 2 else text, "x"))
    rows += [(500, "single", "only", "only", None), (7, "hot", "again", "again", None), (7, "hot", "again", "again", None), (None, "A", "no id", "other", None)]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "source", "doc_id", {"text": "copy"})
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == manifest_by_hand(rows)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "x" * 100_000, None, None)], SCHEMA)
    (row,) = merkle_manifest(one, FIELDS, "source", "doc_id").collect()
    leaf = leaf_by_hand(1, None, "x" * 100_000)
    assert tuple(row) == (1, leaf, leaf, leaf, "", leaf, True)
    assert merkle_manifest(one.limit(0), FIELDS, "source", "doc_id").collect() == []
