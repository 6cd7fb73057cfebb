import numpy as np

from orderlens.llm.embedding_dedup import near_duplicate_vectors


def test_links_and_components_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = np.repeat(centres, 8, axis=0) + rng.normal(size=(480, 32)) * rng.choice([0.05, 0.2, 0.9], (480, 1))
    vectors = np.vstack([vectors, vectors[:40], vectors[:5] * 3])
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [1.0, 2.0]), (904, [None] * 32), (905, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 0
    assert all(got[i]["component_id"] == i and got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert all(got[480 + i]["component_id"] == got[i % 40]["component_id"] for i in range(45))
    assert near_duplicate_vectors(table.limit(0)).collect() == []


def test_links_within_a_group_of_a_third_of_all_vectors(spark):
    rng = np.random.default_rng(2)
    group = rng.normal(size=16) + 0.1 * rng.normal(size=(2000, 16))
    pairs = np.repeat(rng.normal(size=(2000, 16)), 2, axis=0) + 0.1 * rng.normal(size=(4000, 16))
    vectors = np.vstack([group, pairs])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links).all()
    assert found[:2000].sum() >= 0.97 * links[:2000].sum() and found[2000:].sum() >= 0.97 * links[2000:].sum() > 0
    assert len({got[i]["component_id"] for i in range(2000)}) == 1


def test_vectors_of_rare_lengths_link_among_themselves(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(400)]
    rows += [(1000, [1.0, 2.0]), (1001, [2.0, 4.0]), (1002, [2.0, -1.0]), (1003, [1.0, 2.0]), (1004, [1.0, 2.0, 0.0]), (1005, [-3.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("vec_id >= 1000")
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in got.collect()} == {
        (1000, 2, 1000), (1001, 2, 1000), (1002, 0, 1002), (1003, 2, 1000), (1004, 0, 1004), (1005, 0, 1005)
    }
