import random

import numpy as np

from orderlens.llm.benchmark_leaks import GAP, MATCH, MISMATCH, align, find_leaks


def best_alignment(a, b):
    """Reference: the full table of a local alignment, cell by cell."""
    table = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            step = MATCH if a[i - 1] == b[j - 1] else MISMATCH
            table[i][j] = max(0.0, table[i - 1][j - 1] + step, table[i - 1][j] + GAP, table[i][j - 1] + GAP)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        assert align(np.array(a), np.array(b))[0] == best_alignment(a, b)


def test_edited_copies_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)] + ["the"] * 100
    def prose(n):
        return rng.choices(vocabulary, k=n)

    items = [(f"q{i}", " ".join(prose(30))) for i in range(20)] + [("short", "the the"), ("none", None)]
    rows, want = [], set()
    for i in range(120):
        words = prose(rng.randint(20, 200))
        if i % 3 == 0:
            copy = items[i % 20][1].split()
            for k in rng.sample(range(30), 5):
                copy[k] = "edited"
            del copy[rng.randrange(30)]
            words[10:10] = [w.upper() + "," for w in copy]
            want.add((i, items[i % 20][0]))
        rows.append((i, " ".join(words), "old"))
    rows += [(500, None, None), (501, "", None), (0, rows[0][1], None), (502, "the " * 300_000 + items[3][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = find_leaks(docs, benchmark).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], leak["item_id"]) for r in got for leak in r["leaks"]} == want | {(502, "q3")}
    assert all(r["leaks"] == [] for r in find_leaks(docs, benchmark.limit(0)).collect())
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_an_edited_copy_that_many_documents_hold_is_found(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(2000)]
    items = [(f"q{i}", " ".join(rng.choices(vocabulary, k=30))) for i in range(10)]
    rows = []
    for i in range(60):
        copy = items[i % 10][1].split()
        copy[2::5] = ["edited"] * 6  # leaves 10 of 28 trigrams, the same ones in every document
        rows.append((i, " ".join(rng.choices(vocabulary, k=50) + copy + rng.choices(vocabulary, k=50))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {(r["doc_id"], leak["item_id"], leak["score"]) for r in got for leak in r["leaks"]} == {(i, f"q{i % 10}", 0.7) for i in range(60)}
