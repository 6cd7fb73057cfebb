import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from orderlens.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from orderlens.session import PYTHON_BATCH_BYTES


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def components_by_hand(rows, n):
    """Reference: compare all pairs, then spread the least id until nothing changes."""
    sets = [(i, shingles(t, n)) for i, t in rows]
    least = {i: i for i, _ in sets}
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y)]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {(i, len(s), least[i]) for i, s in sets}


def edited_copies(rng, n_groups, copies):
    vocabulary = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(300)]
    for _ in range(n_groups):
        words = rng.choices(vocabulary, k=rng.randint(1, 80))
        for _ in range(rng.randint(1, copies)):
            yield " ".join(words)
            for _ in range(len(words) // 30):  # each copy is made from the one before, so chains form
                words[rng.randrange(len(words))] = rng.choice(vocabulary)


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = list(edited_copies(rng, 40, 12)) + [None, "", " \n", "Word", "word", "É", "é", "a b", "A\tB"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, words_per_shingle=2).collect()
    want = components_by_hand(rows, 2)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    left = {r["doc_id"] for r in drop_near_duplicates(docs, words_per_shingle=2).collect()}
    assert left == {i for i, _, component in want if i == component}


def test_odd_rows(spark):
    rows = [(7, "a b c", "x"), (7, "a b c", "x"), (None, "a b c", None), (8, "z " * 500_000, None), (8, "other words", None), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicates(docs).collect())
    assert got == [(0, 7), (7, 7), (7, 7), (8, 8), (8, 8), (9, 9)]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], len(r["text"] or "")) for r in left.collect()) == [(7, 5), (8, 11), (8, 1_000_000), (9, 0)]
    assert near_duplicates(docs.limit(0)).collect() == [] == drop_near_duplicates(docs.limit(0)).collect()


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    spark.conf.unset(PYTHON_BATCH_BYTES)
    texts = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text"))
    near_duplicates(texts.limit(1))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000
    assert max(found) < 6_000_000
