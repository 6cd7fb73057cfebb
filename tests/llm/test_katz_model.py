import math
import random
import time
import tracemalloc
from collections import Counter
from functools import lru_cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import katz_model
from orderlens.llm.katz_model import MAX_DISCOUNTED, SPARE, discounts, score_texts


def reference_model(texts, order):
    """The same model with dictionaries: probability of a word (or None, the end) after a tuple of words."""
    after = [{} for _ in range(order)]
    for t in texts:
        marked = [None, *t, None]
        for i in range(1, len(marked)):
            for n in range(min(order, i + 1)):
                after[n].setdefault(tuple(marked[i - n : i]), Counter())[marked[i]] += 1
    factors = [discounts(Counter(n for counts in level.values() for n in counts.values())) for level in after]

    def kept(context):
        counts = after[len(context)].get(context, {})
        return {w: n * factors[len(context)][n - 1] if n <= MAX_DISCOUNTED else n - SPARE for w, n in counts.items()}, sum(counts.values())

    @lru_cache(None)
    def weight(context):
        seen, total = kept(context)
        return (1 - sum(seen.values()) / total) / (1 - sum(probability(context[1:], w) for w in seen))

    @lru_cache(None)
    def probability(context, word):
        seen, total = kept(context)
        if word in seen:
            return seen[word] / total
        if not context:
            return (total - sum(seen.values())) / total
        return (weight(context) if seen else 1) * probability(context[1:], word)

    return after[0][()], probability


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_and_normalisation(spark, order):
    rng = random.Random(6)
    texts = [rng.choices("abcdefghijklmnopqrstuvwxyz", [1 / (i + 1) ** 2 for i in range(26)], k=rng.randint(0, 30)) for _ in range(90)]
    texts[1] = ["never", "seen", "a", "never"]
    rows = [(i, " ".join(t), "old") for i, t in enumerate(texts)]
    words, probability = reference_model([t for i, t in enumerate(texts) if i % 3 != 1], order)
    for context in [(), ("never",), *[(a,) for a in words], *[(a, b) for a in words for b in "abcz" if order > 2]]:
        assert abs(sum(probability(context, w) for w in [*words, "unknown"]) - 1) < 1e-9
    docs = spark.createDataFrame([*rows, rows[4], (502, None, None)], "doc_id long, text string, score string")
    got = score_texts(docs, (F.col("doc_id") % 3 != 1) & (F.col("doc_id") < 500), order=order).collect()
    assert len(got) == len(rows) + 2
    n, v = sum(words.values()), len(words)
    for r in got:
        marked = [None, *(texts[r["doc_id"]] if r["doc_id"] < 500 else []), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(marked) - 1, sum(w in words for w in marked[1:]), n)
        want = sum(math.log10(probability(tuple(marked[max(0, i - order + 1) : i]), marked[i])) for i in range(1, len(marked)))
        assert math.isclose(r["score"], want, rel_tol=1e-9)
        assert math.isclose(r["base_score"], sum(math.log10((words[w] + 1) / (n + v + 1)) for w in marked[1:]), rel_tol=1e-9)


def test_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "one two three " * 1_000_000), (2, "one two four")], "doc_id long, text string")
    long, short = sorted(score_texts(docs, F.col("doc_id") == 1).collect())
    assert (long["n_tokens"], long["train_tokens"], short["n_known"]) == (3_000_001, 3_000_001, 3)
    assert long["score"] > -10 > long["base_score"]


def test_memory_of_a_block(monkeypatch):
    """Sending a block's n-grams takes some 130 bytes for each token, however long the n-grams are."""
    monkeypatch.setattr(katz_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = random.Random(7)  # texts made up for the test
    texts = [" ".join(str(rng.randrange(50_000)) for _ in range(1000)) for _ in range(300)]
    rows = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array([True] * 300), pa.array(texts)], ["id", "train", "text"])
    blocks = list(katz_model._read_blocks(iter([rows])))
    tracemalloc.start()
    for _ in katz_model._send_ngrams(1, 6)(iter(blocks)):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 160 * 300 * 1001


def test_shuffled_ngrams_are_freed(spark):
    """Nothing that was shuffled stays on disk, but for the single rows of some totals."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = [Path(f) for f in disk.getAllFiles().mkString("\n").splitlines()]
        return {f for f in files if f.name.startswith("shuffle_") and f.exists() and f.stat().st_size > 20_000}

    before, rng = shuffled(), random.Random(8)
    texts = [(i, " ".join(str(rng.randrange(5000)) for _ in range(1000))) for i in range(100)]  # made up for the test
    scores = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 3 != 1)
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert scores.count() == 100


def test_ngrams_of_one_length_are_sent_at_a_time(monkeypatch):
    monkeypatch.setattr(katz_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rows = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([True]), pa.array(["a b a b c"])], ["id", "train", "text"])
    blocks = list(katz_model._read_blocks(iter([rows])))
    # Single words and the end; pairs with the beginning, the end and "a b" twice; triples, none of them twice.
    for order, distinct in [(1, 4), (2, 5), (3, 5)]:
        sent = [r for batch in katz_model._send_ngrams(2, order)(iter(blocks)) for r in batch.to_pylist()]
        assert {r["order"] for r in sent} == {order}
        assert sum(len(katz_model.unsqueeze(r["counts"], int)) for r in sent) == distinct


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).first()["score"] == 0
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
