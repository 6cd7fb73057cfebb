import re

from pyspark.sql import functions as F

from orderlens.llm.source_mix import mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def filled_targets(sizes, weights, cap):
    """Reference: give out the budget by weight, cap what overflows, and repeat with the rest."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(cap * sizes[s] for s in capped)
        open_ = [s for s in order if s not in capped]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        above = {s for s in open_ if weight[s] * level > cap * sizes[s] + 1e-9}
        if not above:
            return {s: cap * sizes[s] if s in capped else weight[s] * level for s in order}
        capped |= above


def test_targets_share_the_budget_by_weight_up_to_the_cap(spark):
    for sizes in ({"a": 10, "b": 1000, "é": 5, None: 300}, {"a": 7}, {"a": 0, "b": 4}, {"x": 50, "y": 50, "z": 50, "zz": 1}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
        want = filled_targets(sizes, (1, 2, 3), 3.0)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want), (got, want)


def test_mix_takes_near_the_target_and_agrees_on_reruns(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), ["a", "b", "c", None][i % 16 % 4 if i % 3 else 0], "old") for i in range(3000)]
    rows += [(5000, None, "a", "old"), (5001, "", "b", "old"), (None, "x y", "c", None), (5002, "w " * 3000, "b", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    again = {(r["doc_id"], r["taken"]) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in got}
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
        assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for r in own for i, t, *_ in rows if i == r["doc_id"])
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_a_larger_budget_keeps_the_documents_of_a_smaller_one(spark):
    docs = spark.range(800).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    small = {r["doc_id"] for r in mix_sources(docs, share=0.2).where("taken > 0").collect()}
    large = {r["doc_id"] for r in mix_sources(docs, share=0.5).where("taken > 0").collect()}
    assert small < large and len(small) == 160 and len(large) == 400


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
