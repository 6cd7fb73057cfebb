from collections import Counter
from orderlens.operators.skew import frequent_keys, salted_left_join


def test_frequent_keys_finds_only_heavy_keys(spark):
    # Made-up keys: "hot" holds 40% of the rows, nulls 10%.
    rows = [("hot",)] * 400 + [(None,)] * 100 + [(f"k{i}",) for i in range(500)]
    df = spark.createDataFrame(rows, "k string")
    assert frequent_keys(df, "k", 0.01) == ["hot"]
    assert frequent_keys(df.limit(0), "k", 0.01) == []


def test_exact_fallback_finds_the_same_keys(spark):
    from orderlens.operators.skew import _frequent_keys_by_count

    # Made-up keys: "hot" holds 40% of the rows, nulls 10%.
    rows = [("hot",)] * 400 + [(None,)] * 100 + [(f"k{i}",) for i in range(500)]
    df = spark.createDataFrame(rows, "k string")
    assert _frequent_keys_by_count(df, "k", 0.01, 100) == frequent_keys(df, "k", 0.01) == ["hot"]


def test_salted_join_equals_plain_left_join(spark):
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, None), (1001, "missing")],
        "id int, k string",
    )
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), (None, "z")], "k string, v string")
    plain = Counter(map(tuple, left.join(right, "k", "left").collect()))
    salted = salted_left_join(left, right, "k", ["hot", "k1"], buckets=5)
    assert salted.columns == left.join(right, "k", "left").columns
    assert Counter(map(tuple, salted.collect())) == plain
