from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.money import exact_amount, rounded_mean
from orderlens.operators.skew import salted_left_join

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_half_up_mean_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "c long, n long")
    got = [r.m for r in df.select(rounded_mean(F.col("c").cast("decimal(28,10)") / 100, F.col("n")).alias("m")).collect()]
    expected = [
        float((Decimal(c) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100) for c, n in pairs
    ]
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=200))
def test_two_decimal_amounts_are_exact(spark, values):
    amounts = [v / 100 for v in values]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert [r.c for r in df.select(exact_amount(F.col("a")).alias("c")).collect()] == [Decimal(v) / 100 for v in values]


KEYS = st.sampled_from(["a", "b", "c", "d", None])


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 50), KEYS), max_size=120),
    st.lists(st.tuples(KEYS, st.integers(0, 9)), max_size=12),
    st.lists(st.sampled_from(["a", "b", "c"]), max_size=3, unique=True),
    st.integers(1, 9),
)
def test_salted_join_equals_left_join(spark, left_rows, right_rows, hot, buckets):
    left = spark.createDataFrame(left_rows, "id int, k string")
    right = spark.createDataFrame(right_rows, "k string, v int")
    plain = Counter(map(tuple, left.join(right, "k", "left").collect()))
    assert Counter(map(tuple, salted_left_join(left, right, "k", hot, buckets).collect())) == plain
