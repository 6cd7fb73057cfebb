import datetime
import os

from orderlens.sinks import KeyedUpsertWriter
from orderlens.sources.stored import daily_table_schema, read_daily_table

D1 = datetime.datetime(2024, 3, 1)
D2 = datetime.datetime(2024, 3, 2)
D3 = datetime.datetime(2024, 3, 3)


def daily(spark, rows):
    return spark.createDataFrame(rows, daily_table_schema("payment_method_stats"))


def stored(spark, root):
    return sorted(map(tuple, read_daily_table(spark, root, "payment_method_stats").collect()), key=repr)


def test_upsert_replaces_by_key_null_safely_and_keeps_other_keys(spark, scratch):
    writer = KeyedUpsertWriter(f"{scratch}/payment_method_stats")
    writer(daily(spark, [(D1, D2, "card", 1, 10.0), (D1, D2, None, 2, 5.0), (D2, D3, "cash", 1, 1.0)]), 0)
    writer(daily(spark, [(D1, D2, "card", 3, 30.0), (D1, D2, None, 4, 9.0)]), 1)
    expected = sorted([(D1, D2, "card", 3, 30.0), (D1, D2, None, 4, 9.0), (D2, D3, "cash", 1, 1.0)], key=repr)
    assert stored(spark, scratch) == expected
    writer(daily(spark, [(D1, D2, "card", 3, 30.0), (D1, D2, None, 4, 9.0)]), 1)
    assert stored(spark, scratch) == expected


def test_empty_batch_writes_nothing(spark, scratch):
    writer = KeyedUpsertWriter(f"{scratch}/payment_method_stats")
    writer(daily(spark, []), 0)
    assert not os.path.exists(f"{scratch}/payment_method_stats/batch_id=0")
    assert stored(spark, scratch) == []


def test_compaction_keeps_the_table_and_prunes_old_batches(spark, scratch):
    from orderlens.sources.stored import compact_daily_table

    writer = KeyedUpsertWriter(f"{scratch}/payment_method_stats")
    writer(daily(spark, [(D1, D2, "card", 1, 10.0), (D1, D2, None, 2, 5.0)]), 0)
    writer(daily(spark, [(D1, D2, "card", 3, 30.0)]), 1)
    assert compact_daily_table(spark, scratch, "payment_method_stats") == 1
    compacted = stored(spark, scratch)
    assert compacted == sorted([(D1, D2, "card", 3, 30.0), (D1, D2, None, 2, 5.0)], key=repr)
    writer(daily(spark, [(D1, D2, None, 7, 1.0), (D2, D3, "cash", 1, 2.0)]), 2)
    writer(daily(spark, [(D1, D2, "card", 3, 30.0)]), 1)
    assert stored(spark, scratch) == sorted(
        [(D1, D2, "card", 3, 30.0), (D1, D2, None, 7, 1.0), (D2, D3, "cash", 1, 2.0)], key=repr
    )
    plan = read_daily_table(spark, scratch, "payment_method_stats")._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "> 1" in plan
    assert compact_daily_table(spark, scratch, "payment_method_stats") == 2
    assert compact_daily_table(spark, scratch, "payment_method_stats") == 2
    assert stored(spark, scratch) == sorted(
        [(D1, D2, "card", 3, 30.0), (D1, D2, None, 7, 1.0), (D2, D3, "cash", 1, 2.0)], key=repr
    )


def test_compacting_an_empty_table_does_nothing(spark, scratch):
    from orderlens.sources.stored import compact_daily_table

    assert compact_daily_table(spark, scratch, "payment_method_stats") is None
