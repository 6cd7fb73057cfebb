"""Shapes of the physical plans: pruned scans, pushed filters, one JSON parse, no Python evaluation."""

import pytest

from comparison import data_dir
from orderlens.plans import source_jobs, topic_jobs


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_event_join_prunes_columns_and_pushes_null_filters(spark):
    plan = physical_plan(source_jobs.build_order_events_job(spark, data_dir("sf0.01")))
    assert "discount_code" not in plan and "part_file" not in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_item_id)]" in plan
    assert "IsNotNull(order_date)" in plan


def test_line_table_is_shuffled_twice_without_broadcasts(spark, no_broadcast):
    df = source_jobs.build_order_events_job(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in optimized
    executed = physical_plan(df)
    assert executed.count("SortMergeJoin") == 3 or plan.count("SortMergeJoin") == 3
    assert executed.count("hashpartitioning(order_id") == 2
    assert executed.count("hashpartitioning(product_id") == 2
    assert executed.count("hashpartitioning(customer_id") == 2


@pytest.mark.parametrize(
    "job",
    [
        topic_jobs.daily_category_revenue_job,
        topic_jobs.daily_category_revenue_exact_job,
        topic_jobs.daily_payment_stats_order_grain_job,
        topic_jobs.message_rejection_summary_job,
    ],
)
def test_topic_jobs_parse_json_once_without_python(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.01")))
    assert plan.count("from_json") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,ecommerce-orders)]" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_stream_aggregates_map_side_before_the_state_store(spark, scratch):
    from orderlens.sources.topic import topic_table_stream
    from orderlens.streaming.consumer import daily_metric

    stream = topic_table_stream(spark, f"{data_dir('sf0.001')}/topic_messages.parquet")
    query = (
        daily_metric(stream, "revenue_by_category")
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", f"{scratch}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    partial = plan.index("partial_sum")
    assert plan.index("StateStoreSave") < plan.index("StateStoreRestore") < partial
    assert plan.count("from_json") == 1 and "EvalPython" not in plan
