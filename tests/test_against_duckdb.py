"""Each exact query against the same query written in DuckDB SQL over the same tables."""

import pytest

from comparison import assert_same_rows, data_dir
from orderlens.functions.json_codec import decode_events
from orderlens.plans import backfill, consumer_jobs, producer, source_jobs, topic_jobs
from orderlens.plans import sql_equivalents as sql


def unsent_events(spark, folder):
    return decode_events(producer.publish_unsent_events_job(spark, folder))


BATCH_CASES = [
    (topic_jobs.decode_order_messages_job, sql.DECODE_ORDER_MESSAGES_SQL, False),
    (topic_jobs.decode_typed_records_job, sql.DECODE_TYPED_RECORDS_SQL, False),
    (topic_jobs.message_null_profile_job, sql.MESSAGE_NULL_PROFILE_SQL, False),
    (topic_jobs.message_rejection_summary_job, sql.MESSAGE_REJECTION_SUMMARY_SQL, False),
    (topic_jobs.quarantine_rejected_messages_job, sql.QUARANTINE_REJECTED_MESSAGES_SQL, False),
    (topic_jobs.daily_category_revenue_exact_job, sql.DAILY_CATEGORY_REVENUE_EXACT_SQL, False),
    (topic_jobs.daily_country_orders_exact_job, sql.DAILY_COUNTRY_ORDERS_EXACT_SQL, False),
    (topic_jobs.daily_payment_stats_job, sql.DAILY_PAYMENT_STATS_SQL, False),
    (topic_jobs.daily_payment_stats_order_grain_job, sql.DAILY_PAYMENT_STATS_ORDER_GRAIN_SQL, False),
    (topic_jobs.top_categories_exact_job, sql.TOP_CATEGORIES_EXACT_SQL, True),
    (topic_jobs.top_countries_revenue_job, sql.TOP_COUNTRIES_REVENUE_SQL, True),
    (topic_jobs.top_countries_job, sql.TOP_COUNTRIES_SQL, True),
    (topic_jobs.payment_distribution_order_grain_job, sql.PAYMENT_DISTRIBUTION_ORDER_GRAIN_SQL, True),
    (topic_jobs.event_lateness_profile_job, sql.EVENT_LATENESS_PROFILE_SQL, False),
    (topic_jobs.daily_category_units_mix_job, sql.DAILY_CATEGORY_UNITS_MIX_SQL, False),
    (topic_jobs.daily_cross_border_orders_job, sql.DAILY_CROSS_BORDER_ORDERS_SQL, False),
    (topic_jobs.daily_brand_revenue_job, sql.DAILY_BRAND_REVENUE_SQL, False),
    (topic_jobs.resent_message_summary_job, sql.RESENT_MESSAGE_SUMMARY_SQL, False),
    (source_jobs.build_order_events_job, sql.ORDER_EVENTS_SQL, False),
    (source_jobs.event_null_profile_job, sql.EVENT_NULL_PROFILE_SQL, False),
    (topic_jobs.daily_discount_usage_job, sql.DAILY_DISCOUNT_USAGE_SQL, False),
    (topic_jobs.latest_order_lines_job, sql.LATEST_ORDER_LINES_SQL, False),
    (source_jobs.order_total_audit_job, sql.ORDER_TOTAL_AUDIT_SQL, False),
    (source_jobs.source_join_audit_job, sql.SOURCE_JOIN_AUDIT_SQL, False),
    (source_jobs.frequently_bought_together_job, sql.FREQUENTLY_BOUGHT_TOGETHER_SQL, False),
    (source_jobs.customer_retention_job, sql.CUSTOMER_RETENTION_SQL, False),
    (unsent_events, sql.UNSENT_EVENTS_SQL, False),
    (backfill.backfill_daily_metrics_job, sql.BACKFILL_DAILY_CATEGORY_REVENUE_SQL, False),
]

STREAM_CASES = [
    (consumer_jobs.payment_distribution_amount_job, sql.PAYMENT_DISTRIBUTION_AMOUNT_SQL, True),
    (consumer_jobs.stream_payment_method_stats_job, sql.DAILY_PAYMENT_STATS_SQL, False),
    (consumer_jobs.stored_event_count_job, sql.STORED_EVENT_COUNT_SQL, False),
    (consumer_jobs.consume_order_stream_job, sql.EVENT_ARCHIVE_SQL, False),
    (consumer_jobs.consume_into_store_job, sql.STORED_TOTALS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement, keep_order", BATCH_CASES, ids=[c[0].__name__ for c in BATCH_CASES])
def test_batch_job_matches_duckdb(spark, scale, job, statement, keep_order):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement, keep_order)


@pytest.mark.parametrize("job, statement, keep_order", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_duckdb(spark, job, statement, keep_order):
    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), folder, statement, keep_order)


def test_top_categories_exact_limit_is_a_prefix(spark):
    from orderlens.operators.reports import top_categories

    daily = topic_jobs.daily_category_revenue_exact_job(spark, data_dir("sf0.01"))
    ten = [tuple(r) for r in top_categories(daily, k=10).collect()]
    three = [tuple(r) for r in top_categories(daily, k=3).collect()]
    assert three == ten[:3]
