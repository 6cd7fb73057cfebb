import datetime

from orderlens.operators.lateness import event_lateness_profile, resent_message_summary


def ts(day, hour=12):
    return datetime.datetime(2025, 7, day, hour)


def test_lateness_buckets(spark):
    rows = [
        (ts(1), datetime.datetime(2025, 7, 1)),
        (ts(1), datetime.datetime(2025, 6, 30)),
        (ts(1), datetime.datetime(2025, 6, 1)),
        (ts(1), datetime.datetime(2023, 6, 1)),
        (ts(1), datetime.datetime(2025, 7, 2)),
    ]
    events = spark.createDataFrame(rows, "publish_ts timestamp, event_timestamp timestamp")
    got = {(r.lateness, r.events, r.max_lateness_days) for r in event_lateness_profile(events).collect()}
    assert got == {("same_day", 1, 0), ("1_to_7_days", 1, 1), ("8_to_30_days", 1, 30), ("over_365_days", 1, 761), ("ahead", 1, -1)}


def test_resends_count_all_but_the_earliest_copy(spark):
    # Made-up messages: "a" sent three times over two days, an empty value twice, a null once.
    rows = [(ts(1), 0, 1, b"a"), (ts(2), 1, 5, b"a"), (ts(2), 0, 9, b"a"), (ts(1), 2, 3, b"b"),
            (ts(1), 3, 4, b""), (ts(2), 3, 8, b""), (ts(2), 4, 1, None)]
    messages = spark.createDataFrame(rows, "publish_ts timestamp, kafka_partition int, kafka_offset long, value binary")
    got = sorted((r.publish_day.day, r.messages, r.resent_messages) for r in resent_message_summary(messages).collect())
    assert got == [(1, 3, 0), (2, 4, 3)]
