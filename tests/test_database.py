import logging

import pytest

import document_source
from orderlens.sinks import DatabaseTable

WHERE = {"connection.uri": "mongodb://store:27017", "database": "orders"}


def test_keyed_table_replaces_by_key():
    table = DatabaseTable("revenue_by_category", ["window_start", "category"], WHERE)
    assert table.write_options() == {
        **WHERE,
        "collection": "revenue_by_category",
        "writeConcern.w": "majority",
        "operationType": "replace",
        "upsertDocument": "true",
        "idFieldList": "window_start,category",
    }
    assert table.read_options() == {**WHERE, "collection": "revenue_by_category"}


def test_table_without_keys_inserts():
    assert DatabaseTable("events", (), WHERE).write_options() == {**WHERE, "collection": "events", "writeConcern.w": "majority", "operationType": "insert"}


def test_batches_go_through_the_named_format(spark, scratch):
    table = DatabaseTable("events", options={"path": f"{scratch}/events"}, format="parquet")
    table(spark.range(3), 0)
    table(spark.range(3, 5), 1)
    assert sorted(r["id"] for r in table.read(spark, "id long").collect()) == [0, 1, 2, 3, 4]
