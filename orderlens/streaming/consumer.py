"""The order-topic consumer as Structured Streaming queries.

Four independent queries read the topic, each with its own checkpoint under
one root: three keep the daily metric tables (stateful aggregations in
``update`` mode, upserted by (window_start, dimension)) and one archives every
valid event (stateless, appended). There is no watermark, so an event of any
age still updates its day and aggregation state is kept for every day seen;
the state is one HyperLogLog sketch of at most a few kilobytes and a few
counters per (day, dimension). A restart resumes from the checkpoints, and a replayed batch
rewrites its own folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.json_codec import decode_events
from orderlens.operators.enrich import enrich_events
from orderlens.operators.metrics import (
    daily_category_revenue,
    daily_country_orders,
    daily_payment_stats,
    daily_payment_stats_order_grain,
)
from orderlens.operators.validation import classify_messages
from orderlens.schemas import ARCHIVE_TABLE
from orderlens.session import hash_sketches, pin_utc
from orderlens.sinks.archive import ArchiveWriter
from orderlens.sinks.stores import FolderStore, TableStore

logger = logging.getLogger("orderlens.streaming")

DAILY_OUTPUTS = ("revenue_by_category", "orders_by_country", "payment_method_stats")
ALL_OUTPUTS = DAILY_OUTPUTS + (ARCHIVE_TABLE,)
# Kept only where asked for: payments with each order counted once.
FURTHER_OUTPUTS = ("payment_method_orders",)
# The consumer's steady-state trigger, and the bounded run-until-caught-up trigger.
STEADY_TRIGGER = {"processingTime": "30 seconds"}
CATCH_UP_TRIGGER = {"availableNow": True}
# State store that keeps aggregation state in RocksDB on local disk instead of the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def valid_events(messages: DataFrame) -> DataFrame:
    """Decoded, enriched and filtered events of a message stream or table."""
    return enrich_events(decode_events(messages))


def daily_metric(messages: DataFrame, table: str) -> DataFrame:
    """The aggregation behind one stored daily table, over a message stream or table."""
    events = valid_events(messages)
    if table == "revenue_by_category":
        return daily_category_revenue(events)
    if table == "orders_by_country":
        return daily_country_orders(events)
    if table == "payment_method_stats":
        return daily_payment_stats(events)
    if table == "payment_method_orders":
        return daily_payment_stats_order_grain(events, exact=False)
    raise ValueError(f"unknown daily table {table!r}; expected one of {DAILY_OUTPUTS + FURTHER_OUTPUTS}")


def checkpoint_path(root: str, output: str) -> str:
    """Checkpoint folder of one output under the consumer's root."""
    return f"{root}/_checkpoints/{output}"


def start_consumer(
    messages: DataFrame,
    root: str,
    outputs: Sequence[str] = ALL_OUTPUTS,
    trigger: dict | None = None,
    quarantine: bool = True,
    rocksdb_state: bool = False,
    compact_every: int | None = None,
    store: TableStore | None = None,
) -> list[StreamingQuery]:
    """Start one streaming query per output over the ``messages`` stream; tables live under ``root``.

    With a ``store``, such as a document database, the tables go there and only
    the checkpoints lie under ``root``. Keep to one store per ``root``.

    ``trigger`` defaults to a 30-second processing-time trigger; pass
    ``CATCH_UP_TRIGGER`` to consume what is available and stop. With
    ``rocksdb_state`` the aggregation state lives in RocksDB, which suits
    state that outgrows executor memory; choose it before the first run, as
    a checkpoint keeps the provider it started with. ``compact_every``
    compacts each daily table every that-many micro-batches. The aggregation
    state is split into ``spark.sql.shuffle.partitions`` parts when a
    checkpoint is first created and keeps that split afterwards, so size it
    for the cluster before the first run.
    """
    unknown = [output for output in outputs if output not in ALL_OUTPUTS + FURTHER_OUTPUTS]
    if unknown:
        raise ValueError(f"unknown consumer outputs {unknown}; expected some of {ALL_OUTPUTS + FURTHER_OUTPUTS}")
    spark = messages.sparkSession
    pin_utc(spark)
    hash_sketches(spark)
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    root = root.rstrip("/")
    store = store or FolderStore(root, compact_every)
    trigger = trigger or STEADY_TRIGGER
    queries = []
    for output in outputs:
        if output == ARCHIVE_TABLE:
            frame, mode, writer = classify_messages(messages), "append", ArchiveWriter(store, quarantine)
        else:
            frame, mode, writer = daily_metric(messages, output), "update", partial(store.write, output)
        query = (
            frame.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint_path(root, output))
            .foreachBatch(writer)
            .trigger(**trigger)
            .start()
        )
        logger.info("started %s as query %s", output, query.id)
        queries.append(query)
    return queries


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to stop; as soon as one fails, stop the others and raise its error."""
    try:
        waiting = list(queries)
        while waiting:
            waiting = [query for query in waiting if not query.awaitTermination(0.2)]
    finally:
        _stop(queries)


def _stop(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def consume_until_caught_up(
    messages: DataFrame,
    root: str,
    outputs: Sequence[str] = ALL_OUTPUTS,
    quarantine: bool = True,
    compact_every: int | None = None,
    store: TableStore | None = None,
) -> None:
    """Consume every message available now into the tables under ``root``, then stop.

    The tables go to ``store`` where one is given.
    """
    await_queries(start_consumer(messages, root, outputs, CATCH_UP_TRIGGER, quarantine, compact_every=compact_every, store=store))


def run_consumer(
    messages: DataFrame,
    root: str,
    outputs: Sequence[str] = ALL_OUTPUTS,
    compact_every: int | None = None,
    store: TableStore | None = None,
) -> None:
    """Run the consumer on the steady trigger until one of its own queries ends; then stop the others.

    The error of a failed query is raised. ``compact_every`` compacts the stored
    daily tables after so many micro-batches.
    """
    queries = start_consumer(messages, root, outputs, compact_every=compact_every, store=store)
    try:
        while not any(query.awaitTermination(0.5) for query in queries):
            pass
    finally:
        _stop(queries)
