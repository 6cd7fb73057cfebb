"""Structured Streaming: the order-topic consumer."""

from orderlens.streaming.consumer import (
    ALL_OUTPUTS,
    CATCH_UP_TRIGGER,
    DAILY_OUTPUTS,
    STEADY_TRIGGER,
    await_queries,
    consume_until_caught_up,
    daily_metric,
    run_consumer,
    start_consumer,
    valid_events,
)

__all__ = [
    "ALL_OUTPUTS",
    "CATCH_UP_TRIGGER",
    "DAILY_OUTPUTS",
    "STEADY_TRIGGER",
    "await_queries",
    "consume_until_caught_up",
    "daily_metric",
    "run_consumer",
    "start_consumer",
    "valid_events",
]
