"""Replay-safe micro-batch writers for ``foreachBatch``.

Each micro-batch is written to its own folder, ``batch_id=N``, replacing
whatever an earlier attempt of the same batch left there. A batch replayed
after a failure or restart therefore rewrites the same rows instead of adding
them again. For an upserted table the folder holds the rows the batch inserted
or replaced, and readers take each key's row from the highest batch id; keys a
batch does not mention are never deleted.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlens.sources.stored import compact_keyed_table

logger = logging.getLogger("orderlens.sinks")


def batch_folder(table_path: str, batch_id: int) -> str:
    """The folder that holds one micro-batch of a stored table."""
    return f"{table_path}/batch_id={batch_id}"


def write_batch_folder(df: DataFrame, table_path: str, batch_id: int, label: str) -> int:
    """Write a non-empty batch to its folder, replacing an earlier attempt; returns the row count.

    The row count is observed during the write, so the data is read once.
    """
    observation = Observation(f"{label}-{batch_id}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        batch_folder(table_path, batch_id)
    )
    rows = observation.get["rows"]
    logger.info("[batch %d] wrote %d rows to %s", batch_id, rows, label)
    return rows


class KeyedUpsertWriter:
    """``foreachBatch`` callback that upserts a batch's rows into a keyed table.

    Use it with the ``update`` output mode so each batch carries only the keys
    it changed. Empty batches write nothing. With ``compact_every`` set (and
    the table's ``keys`` and ``schema``), every that-many batch ids the table
    is also compacted into a snapshot, so reads stay fast on long runs.
    """

    def __init__(
        self,
        table_path: str,
        label: str | None = None,
        keys: list[str] | None = None,
        schema=None,
        compact_every: int | None = None,
    ):
        self.table_path = table_path.rstrip("/")
        self.label = label or self.table_path
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch_df.isEmpty():
                logger.info("[batch %d] no rows for %s; skipped", batch_id, self.label)
                return
            write_batch_folder(batch_df, self.table_path, batch_id, self.label)
        finally:
            batch_df.unpersist()
        if self.compact_every and self.keys and self.schema is not None and (batch_id + 1) % self.compact_every == 0:
            snapshot = compact_keyed_table(batch_df.sparkSession, self.table_path, self.keys, self.schema)
            logger.info("[batch %d] compacted %s up to batch %s", batch_id, self.label, snapshot)
