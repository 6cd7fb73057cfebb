"""Stored tables in a document database, through its Spark connector.

The connector is named by its format, and the options say where to write and
which columns identify a row, so that a replayed or later batch replaces rows
instead of adding them. A write counts once most replicas have it. The option
names and defaults are those of the MongoDB connector.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger("orderlens.sinks")


@dataclass(frozen=True)
class DatabaseTable:
    """One collection of a database: a ``foreachBatch`` callback that writes to it, and a reader.

    With ``keys``, rows replace those with equal keys; without, they are
    inserted, and a replayed batch inserts its rows again.
    """

    collection: str
    keys: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "mongodb"

    def read_options(self) -> dict[str, str]:
        return {**self.options, "collection": self.collection}

    def write_options(self) -> dict[str, str]:
        options = {**self.read_options(), "writeConcern.w": "majority"}
        if not self.keys:
            return {**options, "operationType": "insert"}
        return {**options, "operationType": "replace", "upsertDocument": "true", "idFieldList": ",".join(self.keys)}

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            if batch_df.isEmpty():
                logger.info("[batch %d] no rows for %s; skipped", batch_id, self.collection)
                return
            written = Observation()
            rows = batch_df.observe(written, F.count(F.lit(1)).alias("rows"))
            rows.write.format(self.format).mode("append").options(**self.write_options()).save()
            logger.info("[batch %d] wrote %d rows to %s", batch_id, written.get["rows"], self.collection)
        finally:
            batch_df.unpersist()

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The stored rows; with a schema, the connector needn't sample them."""
        reader = spark.read.format(self.format).options(**self.read_options())
        return (reader.schema(schema) if schema is not None else reader).load()
