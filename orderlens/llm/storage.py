"""Intermediate tables, written to the shared folder so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import new_run_folder

# Lets Spark remove an execution's shuffle files when it ends, not when the session next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str, spare_disk: bool = False) -> DataFrame:
    """Write ``df`` as a fresh Parquet table in the shared folder and read it back.

    The plan that made it is cut off, and its size is known to the planner,
    which broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
    With ``spare_disk`` the table is packed more closely, and the disk that the
    write shuffled over is free again afterwards; ``df`` must not read cached tables
    then, as these may need their shuffles again.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    if spare_disk:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd" if spare_disk else None)
    finally:
        if spare_disk and before is None:
            spark.conf.unset(FREE_SHUFFLES)
        elif spare_disk:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
