"""Shared pieces of the streaming jobs: file-stream sources, idempotent batch
logs and runs that process all available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet tables ``name`` (a glob) in ``folder``, each a file or a folder
    of files, a few files per micro-batch; with None, all that have arrived.

    Spark takes files in the order of their times of change, and those of one time in any order.
    """
    # As a glob, since Spark streams from a plain path only if it is a folder.
    path = f"{folder.rstrip('/')}/{{{name}}}"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def write_batch(df: DataFrame, batch_id: int, log_path: str) -> None:
    """Write one micro-batch's rows under ``log_path/batch_id=N``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{log_path}/{BATCH}={batch_id}")


def run_available(stream: DataFrame, mode: str, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key: the current value of an
    update-mode aggregation whose changed rows were logged per batch."""
    last = F.max(BATCH).over(Window.partitionBy(*keys))
    return log.withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).drop("_last", BATCH)
