"""Checks that fail a job on bad input, whatever the job goes on to do with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_where(df: DataFrame, *checks: tuple[Column, Column | str]) -> DataFrame:
    """``df`` unchanged, or a failed job if a row meets the condition of one of
    ``checks (condition, message)``.

    The check is a row filter, which no column pruning drops. The partition id in it
    makes Spark keep it in place: a filter that comes later is not moved before it, where
    it would hide bad rows.
    """
    passes = F.spark_partition_id() >= 0
    for bad, message in reversed(checks):
        message = F.lit(message) if isinstance(message, str) else message
        passes = F.when(F.coalesce(bad, F.lit(False)), F.raise_error(message).cast("boolean")).otherwise(passes)
    return df.where(passes)
