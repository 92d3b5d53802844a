"""Latest row per key and validity intervals (slowly changing state)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Computed as ``max(struct(order..., payload...))``: an algebraic aggregate,
    so it combines map-side and never gathers a key's rows in one buffer. Later
    tuple fields break ties; NULL fields sort lowest.
    """
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def validity_intervals(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[str],
    payload: Sequence[str],
    compare: Sequence[str],
) -> DataFrame:
    """Turn observations into intervals of the winning row per key.

    At each ``time_col`` value the winner is the greatest ``order`` tuple among
    the key's rows up to that time. A new interval starts when the winner's
    ``compare`` fields change (NULL-safe). Output: ``key, valid_from, valid_to``
    (NULL for the open end) plus the ``order`` and ``payload`` fields.

    Rows are first reduced to one per key and time, so a window partition holds
    at most one row per distinct time of that key.
    """
    fields = list(dict.fromkeys(list(order) + list(payload)))
    per_time = df.groupBy(key, time_col).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    by_time = Window.partitionBy(key).orderBy(time_col)
    running = per_time.withColumn(
        "_win", F.max("_best").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    prev = F.lag("_win").over(by_time)
    changed = prev.isNull()
    for c in compare:
        changed = changed | ~F.col(f"_win.{c}").eqNullSafe(prev.getField(c))
    starts = running.withColumn("_changed", changed).where("_changed")
    by_start = Window.partitionBy(key).orderBy(time_col)
    return starts.select(
        F.col(key),
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(by_start).alias("valid_to"),
        *[F.col(f"_win.{c}").alias(c) for c in fields],
    )


def asof_join(left: DataFrame, intervals: DataFrame, key: str, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Left join each ``left`` row to the interval of its key holding ``time_col``.

    Intervals are half-open ``[valid_from, valid_to)``; a NULL end is open.
    Intervals of one key do not overlap, so each left row matches at most one.
    Adds ``columns`` and ``_matched`` (whether an interval was found).
    """
    right = intervals.select(
        F.col(key).alias("_k"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        *[F.col(c).alias(f"_r_{c}") for c in columns],
    )
    cond: Column = (
        (F.col(key) == F.col("_k"))
        & (F.col("_from") <= F.col(time_col))
        & (F.col("_to").isNull() | (F.col(time_col) < F.col("_to")))
    )
    joined = left.join(right, cond, "left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        *[F.col(f"_r_{c}").alias(c) for c in columns],
        F.col("_k").isNotNull().alias("_matched"),
    )
