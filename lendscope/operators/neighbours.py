"""Order-dependent steps over the rows of a key, done a day at a time.

One key may hold a large share of all rows (a contract that acts for many accounts), so
its rows are never ordered in one task: each day of a key is, and the days are then
linked by one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame, key: str, time: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``before`` and ``after``: structs of ``columns`` of the rows just
    before and after in the key's order by ``order``, which starts with ``time``.

    Rows that are equal in all of ``order`` stand in no defined order.
    """
    rows = rows.withColumn("_day", F.to_date(time))
    row = F.struct(*order, *[c for c in columns if c not in order])
    edges = rows.groupBy(key, "_day").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    outside = edges.select(key, "_day", F.array(F.lag("_last").over(by_day), F.lead("_first").over(by_day)).alias("_edges"))
    outside = outside.select(key, "_day", F.explode("_edges").alias("_edge")).where("_edge is not null").select(key, "_day", "_edge.*", F.lit(True).alias("_outside"))
    in_day = Window.partitionBy(key, "_day").orderBy(*order)
    own = F.struct(*columns)
    both = rows.withColumn("_outside", F.lit(False)).unionByName(outside, allowMissingColumns=True)
    linked = both.withColumn("before", F.lag(own).over(in_day)).withColumn("after", F.lead(own).over(in_day))
    return linked.where(~F.col("_outside")).drop("_day", "_outside")


def gap_runs(rows: DataFrame, key: str, time: str, gap: Column, item: str) -> DataFrame:
    """``key, first, last, rows, items``: the longest runs of a key's rows in which each
    comes at most ``gap`` (an interval) after the one before.

    ``items`` is the number of distinct non-null values of ``item`` in the run, of
    which there are few.
    """
    in_day = Window.partitionBy(key, "_day").orderBy(time)
    by_start = Window.partitionBy(key).orderBy("first")

    def numbered(parts: DataFrame, start: str, end_before: Column, window) -> DataFrame:
        breaks = F.when(F.col(start) <= end_before + gap, 0).otherwise(1)
        return parts.withColumn("_opens", breaks).withColumn("_run", F.sum("_opens").over(window))

    daily = numbered(rows.withColumn("_day", F.to_date(time)), time, F.lag(time).over(in_day), in_day)
    pieces = daily.groupBy(key, "_day", "_run").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("rows"), F.collect_set(item).alias("items")
    )
    runs = numbered(pieces.drop("_day", "_run"), "first", F.lag("last").over(by_start), by_start)
    return runs.groupBy(key, "_run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("long").alias("items"),
    ).drop("_run")
