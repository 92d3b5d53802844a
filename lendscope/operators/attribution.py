"""Pro-rata attribution of one amount over another within a group.

Within a group (for example an account on a day), every row ``c`` gets the
ratio ``weight(c) / total weight`` and every pair of rows ``(c, b)`` the
contribution ``amount(b) * ratio(c)``. Summed per pair of items, the result
factors into ``ratio_sum(item_c) * amount_sum(item_b)``, so rows are first
reduced to one per group and item (repeated rows and copies collapse), and the
pairs formed are pairs of distinct items only: at most ``items ** 2`` per
group, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_sums(rows: DataFrame, keys: Sequence[str], item: str, weight: str, amount: str) -> DataFrame:
    """Per group and item: non-NULL sums of ``weight`` and ``amount``, NULL flags, the
    number of rows, and the group totals ``_wtotal`` and ``_atotal`` (NULLs count as 0)."""
    keys = list(keys)
    # One shuffle by group serves the sums per item and per group. What both hold adds up in
    # a task, so its partitions are all kept, not merged into larger ones.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = rows.select(*keys, item, weight, amount).repartition(tasks, *keys)
    per_item = together.groupBy(*keys, item).agg(
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("_wsum"),
        F.max(F.col(weight).isNull()).alias("_wnull"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("_asum"),
        F.max(F.col(amount).isNull()).alias("_anull"),
        F.count(F.lit(1)).alias("_rows"),
    )
    group = Window.partitionBy(*keys)
    return per_item.withColumn("_wtotal", F.sum("_wsum").over(group)).withColumn("_atotal", F.sum("_asum").over(group))


def pair_contributions(items: DataFrame, keys: Sequence[str], item: str, from_col: str, to_col: str) -> DataFrame:
    """Every ordered pair of items of a group, diagonal included.

    Output: ``keys..., from_col, to_col, amount, amount_is_null, amount_known``.
    ``amount`` is the sum of the pair's contributions and NULL when any of them
    is NULL (a NULL weight or amount, or a zero total weight); ``amount_known``
    is the sum of the non-NULL contributions only.
    """
    keys = list(keys)
    ratio = F.when(F.col("_wtotal") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("_wsum"), F.col("_wtotal")))
    one = F.struct(
        F.col(item).alias("item"),
        ratio.alias("ratio"),
        (F.col("_wnull") | (F.col("_wtotal") == 0)).alias("rnull"),
        F.col("_asum").alias("asum"),
        F.col("_anull").alias("anull"),
    )
    # A group's items are few, as each item is one row: they are paired in place, without a self-join.
    grouped = items.groupBy(*keys).agg(F.collect_list(one).alias("_items"))
    pairs = grouped.select(*keys, "_items", F.explode("_items").alias("_c")).select(*keys, "_c", F.explode("_items").alias("_b"))
    pairs = pairs.select(
        *keys,
        F.col("_c.item").alias(from_col),
        F.col("_b.item").alias(to_col),
        F.col("_c.ratio").alias("_ratio"),
        F.col("_c.rnull").alias("_rnull"),
        F.col("_b.asum").alias("_asum"),
        F.col("_b.anull").alias("_anull"),
    )
    known = F.col("_ratio") * F.col("_asum")
    is_null = F.col("_rnull") | F.col("_anull")
    return pairs.select(
        *keys,
        from_col,
        to_col,
        F.when(is_null, F.lit(None).cast("double")).otherwise(known).alias("amount"),
        is_null.alias("amount_is_null"),
        known.alias("amount_known"),
    )
