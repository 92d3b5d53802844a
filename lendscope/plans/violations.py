"""Input problems that would make the reports wrong or make them fail.

One row per check, table, day and place, with the number of offending rows.
The reporting jobs fail on a missing or conflicting reserve; this table says
where to look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import digits_ok
from lendscope.session import work_folder
from lendscope.sources.tables import Tables

COLUMNS = ["check_name", "table_name", "day", "place", "row_count"]


def _summed(df: DataFrame, check: str, table: str, place, weight: str) -> DataFrame:
    return df.groupBy("day", place.alias("place")).agg(F.sum(weight).cast("long").alias("row_count")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "day", "place", "row_count"
    )


def _with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with ``_n``, its number of copies.

    Every check of a table reads this one aggregate (the same exchange), so the
    table is scanned once, and a row repeated a great many times is combined
    map-side instead of being shuffled copy by copy.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def input_violations(raw_balances: DataFrame, raw_reserves: DataFrame, raw_emode: DataFrame) -> DataFrame:
    """``check_name, table_name, day, place, row_count`` over the raw tables."""
    bal = _with_copies(
        raw_balances.select("day", "user_address", "underlyingAsset", "decimals", "scaledATokenBalance", "scaledVariableDebt")
    )
    res = _with_copies(
        raw_reserves.select(
            "day", "underlyingAsset", "liquidityIndex", "variableBorrowIndex", "liquidityRate", "variableBorrowRate",
            "underlyingTokenPriceUSD", "reserveLiquidationThreshold",
        )
    )
    bal_place = F.concat_ws("/", F.col("user_address"), F.col("underlyingAsset"))
    asset = F.col("underlyingAsset")
    keys = res.select("day", "underlyingAsset").distinct()
    missing = bal.join(keys, ["day", "underlyingAsset"], "left_anti")
    bad = bal.where(~F.coalesce(digits_ok(F.col("scaledATokenBalance")) & digits_ok(F.col("scaledVariableDebt")), F.lit(False)))
    versions = res.groupBy("day", "underlyingAsset").agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") > 1)
    conflicting = res.join(versions.select("day", "underlyingAsset"), ["day", "underlyingAsset"])
    price = F.col("underlyingTokenPriceUSD")
    null_price = res.where(price.isNull() | F.isnan(price))
    null_block = raw_emode.where(F.col("snapshot_block").isNull()).withColumn("_n", F.lit(1))
    parts = [
        _summed(missing, "missing_reserve", "user_balances", bal_place, "_n"),
        _summed(bad, "bad_amount", "user_balances", bal_place, "_n"),
        _summed(bal.where(F.col("_n") > 1), "repeated_balance", "user_balances", bal_place, "_n"),
        _summed(res.where(F.col("_n") > 1), "repeated_reserve", "reserve_snapshots", asset, "_n"),
        _summed(conflicting, "conflicting_reserve", "reserve_snapshots", asset, "_n"),
        _summed(null_price, "null_price", "reserve_snapshots", asset, "_n"),
        _summed(null_block, "null_block", "emode_snapshots", F.col("active_user_address"), "_n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COLUMNS)


def input_violations_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    found = input_violations(t.raw("user_balances"), t.raw("reserve_snapshots"), t.raw("emode_snapshots"))
    path = f"{work_folder(spark, 'input_violations')}/violations"
    found.write.parquet(path)
    return spark.read.parquet(path)
