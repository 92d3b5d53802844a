"""Deposit deciles of depositors, per day.

Cuts are the exact linear quantiles of the day's deposits at k / 10; a
depositor's decile is one plus the number of inner cuts at or below its
deposit, so ties go up and the largest deposit is always in decile 10. The
row-weighted variant repeats each depositor once per balance row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import DECILE_STEPS, DEFAULT_SNAPSHOT_DAY, DEFAULT_START, DEFAULT_STOP, RAY
from lendscope.functions import digits_ok
from lendscope.operators.quantiles import approx_linear_cuts, approx_quantile_cuts, bucket_by_cuts, exact_quantile_cuts
from lendscope.plans.positions import depositors, holdings, in_range, position_values, user_totals
from lendscope.session import reusable
from lendscope.sources.tables import Tables


def deposit_quantile_cuts(depositor_totals: DataFrame, weighted: bool = False) -> DataFrame:
    """``day, k, cut`` for ``k = 0..10``; weighted by ``positions`` on request."""
    return exact_quantile_cuts(
        depositor_totals, ["day"], "deposit_usd", "positions" if weighted else None, steps=DECILE_STEPS
    )


def user_deposit_deciles(depositor_totals: DataFrame) -> DataFrame:
    """``day, user_address, deposit_usd, decile`` among each day's depositors."""
    cuts = deposit_quantile_cuts(depositor_totals)
    return bucket_by_cuts(
        depositor_totals.select("day", "user_address", "deposit_usd"), cuts, ["day"], "deposit_usd", steps=DECILE_STEPS
    )


def position_weighted_deciles(depositor_totals: DataFrame) -> DataFrame:
    """``day, user_address, deposit_usd, positions, decile``, each depositor weighing its row count."""
    cuts = deposit_quantile_cuts(depositor_totals, weighted=True)
    return bucket_by_cuts(
        depositor_totals.select("day", "user_address", "deposit_usd", "positions"), cuts, ["day"], "deposit_usd", steps=DECILE_STEPS
    )


def approx_deposit_cuts(depositor_totals: DataFrame, eps: float = 0.01) -> DataFrame:
    """``day, k, cut`` from a bounded-memory sketch, rank error within ``eps * n``."""
    return approx_quantile_cuts(depositor_totals, ["day"], "deposit_usd", steps=DECILE_STEPS, eps=eps)


def approx_user_deposit_deciles(depositor_totals: DataFrame, grid: int = 2000) -> DataFrame:
    """Deciles from sketch-read cuts (one bounded sketch per day); equal deposits share a decile."""
    cuts = approx_linear_cuts(depositor_totals, ["day"], "deposit_usd", steps=DECILE_STEPS, grid=grid)
    return bucket_by_cuts(
        depositor_totals.select("day", "user_address", "deposit_usd"), cuts, ["day"], "deposit_usd", steps=DECILE_STEPS
    )


def decile_totals(deciles: DataFrame, depositor_totals: DataFrame) -> DataFrame:
    """Per day and non-empty decile: depositors, summed and extreme deposits, summed debt."""
    rows = deciles.join(depositor_totals.select("day", "user_address", "debt_usd"), ["day", "user_address"])
    return rows.groupBy("day", "decile").agg(
        F.count(F.lit(1)).alias("depositors"),
        F.sum("deposit_usd").alias("deposit_usd"),
        F.sum("debt_usd").alias("debt_usd"),
        F.min("deposit_usd").alias("min_deposit_usd"),
        F.max("deposit_usd").alias("max_deposit_usd"),
    )


def reserve_rates(reserves: DataFrame, start: dt.date | None, stop: dt.date | None) -> DataFrame:
    """``day, asset, supply_rate, borrow_rate``: yearly rates as fractions (the
    feed scales them by 1e27); rows that are not digit strings give NULL."""
    def rate(col: str):
        return F.when(F.coalesce(digits_ok(F.col(col)), F.lit(False)), F.col(col).cast("double") * F.lit(RAY))

    rows = in_range(reserves, start, stop).select("day", "asset", rate("liquidity_rate").alias("supply_rate"), rate("borrow_rate").alias("borrow_rate"))
    return rows.groupBy("day", "asset").agg(F.max("supply_rate").alias("supply_rate"), F.max("borrow_rate").alias("borrow_rate"))


def rate_weighted_yield(positions: DataFrame, deciles: DataFrame, rates: DataFrame) -> DataFrame:
    """Per deposit decile: depositors, deposits, debt, the deposit-weighted
    supply rate and the debt-weighted borrow rate of their positions.

    ``rates`` has one row per day and asset (the reserve list), a size bound
    by the calendar and the asset count, so it is broadcast."""
    rows = positions.join(deciles.select("day", "user_address", "decile"), ["day", "user_address"]).join(
        F.broadcast(rates), ["day", "asset"], "left"
    )
    sums = rows.groupBy("decile").agg(
        F.countDistinct("user_address").alias("depositors"),
        F.coalesce(F.sum("deposit_usd"), F.lit(0.0)).alias("deposit_usd"),
        F.coalesce(F.sum("debt_usd"), F.lit(0.0)).alias("debt_usd"),
        F.sum(F.col("deposit_usd") * F.col("supply_rate")).alias("_earning"),
        F.sum(F.col("debt_usd") * F.col("borrow_rate")).alias("_paying"),
    )
    return sums.select(
        "decile",
        "depositors",
        "deposit_usd",
        "debt_usd",
        F.when(F.col("deposit_usd") == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.col("_earning"), F.col("deposit_usd"))).alias("supply_rate"),
        F.when(F.col("debt_usd") == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.col("_paying"), F.col("debt_usd"))).alias("borrow_rate"),
    )


def depositor_days(balances: DataFrame, reserves: DataFrame, start: dt.date | None, stop: dt.date | None) -> DataFrame:
    """Depositor totals (with ``positions``) of every day in ``[start, stop]``,
    checkpointed: the decile plans read them for the cuts and again for the
    rows they bucket, and the balances should be scanned once."""
    return reusable(depositors(user_totals(position_values(balances, reserves, start, stop))))


# ---------------------------------------------------------------- queries


def _depositors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return depositor_days(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP)


def deposit_quantile_cuts_query(spark: SparkSession, root: str) -> DataFrame:
    return deposit_quantile_cuts(_depositors(spark, root))


def user_deposit_deciles_query(spark: SparkSession, root: str) -> DataFrame:
    return user_deposit_deciles(_depositors(spark, root))


def position_weighted_deciles_query(spark: SparkSession, root: str) -> DataFrame:
    return position_weighted_deciles(_depositors(spark, root))


def approx_deposit_quantile_cuts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return approx_deposit_cuts(depositors(user_totals(position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP))))


def approx_user_deposit_deciles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_user_deposit_deciles(_depositors(spark, root))


def rate_weighted_yield_by_decile_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    day = DEFAULT_SNAPSHOT_DAY
    positions = reusable(holdings(position_values(t.balances, t.reserves, day, day)))
    deciles = user_deposit_deciles(reusable(depositors(user_totals(positions))))
    return rate_weighted_yield(positions, deciles, reserve_rates(t.reserves, day, day))


def decile_totals_query(spark: SparkSession, root: str) -> DataFrame:
    deps = _depositors(spark, root)
    return decile_totals(user_deposit_deciles(deps), deps)
