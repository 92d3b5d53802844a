"""Health factors and the risk reports built on them.

The weighted collateral of an account-day is the sum over its rows of
``threshold * deposit``, where the threshold is the reserve's own when the
account's e-mode that day is 0 and a flat 0.95 otherwise (also with no e-mode
record). Both candidate sums are aggregated with the account totals, and the
e-mode, a per account-day fact, picks one afterwards: the balance rows are
shuffled once, already combined, and only account-days meet the e-mode state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.config import (
    DEFAULT_SNAPSHOT_DAY,
    DEFAULT_START,
    DEFAULT_STOP,
    DEPOSITOR_FLOOR_USD,
    EMODE_THRESHOLD,
    HEALTH_EDGES,
    HEALTH_LABELS,
)
from lendscope.functions import band_label, health_factor
from lendscope.operators.broadcast import bounded_broadcast
from lendscope.operators.checks import fail_where
from lendscope.operators.shares import share_of_group
from lendscope.plans.emode import attach_emode, effective_thresholds, emode_intervals
from lendscope.plans.deciles import user_deposit_deciles
from lendscope.plans.positions import (
    account_day_sums,
    clean_reserves,
    depositors,
    holdings,
    in_range,
    position_values,
    symbol_table,
)
from lendscope.session import reusable
from lendscope.sources.csv_sink import written_report
from lendscope.sources.tables import Tables


def weighted_totals(
    positions: DataFrame,
    emode: DataFrame,
    start: dt.date | None,
    stop: dt.date | None,
    history_start: dt.date | None,
    emode_threshold: float = EMODE_THRESHOLD,
    missing_emode: int | None = None,
) -> DataFrame:
    """``day, user_address, deposit_usd, debt_usd, weighted_collateral_usd, emode, has_record``.

    An account without an e-mode record gets the flat ``emode_threshold`` on
    every asset, as any account whose mode is not 0; ``missing_emode`` assigns
    such accounts a mode instead (0: use each reserve's threshold). A row of a mode-0
    account without a reserve threshold fails the job, whatever the account holds.
    """
    sums = account_day_sums(in_range(positions, start, stop), emode_threshold)
    with_mode = attach_emode(sums, emode_intervals(emode, history_start, stop))
    if missing_emode is not None:
        with_mode = with_mode.withColumn(
            "emode", F.when(~F.col("has_record"), F.lit(missing_emode)).otherwise(F.col("emode"))
        )
    mode0 = F.col("emode") == 0
    weighted = F.when(mode0, F.col("reserve_weighted")).otherwise(F.col("flat_weighted"))
    checked = fail_where(with_mode, (mode0 & (F.col("null_threshold_rows") > 0), "mode-0 account with a NULL reserve threshold"))
    return checked.select(
        "day", "user_address", "deposit_usd", "debt_usd", weighted.alias("weighted_collateral_usd"), "emode", "has_record"
    )


def health_factors(weighted: DataFrame, floor: float = DEPOSITOR_FLOOR_USD) -> DataFrame:
    """Depositor-days with ``hf`` and its band ``category``."""
    hf = health_factor(F.col("weighted_collateral_usd"), F.col("debt_usd"))
    return (
        weighted.where(F.col("deposit_usd") > F.lit(floor))
        .withColumn("hf", hf)
        .select(
            "day",
            "user_address",
            "deposit_usd",
            "debt_usd",
            "weighted_collateral_usd",
            "emode",
            "hf",
            band_label(F.col("hf"), HEALTH_EDGES, HEALTH_LABELS).alias("category"),
            "has_record",
        )
    )


def health_bands_over_time(hf_rows: DataFrame) -> DataFrame:
    """``category, quantity, day, hf_ratio``: depositors per day and band, with percent of the day."""
    counts = hf_rows.groupBy("day", "category").agg(F.count(F.lit(1)).alias("quantity"))
    return counts.select("category", "quantity", "day", share_of_group("quantity", ["day"], 100.0).alias("hf_ratio"))


def debt_by_health_band(hf_rows: DataFrame) -> DataFrame:
    """Per day and band: depositors and their summed debt, deposits and weighted collateral."""
    sums = hf_rows.groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("depositors"),
        F.sum("debt_usd").alias("debt_usd"),
        F.sum("deposit_usd").alias("deposit_usd"),
        F.sum("weighted_collateral_usd").alias("weighted_collateral_usd"),
    )
    day_debt = F.sum("debt_usd").over(Window.partitionBy("day"))
    ratio = F.when(day_debt == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.col("debt_usd"), day_debt))
    return sums.select("day", "category", "depositors", "debt_usd", "deposit_usd", "weighted_collateral_usd", ratio.alias("debt_ratio"))


def health_bands_by_decile(hf_rows: DataFrame, deciles: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Depositors per (keys..., decile, band): ``hf`` (a count) and ``hf_ratio``,
    its fraction of the decile."""
    joined = hf_rows.join(deciles.select("day", "user_address", "decile"), ["day", "user_address"])
    counts = joined.groupBy(*keys, "decile", "category").agg(F.count(F.lit(1)).alias("hf"))
    return counts.select(*keys, "decile", "category", "hf", share_of_group("hf", [*keys, "decile"]).alias("hf_ratio"))


def health_by_decile(positions: DataFrame, emode: DataFrame, start: dt.date, stop: dt.date, keys: tuple[str, ...]) -> DataFrame:
    """Health bands per deposit decile for every day of ``[start, stop]``, with
    e-mode state from the whole file history.

    The account-day totals are checkpointed once and feed both the health
    factors and the decile cuts.
    """
    totals = reusable(weighted_totals(in_range(positions, start, stop), emode, start, stop, None))
    hf = health_factors(totals)
    deciles = user_deposit_deciles(depositors(totals).select("day", "user_address", "deposit_usd"))
    return health_bands_by_decile(hf, deciles, keys)


def at_risk_accounts(hf_rows: DataFrame) -> DataFrame:
    """Depositor-days with a health factor strictly below 1, with their shortfall."""
    return hf_rows.where(F.col("hf") < 1).select(
        "day",
        "user_address",
        "deposit_usd",
        "debt_usd",
        "hf",
        (F.col("debt_usd") - F.col("weighted_collateral_usd")).alias("shortfall_usd"),
    )


def liquidation_exposure(positions: DataFrame, hf_rows: DataFrame) -> DataFrame:
    """``day, asset, accounts, deposit_usd, debt_usd``: per day and asset, the
    positions of depositors whose health factor is below 1, the collateral a
    liquidator could seize and the debt it would repay."""
    at_risk = hf_rows.where(F.col("hf") < 1).select("day", "user_address")
    rows = positions.join(at_risk, ["day", "user_address"])
    return rows.groupBy("day", "asset").agg(
        F.countDistinct("user_address").alias("accounts"),
        F.coalesce(F.sum("deposit_usd"), F.lit(0.0)).alias("deposit_usd"),
        F.coalesce(F.sum("debt_usd"), F.lit(0.0)).alias("debt_usd"),
    )


def liquidation_price_levels(positions: DataFrame, hf_rows: DataFrame, symbols: DataFrame, step_pct: int = 5) -> DataFrame:
    """``asset, symbol, drop_from_pct, accounts, collateral_usd, debt_usd``: how far
    the price of one asset alone must fall until borrowers can be liquidated.

    ``positions`` has one row per holding. An account with a health factor of at
    least 1 counts under each asset whose fall can bring it to 1, at the multiple
    of ``step_pct`` at or below that fall; ``collateral_usd`` is what it holds of
    the asset and ``debt_usd`` all that it owes.
    """
    safe = hf_rows.where((F.col("debt_usd") > 0) & (F.col("hf") >= 1)).select(
        "day", "user_address", "emode", "weighted_collateral_usd", F.col("debt_usd").alias("_owed")
    )
    threshold = F.when(F.col("emode") == 0, F.col("liq_threshold")).otherwise(F.lit(EMODE_THRESHOLD))
    held, own_debt = F.coalesce("deposit_usd", F.lit(0.0)), F.coalesce("debt_usd", F.lit(0.0))
    # What a fall to nothing would take from the account's margin.
    at_stake = held * threshold - own_debt
    drops = (
        positions.join(safe, ["day", "user_address"])
        .select("asset", held.alias("_held"), "_owed", at_stake.alias("_stake"), (F.col("weighted_collateral_usd") - F.col("_owed")).alias("_margin"))
        .where((F.col("_stake") > 0) & (F.col("_margin") < F.col("_stake")))
    )
    level = (F.floor(F.try_divide(F.col("_margin"), F.col("_stake")) * 100 / step_pct) * step_pct).cast("int")
    levels = drops.groupBy("asset", level.alias("drop_from_pct")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("_held").alias("collateral_usd"), F.sum("_owed").alias("debt_usd")
    )
    return levels.join(bounded_broadcast(symbol_table(symbols)), "asset", "left").select(
        "asset", "symbol", "drop_from_pct", "accounts", "collateral_usd", "debt_usd"
    )


def health_band_transitions(hf_rows: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Per day: depositors present the day before and that day, by (previous band, band)."""
    by_day = Window.partitionBy("user_address").orderBy("day")
    moved = hf_rows.select(
        "day",
        "user_address",
        F.lag("day").over(by_day).alias("_before"),
        F.lag("category").over(by_day).alias("from_category"),
        F.col("category").alias("to_category"),
    ).where(F.date_add("_before", 1) == F.col("day"))
    if start is not None:
        moved = moved.where(F.col("day") > F.lit(start))
    return moved.groupBy("day", "from_category", "to_category").agg(F.count(F.lit(1)).alias("accounts"))


def emode_usage(hf_rows: DataFrame) -> DataFrame:
    """Per day, e-mode and whether a record exists: depositors and their deposits."""
    return hf_rows.groupBy("day", "emode", "has_record").agg(
        F.count(F.lit(1)).alias("depositors"), F.sum("deposit_usd").alias("deposit_usd")
    )


def emode_category_exposure(hf_rows: DataFrame) -> DataFrame:
    """Per day, e-mode and whether a record exists: depositors, their deposits,
    debt and weighted collateral, to show how much risk sits in each mode."""
    return hf_rows.groupBy("day", "emode", "has_record").agg(
        F.count(F.lit(1)).alias("depositors"),
        F.sum("deposit_usd").alias("deposit_usd"),
        F.sum("debt_usd").alias("debt_usd"),
        F.sum("weighted_collateral_usd").alias("weighted_collateral_usd"),
    )


def shocked_reserves(reserves: DataFrame, shocks: DataFrame, day: dt.date) -> DataFrame:
    """Reserves of ``day`` with each shocked asset's price multiplied by its factor.

    ``shocks`` holds ``asset, factor`` (a handful of rows).
    """
    res = clean_reserves(in_range(reserves, day, day)).drop("liq_threshold")
    factors = F.broadcast(shocks.select("asset", F.col("factor").cast("double").alias("_factor")))
    return res.join(factors, "asset", "left").withColumn(
        "price_usd", F.col("price_usd") * F.coalesce(F.col("_factor"), F.lit(1.0))
    ).drop("_factor")


def health_bands_price_shock(
    balances: DataFrame, reserves: DataFrame, emode: DataFrame, shocks: DataFrame, day: dt.date = DEFAULT_SNAPSHOT_DAY
) -> DataFrame:
    """``category, accounts, share``: health bands on ``day`` after moving some prices."""
    positions = position_values(balances, shocked_reserves(reserves, shocks, day), day, day)
    hf = health_factors(weighted_totals(positions, emode, day, day, None))
    counts = hf.groupBy("category").agg(F.count(F.lit(1)).alias("accounts"))
    return counts.select("category", "accounts", share_of_group("accounts", []).alias("share"))


# ---------------------------------------------------------------- queries

HF_COLUMNS = ["day", "user_address", "deposit_usd", "debt_usd", "weighted_collateral_usd", "emode", "hf", "category"]


def _hf(spark: SparkSession, root: str, history_start, start=DEFAULT_START, stop=DEFAULT_STOP) -> DataFrame:
    t = Tables.at(spark, root)
    positions = position_values(t.balances, t.reserves, start, stop)
    return health_factors(weighted_totals(positions, t.emode, start, stop, history_start))


def effective_thresholds_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return effective_thresholds(position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP), t.emode)


def user_weighted_totals_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    positions = position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP)
    return weighted_totals(positions, t.emode, DEFAULT_START, DEFAULT_STOP, DEFAULT_START).select(
        "day", "user_address", "deposit_usd", "debt_usd", "weighted_collateral_usd"
    )


def health_factors_query(spark: SparkSession, root: str) -> DataFrame:
    return _hf(spark, root, DEFAULT_START).select(*HF_COLUMNS)


def health_bands_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    return written_report(health_bands_over_time(_hf(spark, root, DEFAULT_START)), "hf_over_time")


def health_bands_over_time_full_history_query(spark: SparkSession, root: str) -> DataFrame:
    return health_bands_over_time(_hf(spark, root, None))


def at_risk_accounts_query(spark: SparkSession, root: str) -> DataFrame:
    return at_risk_accounts(_hf(spark, root, None))


def health_band_transitions_query(spark: SparkSession, root: str) -> DataFrame:
    return health_band_transitions(_hf(spark, root, None), DEFAULT_START)


def emode_usage_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    return emode_usage(_hf(spark, root, None))


def emode_category_exposure_query(spark: SparkSession, root: str) -> DataFrame:
    return emode_category_exposure(_hf(spark, root, None))


def debt_by_health_band_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    return debt_by_health_band(_hf(spark, root, DEFAULT_START))


def liquidation_exposure_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    held = reusable(holdings(position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP)))
    hf = health_factors(weighted_totals(held, t.emode, DEFAULT_START, DEFAULT_STOP, None))
    return liquidation_exposure(held, hf)


def liquidation_price_levels_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    day = DEFAULT_SNAPSHOT_DAY
    held = reusable(holdings(position_values(t.balances, t.reserves, day, day)))
    hf = health_factors(weighted_totals(held, t.emode, day, day, None))
    return liquidation_price_levels(held, hf, t.symbols)


def health_bands_by_decile_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    day = DEFAULT_SNAPSHOT_DAY
    report = health_by_decile(position_values(t.balances, t.reserves, day, day), t.emode, day, day, ())
    return written_report(report, "hf_per_decile")


def health_bands_by_decile_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    positions = position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP)
    return health_by_decile(positions, t.emode, DEFAULT_START, DEFAULT_STOP, ("day",))


def largest_deposit_asset(balances: DataFrame, reserves: DataFrame, day: dt.date, factor: float) -> DataFrame:
    """``asset, factor``: the asset holding the most USD deposits on ``day``."""
    by_asset = position_values(balances, reserves, day, day).groupBy("asset").agg(F.sum("deposit_usd").alias("_dep"))
    return by_asset.orderBy(F.desc_nulls_last("_dep"), "asset").limit(1).select("asset", F.lit(factor).alias("factor"))


def health_bands_price_shock_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    shocks = largest_deposit_asset(t.balances, t.reserves, DEFAULT_SNAPSHOT_DAY, 0.7)
    return health_bands_price_shock(t.balances, t.reserves, t.emode, shocks, DEFAULT_SNAPSHOT_DAY)
