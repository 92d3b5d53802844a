"""Valued positions and per-account totals: the base of every report.

Balances (large) are joined to reserves (one row per day and asset, a size
that does not grow with the number of accounts) by broadcast, so valuation
runs in the scan tasks. Account totals are sums, combined map-side before the
shuffle by account and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.config import (
    BORROWER_FLOOR_USD,
    BPS,
    DEFAULT_START,
    DEFAULT_STOP,
    DEPOSITOR_FLOOR_USD,
    EMODE_THRESHOLD,
    SIZE_EDGES,
    SIZE_LABELS,
)
from lendscope.functions import band_label, checked_digits, digits_ok, nan_to_null, usd_value
from lendscope.operators.broadcast import bounded_broadcast
from lendscope.operators.checks import fail_where
from lendscope.sources.csv_sink import written_report
from lendscope.sources.tables import Tables


#: The amounts of a balance row, and their names in the feed.
AMOUNTS = (("scaled_deposit", "scaledATokenBalance"), ("scaled_debt", "scaledVariableDebt"))


def in_range(df: DataFrame, start: dt.date | None, stop: dt.date | None, col: str = "day") -> DataFrame:
    """Rows with ``col`` in ``[start, stop]``; an open end when None. Pushed to the scan."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    if stop is not None:
        df = df.where(F.col(col) <= F.lit(stop))
    return df


def clean_reserves(reserves: DataFrame) -> DataFrame:
    """One row per day and asset.

    Exact copies count once; two rows for one day and asset that differ in any
    field, the rates included, fail the job. A NaN price becomes NULL. Adds ``liq_threshold`` (basis points / 10^4).
    One aggregate does both: the smallest and the largest row of a key differ
    exactly when the key has two different rows.
    """
    cols = ["liquidity_index", "borrow_index", "price_usd", "liq_threshold_bps"]
    compared = [*cols, *[c for c in ("liquidity_rate", "borrow_rate") if c in reserves.columns]]
    rows = reserves.select(
        "day", "asset", F.struct(*[nan_to_null(F.col(c)).alias(c) if c == "price_usd" else F.col(c) for c in compared]).alias("_r")
    )
    per_key = rows.groupBy("day", "asset").agg(F.min("_r").alias("_lo"), F.max("_r").alias("_hi"))
    same = fail_where(per_key, (~F.col("_lo").eqNullSafe(F.col("_hi")), "conflicting reserve rows for one day and asset"))
    return same.select("day", "asset", *[F.col(f"_hi.{c}").alias(c) for c in cols]).withColumn(
        "liq_threshold", F.col("liq_threshold_bps") * F.lit(BPS)
    )


def parsed_reserves(reserves: DataFrame, start: dt.date | None = None, stop: dt.date | None = None) -> DataFrame:
    """Clean reserves of ``[start, stop]`` with both indices parsed to double.

    Parsing (and checking) the indices here, on one row per day and asset,
    spares the balance rows from doing it once per position.
    """
    res = clean_reserves(in_range(reserves, start, stop))
    return res.select(
        "day",
        "asset",
        checked_digits(F.col("liquidity_index"), "liquidityIndex").alias("_liq_index"),
        checked_digits(F.col("borrow_index"), "variableBorrowIndex").alias("_borrow_index"),
        "price_usd",
        "liq_threshold",
        F.lit(True).alias("_reserve"),
    )


def position_values(
    balances: DataFrame,
    reserves: DataFrame,
    start: dt.date | None = None,
    stop: dt.date | None = None,
    keep_decimals: bool = False,
    on_missing_reserve: str = "fail",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every balance row valued in USD: ``day, user_address, asset, deposit_usd,
    debt_usd, liq_threshold`` (plus ``decimals`` on request).

    Repeated balance rows stay repeated. A balance row without a reserve row
    fails the job (``on_missing_reserve="drop"`` leaves such rows out instead:
    valuing them at zero would silently understate totals). A deposit or debt that is
    NULL or not all digits fails the job, also where only the other is used; a NULL or NaN price gives NULL values.
    ``carry`` names balance columns to keep on each row.
    """
    if on_missing_reserve not in ("fail", "drop"):
        raise ValueError("on_missing_reserve must be 'fail' or 'drop'")
    bal = in_range(balances, start, stop)
    res = bounded_broadcast(parsed_reserves(reserves, start, stop))
    joined = bal.join(res, ["day", "asset"], "left" if on_missing_reserve == "fail" else "inner")
    checked = fail_where(
        joined,
        (F.col("_reserve").isNull(), F.concat(F.lit("balance row without reserve row: "), F.col("asset"))),
        *[(~digits_ok(F.col(c)), F.concat(F.lit(f"{name}: not a digit string: "), F.coalesce(c, F.lit("NULL")))) for c, name in AMOUNTS],
    )
    deposit, debt = (F.col(c).cast("double") for c, _ in AMOUNTS)
    cols = [
        F.col("day"),
        F.col("user_address"),
        F.col("asset"),
        usd_value(deposit, F.col("decimals"), F.col("_liq_index"), F.col("price_usd")).alias("deposit_usd"),
        usd_value(debt, F.col("decimals"), F.col("_borrow_index"), F.col("price_usd")).alias("debt_usd"),
        F.col("liq_threshold"),
    ]
    if keep_decimals:
        cols.insert(3, F.col("decimals"))
    return checked.select(*cols, *[F.col(c) for c in carry])


def symbol_table(symbols: DataFrame) -> DataFrame:
    """``asset, symbol``, one row per asset; a repeated asset fails the job."""
    per_asset = F.count(F.lit(1)).over(Window.partitionBy("asset"))
    checked = symbols.select("asset", "symbol").withColumn(
        "_ok", F.when(per_asset > 1, F.raise_error(F.lit("repeated asset in the symbol table"))).otherwise(F.lit(True))
    )
    return checked.where("_ok").drop("_ok")


def holdings(positions: DataFrame) -> DataFrame:
    """Positions with the repeated rows of an account, day and asset added up:
    totals per account and per asset both follow from it."""
    return positions.groupBy("day", "user_address", "asset", "liq_threshold").agg(
        F.sum("deposit_usd").alias("deposit_usd"), F.sum("debt_usd").alias("debt_usd")
    )


def account_day_sums(positions: DataFrame, emode_threshold: float = EMODE_THRESHOLD) -> DataFrame:
    """Per account and day: totals, row count, and both candidate weighted sums.

    ``reserve_weighted`` is the sum of ``liq_threshold * deposit_usd`` (the
    weighted collateral of a mode-0 account); ``flat_weighted`` the sum of
    ``emode_threshold * deposit_usd`` (any other account). The e-mode of an
    account is fixed for a day, so choosing between them after the aggregate
    equals choosing per row, and the rows never need the e-mode join.
    """
    zero = F.lit(0.0)
    return positions.groupBy("day", "user_address").agg(
        F.coalesce(F.sum("deposit_usd"), zero).alias("deposit_usd"),
        F.coalesce(F.sum("debt_usd"), zero).alias("debt_usd"),
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(F.col("liq_threshold") * F.col("deposit_usd")), zero).alias("reserve_weighted"),
        F.coalesce(F.sum(F.lit(emode_threshold) * F.col("deposit_usd")), zero).alias("flat_weighted"),
        F.sum(F.when(F.col("liq_threshold").isNull(), 1).otherwise(0)).alias("null_threshold_rows"),
    )


def user_totals(positions: DataFrame) -> DataFrame:
    """``day, user_address, deposit_usd, debt_usd, positions`` per account and day.

    NULL values add 0; repeated and all-zero rows count in ``positions``.
    """
    return account_day_sums(positions).select("day", "user_address", "deposit_usd", "debt_usd", "positions")


def depositors(totals: DataFrame, floor: float = DEPOSITOR_FLOOR_USD) -> DataFrame:
    """Account-days with total deposit strictly above ``floor``."""
    return totals.where(F.col("deposit_usd") > F.lit(floor))


def size_bands(depositor_totals: DataFrame) -> DataFrame:
    """Adds ``deposit_category`` and ``debt_category`` (the same size bands)."""
    return depositor_totals.select(
        "day",
        "user_address",
        "deposit_usd",
        "debt_usd",
        band_label(F.col("deposit_usd"), SIZE_EDGES, SIZE_LABELS).alias("deposit_category"),
        band_label(F.col("debt_usd"), SIZE_EDGES, SIZE_LABELS).alias("debt_category"),
    )


def band_counts_over_time(banded: DataFrame, category: str) -> DataFrame:
    """``category, count, day``: depositors per day and band; empty bands omitted."""
    return banded.groupBy("day", category).agg(F.count(F.lit(1)).alias("count")).select(category, "count", "day")


def positions_with_totals(positions: DataFrame) -> DataFrame:
    """Each position row with its account-day totals ``total_deposit_usd``, ``total_debt_usd``."""
    account_day = Window.partitionBy("day", "user_address")
    total = lambda col: F.coalesce(F.sum(col).over(account_day), F.lit(0.0))
    return positions.select(
        "day", "user_address", "asset", "deposit_usd", "debt_usd",
        total("deposit_usd").alias("total_deposit_usd"), total("debt_usd").alias("total_debt_usd"),
    )


def borrower_positions(positions: DataFrame, floor: float = BORROWER_FLOOR_USD) -> DataFrame:
    """All rows of account-days whose total debt is strictly above ``floor``."""
    return positions_with_totals(positions).where(F.col("total_debt_usd") > F.lit(floor))


def depositor_positions(positions: DataFrame, floor: float = DEPOSITOR_FLOOR_USD) -> DataFrame:
    """All rows of account-days whose total deposit is strictly above ``floor``."""
    return positions_with_totals(positions).where(F.col("total_deposit_usd") > F.lit(floor))


def collateral_ratios(borrower_rows: DataFrame) -> DataFrame:
    """Each borrower row's share of the account's total deposit that day."""
    ratio = F.when(F.col("total_deposit_usd") == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("deposit_usd"), F.col("total_deposit_usd"))
    )
    return borrower_rows.select("day", "user_address", "asset", "debt_usd", ratio.alias("collateral_ratio"))


# ---------------------------------------------------------------- queries


def _positions(spark: SparkSession, root: str, start=None, stop=None) -> DataFrame:
    t = Tables.at(spark, root)
    return position_values(t.balances, t.reserves, start, stop)


def position_usd_values_query(spark: SparkSession, root: str) -> DataFrame:
    return _positions(spark, root)


def user_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return user_totals(_positions(spark, root))


def depositors_query(spark: SparkSession, root: str) -> DataFrame:
    return depositors(user_totals(_positions(spark, root))).select("day", "user_address", "deposit_usd", "debt_usd")


def size_bands_query(spark: SparkSession, root: str) -> DataFrame:
    return size_bands(depositors(user_totals(_positions(spark, root))))


def deposit_bands_over_time(positions: DataFrame, start=DEFAULT_START, stop=DEFAULT_STOP) -> DataFrame:
    """Per day in ``[start, stop]``, depositors counted by deposit size band."""
    banded = size_bands(depositors(user_totals(in_range(positions, start, stop))))
    return band_counts_over_time(banded, "deposit_category")


def debt_bands_over_time(positions: DataFrame, start=DEFAULT_START, stop=DEFAULT_STOP) -> DataFrame:
    """Per day in ``[start, stop]``, the same depositors counted by debt size band."""
    banded = size_bands(depositors(user_totals(in_range(positions, start, stop))))
    return band_counts_over_time(banded, "debt_category")


def deposit_bands_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    report = deposit_bands_over_time(_positions(spark, root, DEFAULT_START, DEFAULT_STOP))
    return written_report(report, "deposits_repartition_over_time")


def debt_bands_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    return written_report(debt_bands_over_time(_positions(spark, root, DEFAULT_START, DEFAULT_STOP)), "debt_repartition_over_time")


def borrower_positions_query(spark: SparkSession, root: str) -> DataFrame:
    return borrower_positions(_positions(spark, root))


def depositor_positions_query(spark: SparkSession, root: str) -> DataFrame:
    return depositor_positions(_positions(spark, root))


def collateral_ratios_query(spark: SparkSession, root: str) -> DataFrame:
    return collateral_ratios(borrower_positions(_positions(spark, root)))
