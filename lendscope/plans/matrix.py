"""Collateral-to-debt matrices: which collateral assets back which debts.

Each borrower's debt in asset B is split over its collateral assets A in
proportion to the USD deposited in each (``collateral_ratio``), giving
contributions to the cell ``(A, B)``. Cells are summed per day (or per day and
deposit decile) and laid on a dense grid of every ordered pair of assets
listed that day, so untouched cells read 0.

A contribution is undefined for a borrower with zero total deposit or a row
with a NULL value. By default such a contribution blanks its cell (NULL); the
``skip`` variant leaves it out instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.config import BORROWER_FLOOR_USD, DECILE_STEPS, DEFAULT_SNAPSHOT_DAY, DEFAULT_START, DEFAULT_STOP
from lendscope.functions import pair_label
from lendscope.operators.attribution import item_sums, pair_contributions
from lendscope.operators.broadcast import bounded_broadcast
from lendscope.plans.deciles import position_weighted_deciles
from lendscope.plans.positions import clean_reserves, depositors, in_range, position_values, symbol_table
from lendscope.session import reusable
from lendscope.sources.csv_sink import written_report
from lendscope.sources.tables import Tables

ACCOUNT_DAY = ["day", "user_address"]


def asset_pair_grid(reserves: DataFrame, symbols: DataFrame, start: dt.date | None, stop: dt.date | None) -> DataFrame:
    """``day, asset_from, asset_to, symbol_from, symbol_to, category`` for every
    ordered pair of assets with a reserve row that day, diagonal included."""
    listed = clean_reserves(in_range(reserves, start, stop)).select("day", "asset").distinct()
    grid = listed.select("day", F.col("asset").alias("asset_from")).join(
        listed.select("day", F.col("asset").alias("asset_to")), "day"
    )
    sym = bounded_broadcast(symbol_table(symbols))
    labelled = grid.join(
        sym.select(F.col("asset").alias("asset_from"), F.col("symbol").alias("symbol_from")), "asset_from", "left"
    ).join(sym.select(F.col("asset").alias("asset_to"), F.col("symbol").alias("symbol_to")), "asset_to", "left")
    return labelled.select(
        "day", "asset_from", "asset_to", "symbol_from", "symbol_to", pair_label(F.col("symbol_from"), F.col("symbol_to")).alias("category")
    )


def account_items(positions: DataFrame) -> DataFrame:
    """Per account-day and asset: summed deposit and debt, NULL flags, rows and account totals."""
    return item_sums(positions, ACCOUNT_DAY, "asset", "deposit_usd", "debt_usd")


def borrower_items(positions: DataFrame, floor: float = BORROWER_FLOOR_USD) -> DataFrame:
    """The account items of borrowers."""
    return account_items(positions).where(F.col("_atotal") > F.lit(floor))


def debt_attribution(positions: DataFrame) -> DataFrame:
    """``day, user_address, asset_from, asset_to, amount`` per borrower-day and asset pair."""
    pairs = pair_contributions(borrower_items(positions), ACCOUNT_DAY, "asset", "asset_from", "asset_to")
    return pairs.select("day", "user_address", "asset_from", "asset_to", "amount")


def _cells(pairs: DataFrame, keys: list[str]) -> DataFrame:
    return pairs.groupBy(*keys, "asset_from", "asset_to").agg(
        F.sum("amount_known").alias("_known"), F.max("amount_is_null").alias("_any_null")
    )


def _dense(grid: DataFrame, cells: DataFrame, keys: list[str], skip: bool) -> DataFrame:
    m = grid.join(cells, [*keys, "asset_from", "asset_to"], "left")
    known = F.coalesce(F.col("_known"), F.lit(0.0))
    debt = known if skip else F.when(F.col("_any_null"), F.lit(None).cast("double")).otherwise(known)
    m = m.withColumn("debt", debt)
    total = F.sum("debt").over(Window.partitionBy(*keys))
    ratio = F.when(F.col("debt").isNull() | (total == 0), F.lit(None).cast("double")).otherwise(F.try_divide(F.col("debt"), total))
    return m.withColumn("debt_ratio", ratio)


def collateral_debt_matrix(
    positions: DataFrame,
    reserves: DataFrame,
    symbols: DataFrame,
    start: dt.date | None = DEFAULT_START,
    stop: dt.date | None = DEFAULT_STOP,
    skip: bool = False,
) -> DataFrame:
    """Daily dense matrix: ``asset_from, asset_to, symbol_from, symbol_to, debt, day, debt_ratio, category``."""
    rows = in_range(positions, start, stop)
    pairs = pair_contributions(borrower_items(rows), ACCOUNT_DAY, "asset", "asset_from", "asset_to")
    dense = _dense(asset_pair_grid(reserves, symbols, start, stop), _cells(pairs, ["day"]), ["day"], skip)
    return dense.select("asset_from", "asset_to", "symbol_from", "symbol_to", "debt", "day", "debt_ratio", "category")


def collateral_debt_matrix_by_decile(
    positions: DataFrame,
    reserves: DataFrame,
    symbols: DataFrame,
    start: dt.date | None,
    stop: dt.date | None,
) -> DataFrame:
    """Per day and row-weighted deposit decile: ``day, decile, asset_from, asset_to,
    symbol_from, symbol_to, debt, debt_ratio, category``.

    Only depositors take part, each with all its rows; among them borrowers
    contribute. Sums per account, day and asset are checkpointed once and feed both
    the row-weighted deciles and the attribution.
    """
    items = reusable(account_items(in_range(positions, start, stop)))
    totals = items.groupBy(*ACCOUNT_DAY).agg(F.max("_wtotal").alias("deposit_usd"), F.sum("_rows").alias("positions"))
    # The deciles read the totals several times.
    deciles = position_weighted_deciles(reusable(depositors(totals))).select("day", "user_address", "decile")
    items = items.where(F.col("_atotal") > F.lit(BORROWER_FLOOR_USD)).join(deciles, ACCOUNT_DAY)
    pairs = pair_contributions(items, [*ACCOUNT_DAY, "decile"], "asset", "asset_from", "asset_to")
    grid = asset_pair_grid(reserves, symbols, start, stop).withColumn(
        "decile", F.explode(F.sequence(F.lit(1), F.lit(DECILE_STEPS)))
    )
    dense = _dense(grid, _cells(pairs, ["day", "decile"]), ["day", "decile"], skip=False)
    return dense.select(
        "day", "decile", "asset_from", "asset_to", "symbol_from", "symbol_to", "debt", "debt_ratio", "category"
    )


# ---------------------------------------------------------------- queries


def _inputs(spark: SparkSession, root: str, start, stop):
    t = Tables.at(spark, root)
    return position_values(t.balances, t.reserves, start, stop), t.reserves, t.symbols


def debt_attribution_query(spark: SparkSession, root: str) -> DataFrame:
    positions, _, _ = _inputs(spark, root, DEFAULT_START, DEFAULT_STOP)
    return debt_attribution(positions)


def asset_pair_grid_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return asset_pair_grid(t.reserves, t.symbols, DEFAULT_START, DEFAULT_STOP)


def collateral_debt_matrix_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    return written_report(collateral_debt_matrix(*_inputs(spark, root, DEFAULT_START, DEFAULT_STOP)), "ata_rep_over_time")


def collateral_debt_matrix_over_time_skip_query(spark: SparkSession, root: str) -> DataFrame:
    return collateral_debt_matrix(*_inputs(spark, root, DEFAULT_START, DEFAULT_STOP), skip=True)


def collateral_debt_matrix_by_decile_query(spark: SparkSession, root: str) -> DataFrame:
    day = DEFAULT_SNAPSHOT_DAY
    m = collateral_debt_matrix_by_decile(*_inputs(spark, root, day, day), day, day)
    m = m.select("asset_from", "asset_to", "symbol_from", "symbol_to", "debt", "decile", "debt_ratio", "category")
    return written_report(m, "ata_rep_per_decile")


def collateral_debt_matrix_by_decile_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    return collateral_debt_matrix_by_decile(*_inputs(spark, root, DEFAULT_START, DEFAULT_STOP), DEFAULT_START, DEFAULT_STOP)
