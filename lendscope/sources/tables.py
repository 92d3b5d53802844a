"""Typed access to the five input tables.

Every table is one Parquet dataset named after it under a root folder. Raw feed
names are renamed to the engine's snake_case names here, once, and only the
columns the analytics use are selected, so scans read no other column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def balances_from_raw(raw: DataFrame) -> DataFrame:
    """``day, user_address, asset, decimals, scaled_deposit, scaled_debt``."""
    return raw.select(
        F.col("day"),
        F.col("user_address"),
        F.col("underlyingAsset").alias("asset"),
        F.col("decimals").cast("int").alias("decimals"),
        F.col("scaledATokenBalance").alias("scaled_deposit"),
        F.col("scaledVariableDebt").alias("scaled_debt"),
    )


def reserves_from_raw(raw: DataFrame) -> DataFrame:
    """``day, asset, liquidity_index, borrow_index, price_usd, liq_threshold_bps,
    liquidity_rate, borrow_rate``."""
    return raw.select(
        F.col("day"),
        F.col("underlyingAsset").alias("asset"),
        F.col("liquidityIndex").alias("liquidity_index"),
        F.col("variableBorrowIndex").alias("borrow_index"),
        F.col("liquidityRate").alias("liquidity_rate"),
        F.col("variableBorrowRate").alias("borrow_rate"),
        F.col("underlyingTokenPriceUSD").cast("double").alias("price_usd"),
        F.col("reserveLiquidationThreshold").cast("int").alias("liq_threshold_bps"),
    )


def symbols_from_raw(raw: DataFrame) -> DataFrame:
    """``asset, symbol``."""
    return raw.select(F.col("underlyingAsset").alias("asset"), F.col("symbol"))


def emode_from_raw(raw: DataFrame) -> DataFrame:
    """``day, user_address, snapshot_block, emode``; ``day`` is the file's day."""
    return raw.select(
        F.col("day"),
        F.col("active_user_address").alias("user_address"),
        F.col("snapshot_block").cast("bigint").alias("snapshot_block"),
        F.col("emode").cast("int").alias("emode"),
    )


def events_from_raw(raw: DataFrame) -> DataFrame:
    """``day, action, reserve, caller, on_behalf_of, amount, transactionHash, logIndex, block_ts``."""
    return raw.select(
        F.col("day"),
        F.col("action"),
        F.col("reserve"),
        F.col("user").alias("caller"),
        F.col("onBehalfOf").alias("on_behalf_of"),
        F.col("amount"),
        F.col("transactionHash"),
        F.col("logIndex"),
        F.col("blockTimestamp").alias("block_ts"),
    )


@dataclass(frozen=True)
class Tables:
    """The input tables of one root folder, renamed to engine columns."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @property
    def balances(self) -> DataFrame:
        return balances_from_raw(self.raw("user_balances"))

    @property
    def reserves(self) -> DataFrame:
        return reserves_from_raw(self.raw("reserve_snapshots"))

    @property
    def symbols(self) -> DataFrame:
        return symbols_from_raw(self.raw("reserve_symbols"))

    @property
    def emode(self) -> DataFrame:
        return emode_from_raw(self.raw("emode_snapshots"))

    @property
    def events(self) -> DataFrame:
        return events_from_raw(self.raw("protocol_events"))
