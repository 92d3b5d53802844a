"""Landing the raw daily feeds as typed, day-partitioned tables.

Each landing job takes the raw feed as a DataFrame (read with a declared
schema: Parquet, multi-line JSON or header CSV, see the ``read_*`` helpers),
checks every record, writes good records to the landed table and bad ones,
with a reason, to a quarantine table. Both are partitioned by day and written
with dynamic partition overwrite. Days that the caller names are always landed
anew and replace what was stored, also where no good or no bad row is left; without
named days, a run takes those that are not stored yet. A marker row keeps the
partition of a day that has no rows; the readers leave it out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lendscope.functions import digits_ok
from lendscope.plans.store import replace_days, stored_days

BALANCE_FEED_SCHEMA = StructType(
    [
        StructField("user_address", StringType()),
        StructField("underlyingAsset", StringType()),
        StructField("decimals", IntegerType()),
        StructField("scaledATokenBalance", StringType()),
        StructField("scaledVariableDebt", StringType()),
    ]
)

RESERVE_FEED_SCHEMA = StructType(
    [
        StructField("underlyingAsset", StringType()),
        StructField("liquidityIndex", StringType()),
        StructField("variableBorrowIndex", StringType()),
        StructField("liquidityRate", StringType()),
        StructField("variableBorrowRate", StringType()),
        StructField("underlyingTokenPriceUSD", DoubleType()),
        StructField("reserveLiquidationThreshold", IntegerType()),
    ]
)

EVENT_FEED_SCHEMA = StructType(
    [
        StructField("reserve", StringType()),
        StructField("user", StringType()),
        StructField("onBehalfOf", StringType()),
        StructField("amount", StringType()),
        StructField("transactionHash", StringType()),
        StructField("logIndex", IntegerType()),
        StructField("blockNumber", LongType()),
        StructField("blockTimestamp", TimestampNTZType()),
    ]
)

#: Shares of a day that different tasks may write.
SLICES = 16

EVENT_ACTIONS = ("supply", "withdraw", "borrow", "repay", "liquidation_call", "flash_loan")


def read_json_feed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """A feed landed as ``root/day=YYYY-MM-DD/*.json`` (one JSON array per file).

    Big integers are declared as strings, which keeps every digit.
    """
    full = StructType(schema.fields + [StructField("day", DateType())])
    return spark.read.schema(full).option("multiLine", True).json(root)


def read_event_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Event feeds landed as ``root/action=<kind>/day=YYYY-MM-DD/*.json``, read
    with one superset schema: fields a kind lacks are NULL."""
    full = StructType(EVENT_FEED_SCHEMA.fields + [StructField("action", StringType()), StructField("day", DateType())])
    return spark.read.schema(full).option("multiLine", True).json(root)


def read_symbol_csv(spark: SparkSession, path: str) -> DataFrame:
    """The reserve list CSV with a header; columns are taken by name."""
    return spark.read.option("header", True).csv(path)


def read_emode_csv_files(spark: SparkSession, root: str, file_name: str = "active_users_emodes.csv") -> DataFrame:
    """Daily header CSV files under ``root/users_balances_snapshot_date=YYYY-MM-DD/``.

    Columns are taken by header name, never by position.
    """
    raw = spark.read.option("header", True).option("pathGlobFilter", file_name).csv(root)
    return raw.select(
        F.col("users_balances_snapshot_date").cast("date").alias("day"),
        F.col("active_user_address"),
        F.col("snapshot_block").cast("bigint").alias("snapshot_block"),
        F.col("emode").cast("int").alias("emode"),
    )


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _pending_days(spark: SparkSession, feed: DataFrame, landed_path: str, days: Iterable[dt.date] | None) -> list[dt.date]:
    if days is not None:
        return sorted(set(days))
    found = {r[0] for r in feed.select("day").distinct().collect()} - {None}
    return sorted(found - stored_days(spark, landed_path))


def with_markers(rows: DataFrame, days: list[dt.date], actions: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with a marker row for each day (and action), so that all their
    partitions are written."""
    spark = rows.sparkSession
    if actions:
        marks = spark.createDataFrame([(d, a) for d in days for a in actions], "day date, action string")
    else:
        marks = spark.createDataFrame([(d,) for d in days], "day date")
    marked = rows.withColumn("_marker", F.lit(False))
    return marked.unionByName(marks.withColumn("_marker", F.lit(True)), allowMissingColumns=True)


def spread(rows: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """``rows`` dealt to the writing tasks by partition and ``SLICES`` shares of each.

    Spark sorts what a task writes by partition. A task that reads a well compressed
    feed holds many millions of rows; after this, each sorts a small part of a few days.
    """
    share = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in partition_cols]), F.lit(SLICES))
    return rows.repartition(*partition_cols, share)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a landed or quarantine table."""
    return spark.read.parquet(path).where(~F.col("_marker")).drop("_marker")


def _land(
    spark: SparkSession,
    feed: DataFrame,
    reason: Column,
    good_cols: list[Column],
    landed_path: str,
    quarantine_path: str,
    days: Iterable[dt.date] | None,
    days_per_job: int,
    partition_cols: tuple[str, ...] = ("day",),
    prepare_good=None,
) -> None:
    pending = _pending_days(spark, feed, landed_path, days)
    for i in range(0, len(pending), days_per_job):
        chunk = pending[i : i + days_per_job]
        part = feed.where(F.col("day").isin(chunk)).withColumn("_reason", reason)
        bad = part.where(F.col("_reason").isNotNull())
        bad = bad.select(*[c for c in feed.columns], F.col("_reason").alias("reason"))
        replace_days(with_markers(bad, chunk), quarantine_path)
        good = part.where(F.col("_reason").isNull()).select(*good_cols)
        if prepare_good is not None:
            good = prepare_good(good, chunk)
        marked = with_markers(good, chunk, EVENT_ACTIONS if "action" in partition_cols else ())
        replace_days(spread(marked, partition_cols), landed_path, partition_cols)


def ingest_balance_feed(
    spark: SparkSession,
    feed: DataFrame,
    landed_path: str,
    quarantine_path: str,
    days: Iterable[dt.date] | None = None,
    days_per_job: int = 31,
) -> DataFrame:
    """Land balance records; bad ones (missing keys, negative decimals, amounts
    that are not digit strings) go to quarantine. Repeated records stay."""
    reason = _first_reason(
        (F.col("user_address").isNull(), "null user_address"),
        (F.col("underlyingAsset").isNull(), "null underlyingAsset"),
        (F.col("decimals").isNull(), "null decimals"),
        (F.col("decimals") < 0, "negative decimals"),
        (~F.coalesce(digits_ok(F.col("scaledATokenBalance")), F.lit(False)), "scaledATokenBalance not a digit string"),
        (~F.coalesce(digits_ok(F.col("scaledVariableDebt")), F.lit(False)), "scaledVariableDebt not a digit string"),
    )
    cols = [
        F.col("user_address"),
        F.col("underlyingAsset").alias("asset"),
        F.col("decimals").cast("int").alias("decimals"),
        F.col("scaledATokenBalance").alias("scaled_deposit"),
        F.col("scaledVariableDebt").alias("scaled_debt"),
        F.col("day"),
    ]
    typed = feed.select("day", *[F.col(f.name).cast(f.dataType) for f in BALANCE_FEED_SCHEMA.fields])
    _land(spark, typed, reason, cols, landed_path, quarantine_path, days, days_per_job)
    return read_landed(spark, landed_path).select("day", "user_address", "asset", "decimals", "scaled_deposit", "scaled_debt")


def ingest_reserve_feed(
    spark: SparkSession,
    feed: DataFrame,
    landed_path: str,
    quarantine_path: str,
    days: Iterable[dt.date] | None = None,
    days_per_job: int = 31,
) -> DataFrame:
    """Land reserves with one row per day and asset: exact repeats land once, two
    rows for one day and asset that differ in any field fail the job, NaN prices become
    NULL, and rows whose index is not a digit string are set aside."""
    price = F.col("underlyingTokenPriceUSD")
    typed = feed.select("day", *[F.col(f.name).cast(f.dataType) for f in RESERVE_FEED_SCHEMA.fields]).withColumn(
        "underlyingTokenPriceUSD", F.when(F.isnan(price), F.lit(None).cast("double")).otherwise(price)
    )
    reason = _first_reason(
        (F.col("underlyingAsset").isNull(), "null underlyingAsset"),
        (~F.coalesce(digits_ok(F.col("liquidityIndex")), F.lit(False)), "liquidityIndex not a digit string"),
        (~F.coalesce(digits_ok(F.col("variableBorrowIndex")), F.lit(False)), "variableBorrowIndex not a digit string"),
    )
    cols = [
        F.col("underlyingAsset").alias("asset"),
        F.col("liquidityIndex").alias("liquidity_index"),
        F.col("variableBorrowIndex").alias("borrow_index"),
        F.col("underlyingTokenPriceUSD").alias("price_usd"),
        F.col("reserveLiquidationThreshold").alias("liq_threshold_bps"),
        F.col("day"),
        "liquidityRate",
        "variableBorrowRate",
    ]

    def one_per_key(good: DataFrame, _days) -> DataFrame:
        distinct = good.distinct()
        versions = F.count(F.lit(1)).over(Window.partitionBy("day", "asset"))
        return (
            distinct.withColumn(
                "_ok", F.when(versions > 1, F.raise_error(F.lit("conflicting reserve rows for one day and asset"))).otherwise(F.lit(True))
            )
            .where("_ok")
            .drop("_ok", "liquidityRate", "variableBorrowRate")
        )

    _land(spark, typed, reason, cols, landed_path, quarantine_path, days, days_per_job, prepare_good=one_per_key)
    return read_landed(spark, landed_path).select(
        "day", "asset", "liquidity_index", "borrow_index", "price_usd", "liq_threshold_bps"
    )


def ingest_emode_files(
    spark: SparkSession,
    files: DataFrame,
    landed_path: str,
    quarantine_path: str,
    days: Iterable[dt.date] | None = None,
    days_per_job: int = 31,
) -> DataFrame:
    """Land e-mode observations keyed by file day; rows without an account or
    block are set aside, exact repeats land once."""
    typed = files.select(
        "day",
        F.col("active_user_address").cast("string"),
        F.col("snapshot_block").cast("bigint"),
        F.col("emode").cast("int"),
    )
    reason = _first_reason(
        (F.col("active_user_address").isNull(), "null active_user_address"),
        (F.col("snapshot_block").isNull(), "null snapshot_block"),
    )
    cols = [F.col("active_user_address").alias("user_address"), "snapshot_block", "emode", "day"]
    _land(
        spark, typed, reason, cols, landed_path, quarantine_path, days, days_per_job, prepare_good=lambda g, _d: g.distinct()
    )
    return read_landed(spark, landed_path).select("day", "user_address", "snapshot_block", "emode")


def ingest_event_feed(
    spark: SparkSession,
    feed: DataFrame,
    landed_path: str,
    quarantine_path: str,
    days: Iterable[dt.date] | None = None,
    days_per_job: int = 62,
) -> DataFrame:
    """Land all event kinds, partitioned by day and action; repeats stay.

    A day's run writes every known action of that day (an empty one as a
    marker row), so a rerun replaces all of the day's partitions.
    """
    typed = feed.select("day", "action", *[F.col(f.name).cast(f.dataType) for f in EVENT_FEED_SCHEMA.fields])
    reason = _first_reason((F.col("action").isNull(), "null action"))
    cols = [
        F.col("user").alias("caller"),
        F.col("onBehalfOf").alias("on_behalf_of"),
        "transactionHash",
        "logIndex",
        "day",
        "action",
    ]

    _land(
        spark, typed, reason, cols, landed_path, quarantine_path, days, days_per_job,
        partition_cols=("day", "action"),
    )
    return read_landed_events(spark, landed_path)


def read_landed_events(spark: SparkSession, landed_path: str) -> DataFrame:
    return read_landed(spark, landed_path).select("day", "action", "caller", "on_behalf_of", "transactionHash", "logIndex")


def load_symbol_table(raw: DataFrame) -> DataFrame:
    """``asset, symbol`` from the symbol list; other columns are dropped and a
    repeated asset fails the job. Symbols are kept exactly."""
    per_asset = F.count(F.lit(1)).over(Window.partitionBy("underlyingAsset"))
    checked = raw.select(
        F.col("underlyingAsset").alias("asset"),
        F.col("symbol"),
        F.when(per_asset > 1, F.raise_error(F.lit("repeated asset in the symbol list"))).otherwise(F.lit(True)).alias("_ok"),
    )
    return checked.where("_ok").drop("_ok")
