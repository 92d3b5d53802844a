"""Stored tables kept current by daily runs: valued positions, the health-band
report, e-mode state and per-day event counts.

Day-partitioned tables are written with dynamic partition overwrite, so a run
replaces exactly the days it writes and a rerun never appends. Every run of a
day writes that day's partition, with a marker row when the day has no data,
so stale rows of an earlier run cannot survive. A failed job commits nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import DEFAULT_START, DEFAULT_STOP, LOOKBACK_DAYS
from lendscope.plans.activity import counted_actions
from lendscope.plans.emode import ORDER, counted_rows
from lendscope.plans.health import health_bands_over_time, health_factors, weighted_totals
from lendscope.plans.positions import in_range, position_values
from lendscope.operators.latest import latest_per_key
from lendscope.session import work_folder
from lendscope.sources.tables import Tables


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stored_days(spark: SparkSession, path: str) -> set[dt.date]:
    """Days present in a day-partitioned table (a list bounded by the date range)."""
    table = read_if_exists(spark, path)
    if table is None:
        return set()
    return {r[0] for r in table.select("day").distinct().collect()}


def replace_days(df: DataFrame, path: str, partition_cols: Iterable[str] = ("day",)) -> None:
    """Overwrite only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _chunks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    return [days[i : i + size] for i in range(0, len(days), size)]


# ------------------------------------------------------------ valued positions


def store_position_values(
    spark: SparkSession,
    balances: DataFrame,
    reserves: DataFrame,
    path: str,
    start: dt.date | None = None,
    stop: dt.date | None = None,
    days_per_job: int = 7,
    resume: bool = False,
) -> DataFrame:
    """Value the balance days of ``[start, stop]`` and land them partitioned by
    day; return the stored rows of the range.

    Stored days are valued anew, so corrected balances and prices show; a day
    that has lost all its balances is emptied. With ``resume``, only days not yet
    stored are valued: days are written in order, ``days_per_job`` per job, so a
    stopped run goes on from the first missing day. A day that fails valuation (missing
    reserve or bad amount) fails its job, which writes nothing.
    """
    wanted = {r[0] for r in in_range(balances, start, stop).select("day").distinct().collect()}
    have = {d for d in stored_days(spark, path) if (start is None or d >= start) and (stop is None or d <= stop)}
    for chunk in _chunks(sorted(wanted - have if resume else wanted | have), days_per_job):
        rows = position_values(balances.where(F.col("day").isin(chunk)), reserves, min(chunk), max(chunk), keep_decimals=True)
        marker = spark.createDataFrame([(d,) for d in chunk], "day date")
        replace_days(rows.unionByName(marker, allowMissingColumns=True), path)
    return read_stored_positions(spark, path, start, stop)


def read_stored_positions(spark: SparkSession, path: str, start=None, stop=None) -> DataFrame:
    stored = in_range(spark.read.parquet(path), start, stop).where(F.col("user_address").isNotNull())
    return stored.select("day", "user_address", "asset", "decimals", "deposit_usd", "debt_usd", "liq_threshold")


# ------------------------------------------------------------ health-band report


def upsert_health_bands(
    spark: SparkSession,
    balances: DataFrame,
    reserves: DataFrame,
    emode: DataFrame,
    days: Iterable[dt.date],
    path: str,
    history_start: dt.date | None = DEFAULT_START,
) -> None:
    """Replace the stored health-band rows of each of ``days`` with fresh ones.

    Days are independent: each day's health factors use that day's balances
    and the e-mode files from ``history_start`` to that day.
    """
    days = sorted(set(days))
    if not days:
        return
    first, last = days[0], days[-1]
    positions = position_values(balances.where(F.col("day").isin(days)), reserves, first, last)
    bands = health_bands_over_time(health_factors(weighted_totals(positions, emode, first, last, history_start)))
    marker = spark.createDataFrame([(d,) for d in days], "day date").select(
        F.lit(None).cast("string").alias("category"),
        F.lit(0).cast("long").alias("quantity"),
        F.col("day"),
        F.lit(None).cast("double").alias("hf_ratio"),
    )
    replace_days(bands.unionByName(marker), path)


def read_health_bands(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("category").isNotNull()).select("category", "quantity", "day", "hf_ratio")


# ------------------------------------------------------------ e-mode state


def merge_emode_state(spark: SparkSession, emode: DataFrame, root: str, through: dt.date) -> dt.date | None:
    """Fold the e-mode files after the last merged day, up to ``through``, into
    the stored state. Returns the last merged day.

    Each merge writes a new version ``root/versions/merged_through=<day>`` holding
    one row per account, and then names it in ``root/finished``; the latest
    version named there is the state, so a version that a stopped run left half
    written is never read, and is written anew. Taking the maximum is
    associative, so merging several days at once equals merging them one by
    one, and rerunning a merged day changes nothing.
    """
    last = _last_finished(spark, root)
    state = None if last is None else read_emode_state(spark, root)
    if last is not None and last >= through:
        return last
    lower = None if last is None else last + dt.timedelta(days=1)
    new_rows = counted_rows(emode, lower, through)
    has_new = new_rows.limit(1).count() > 0
    if not has_new and last is not None:
        return last
    combined = new_rows if state is None else new_rows.unionByName(state.select(*new_rows.columns))
    merged = latest_per_key(combined, "user_address", ORDER, []).select("user_address", "snapshot_block", "day", "emode")
    merged.write.mode("overwrite").parquet(_version_path(root, through))
    spark.createDataFrame([(through,)], "merged_through date").coalesce(1).write.mode("append").parquet(f"{root}/finished")
    return through


def _version_path(root: str, through: dt.date) -> str:
    return f"{root}/versions/merged_through={through.isoformat()}"


def _last_finished(spark: SparkSession, root: str) -> dt.date | None:
    finished = read_if_exists(spark, f"{root}/finished")
    return None if finished is None else finished.select(F.max("merged_through")).first()[0]


def read_emode_state(spark: SparkSession, root: str) -> DataFrame:
    last = _last_finished(spark, root)
    if last is None:
        raise ValueError(f"no finished e-mode state in {root}")
    return spark.read.parquet(_version_path(root, last)).select("user_address", "snapshot_block", "day", "emode")


# ------------------------------------------------------------ event counts


def merge_event_counts(spark: SparkSession, events: DataFrame, days: Iterable[dt.date], path: str) -> None:
    """Replace the stored per-actor counts of each of ``days``."""
    days = sorted(set(days))
    if not days:
        return
    rows = counted_actions(events.where(F.col("day").isin(days)), days[0], days[-1])
    counts = rows.groupBy(F.col("actor").alias("user_address"), "day").agg(F.count(F.lit(1)).alias("count"))
    marker = spark.createDataFrame([(d,) for d in days], "day date").select(
        F.lit(None).cast("string").alias("user_address"), F.col("day"), F.lit(0).cast("long").alias("count")
    )
    replace_days(counts.unionByName(marker), path)


def read_window_counts(spark: SparkSession, path: str, stop: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    stored = in_range(spark.read.parquet(path), stop - dt.timedelta(days=lookback_days), stop)
    return stored.where(F.col("user_address").isNotNull()).groupBy("user_address").agg(F.sum("count").alias("count"))


# ---------------------------------------------------------------- queries


def position_values_store_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return store_position_values(spark, t.balances, t.reserves, f"{work_folder(spark, 'position_values')}/valued")


def health_bands_daily_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    """Upserts every day of the default range a week at a time, reruns the
    first week, and returns the stored report."""
    t = Tables.at(spark, root)
    path = f"{work_folder(spark, 'health_bands_upsert')}/report"
    weeks = _chunks(_days_between(DEFAULT_START, DEFAULT_STOP), 7)
    for week in weeks + weeks[:1]:
        upsert_health_bands(spark, t.balances, t.reserves, t.emode, week, path)
    return read_health_bands(spark, path)


def emode_state_merge_query(spark: SparkSession, root: str) -> DataFrame:
    """Folds the e-mode files into the stored state a month at a time, from the
    earliest file to the default cutoff, with one repeated run."""
    t = Tables.at(spark, root)
    path = f"{work_folder(spark, 'emode_state')}/state"
    first = t.emode.select(F.min("day")).first()[0]
    if first is None:
        first = DEFAULT_STOP
    cut = first
    while cut < DEFAULT_STOP:
        merge_emode_state(spark, t.emode, path, cut)
        cut = min(cut + dt.timedelta(days=30), DEFAULT_STOP)
    merge_emode_state(spark, t.emode, path, DEFAULT_STOP)
    merge_emode_state(spark, t.emode, path, DEFAULT_STOP)
    return read_emode_state(spark, path)


def interaction_count_merge_query(spark: SparkSession, root: str) -> DataFrame:
    """Merges every feed day of the trailing window a month at a time, reruns
    the last month, and returns the window counts from the store."""
    t = Tables.at(spark, root)
    path = f"{work_folder(spark, 'event_counts')}/counts"
    days = _days_between(DEFAULT_STOP - dt.timedelta(days=LOOKBACK_DAYS), DEFAULT_STOP)
    months = _chunks(days, 31)
    for month in months + months[-1:]:
        merge_event_counts(spark, t.events, month, path)
    return read_window_counts(spark, path, DEFAULT_STOP)
