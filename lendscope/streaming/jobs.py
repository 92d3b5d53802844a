"""Streaming jobs: running event counts, e-mode state, event counts by block
day with late data, and per-day health bands as snapshots arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.config import COUNTED_ACTIONS, DEFAULT_START
from lendscope.functions import event_actor
from lendscope.operators.latest import latest_per_key
from lendscope.plans.emode import ORDER
from lendscope.plans.health import health_bands_over_time, health_factors, weighted_totals
from lendscope.plans.positions import position_values
from lendscope.plans.store import read_if_exists, replace_days
from lendscope.sources.ingest import spread
from lendscope.sources.tables import balances_from_raw, emode_from_raw, events_from_raw
from lendscope.streaming.common import latest_rows, run_available, write_batch


def stream_interaction_counts(events: DataFrame, work: str) -> DataFrame:
    """Running counted events per actor over everything the stream delivered.

    ``events`` is a streaming DataFrame of raw event rows. Changed counts of
    each micro-batch are logged per batch; the current count of an actor is
    its row in the latest batch that changed it.
    """
    rows = events_from_raw(events).where(F.col("action").isin(*COUNTED_ACTIONS))
    actors = rows.select(event_actor(F.col("action"), F.col("caller"), F.col("on_behalf_of")).alias("user_address"))
    counts = actors.where(F.col("user_address").isNotNull()).groupBy("user_address").agg(F.count(F.lit(1)).alias("count"))
    log = f"{work}/log"
    run_available(counts, "update", f"{work}/checkpoint", lambda df, bid: write_batch(df, bid, log))
    spark = events.sparkSession
    return latest_rows(spark.read.parquet(log), ["user_address"]).select("user_address", "count")


def stream_emode_state(observations: DataFrame, work: str) -> DataFrame:
    """Each account's winning observation as files stream in, late ones included.

    After every micro-batch the changed accounts are merged into a new version
    of the state table (``work/state/batch_id=N``), which is returned at the end.
    """
    rows = emode_from_raw(observations)
    block = F.when(F.col("snapshot_block").isNull(), F.raise_error(F.lit("e-mode observation without snapshot_block"))).otherwise(
        F.col("snapshot_block")
    )
    rows = rows.select("day", "user_address", block.alias("snapshot_block"), "emode").where(F.col("user_address").isNotNull())
    best = rows.groupBy("user_address").agg(F.max(F.struct(*[F.col(c) for c in ORDER])).alias("_best"))
    changed = best.select("user_address", *[F.col(f"_best.{c}").alias(c) for c in ORDER])
    state_root = f"{work}/state"
    spark = observations.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = read_if_exists(spark, state_root)
        if previous is not None:
            last = previous.where(F.col("batch_id") < batch_id).select(F.max("batch_id")).first()[0]
            if last is not None:
                old = previous.where(F.col("batch_id") == last).select(*batch.columns)
                batch = batch.unionByName(old)
        merged = latest_per_key(batch, "user_address", ORDER, [])
        write_batch(merged, batch_id, state_root)

    run_available(changed, "update", f"{work}/checkpoint", merge)
    versions = spark.read.parquet(state_root)
    last = versions.select(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == last).select("user_address", "snapshot_block", "day", "emode")


def stream_block_day_counts(events: DataFrame, work: str, lateness_days: int = 3) -> DataFrame:
    """Events per action and UTC day of their block, accepting rows up to
    ``lateness_days`` behind the latest block day seen.

    The watermark lets Spark drop rows later than that and evict finished
    days from the state. Changed counts are logged per batch; a block day is
    published (``work/published``) once the latest block day seen is more than
    ``lateness_days`` ahead of it, and the days still open when the stream ends.
    Events without a block time count under a null day.
    """
    spark = events.sparkSession
    log, published = f"{work}/log", f"{work}/published"
    # The block day's midnight in UTC, whatever the session's time zone.
    ts = F.timestamp_seconds(F.unix_date(F.to_date("blockTimestamp")) * 86400)
    # Spark drops rows at the watermark itself, hence one more day.
    rows = events.select(ts.alias("event_ts"), "action").withWatermark("event_ts", f"{lateness_days + 1} days")
    counts = rows.groupBy("event_ts", "action").agg(F.count(F.lit(1)).alias("events"))
    out = counts.select(F.date_from_unix_date((F.unix_seconds("event_ts") / 86400).cast("int")).alias("block_day"), "action", "events")

    def publish(days: Column) -> None:
        replace_days(latest_rows(spark.read.parquet(log).where(days), ["block_day", "action"]), published, ["block_day"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, log)
        logged = spark.read.parquet(log)
        newest = F.max("block_day")
        before = logged.where(F.col("batch_id") < batch_id).select(newest).first()[0]
        now = logged.select(newest).first()[0]
        if now is None:
            return
        day, late = F.col("block_day"), dt.timedelta(days=lateness_days)
        changed = [r[0] for r in logged.where((F.col("batch_id") == batch_id) & day.isNotNull()).select("block_day").distinct().collect()]
        newly_final = F.lit(True) if before is None else day >= F.lit(before - late)
        publish((day < F.lit(now - late)) & (newly_final | day.isin(changed)))

    run_available(out, "update", f"{work}/checkpoint", on_batch)
    if read_if_exists(spark, log) is None:
        return spark.createDataFrame([], "block_day date, action string, events bigint")
    newest = spark.read.parquet(log).select(F.max("block_day")).first()[0]
    still_open = F.col("block_day").isNull()
    if newest is not None:
        still_open = still_open | (F.col("block_day") >= F.lit(newest - dt.timedelta(days=lateness_days)))
    publish(still_open)
    counted = spark.read.schema("action string, events bigint, block_day date").parquet(published)
    return counted.select("block_day", "action", "events")


def stream_health_bands(
    balances: DataFrame,
    reserves: DataFrame,
    emode: DataFrame,
    work: str,
    start: dt.date = DEFAULT_START,
    history_start: dt.date | None = DEFAULT_START,
) -> DataFrame:
    """Health-band counts of each snapshot day, emitted once the day is complete.

    ``balances`` streams in day order; a day is complete when a later day's
    rows arrive, or when the stream ends. Incoming rows are staged per batch;
    complete days are valued against the reserve and e-mode tables and written
    to the output, one partition per day. A day that receives rows after it was
    emitted is emitted again, with all its rows.
    """
    spark = balances.sparkSession
    staging, seen, output = f"{work}/staging", f"{work}/days_seen", f"{work}/bands"
    typed = balances_from_raw(balances)

    def emit(days: list[dt.date]) -> None:
        if not days:
            return
        staged = spark.read.parquet(staging).where(F.col("day").isin(days)).drop("batch_id")
        positions = position_values(staged, reserves, min(days), max(days))
        bands = health_bands_over_time(health_factors(weighted_totals(positions, emode, min(days), max(days), history_start)))
        replace_days(bands, output)

    def newest_day(batches: Column) -> list[dt.date]:
        table = read_if_exists(spark, seen)
        newest = None if table is None else table.where(batches).select(F.max("day")).first()[0]
        return [] if newest is None else [newest]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows are staged by day; the days of the batch go to a small table of
        # days seen, so finding the newest day never reads the staged rows.
        spread(batch, ("day",)).write.mode("overwrite").partitionBy("day").parquet(f"{staging}/batch_id={batch_id}")
        write_batch(batch.select("day").distinct(), batch_id, seen)
        # Only the newest day waits for a later one.
        waiting = newest_day(F.col("batch_id") < batch_id)
        changed = [r[0] for r in batch.select("day").distinct().collect()]
        emit(sorted({*waiting, *changed} - {max([*waiting, *changed], default=None)}))

    run_available(typed.where(F.col("day") >= F.lit(start)), "append", f"{work}/checkpoint", on_batch)
    emit(newest_day(F.lit(True)))
    out = read_if_exists(spark, output)
    if out is None:
        return spark.createDataFrame([], "category string, quantity bigint, day date, hf_ratio double")
    return out.select("category", "quantity", "day", "hf_ratio")
