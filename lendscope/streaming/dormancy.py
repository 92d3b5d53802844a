"""Alerts on borrowers that have gone quiet, from the event feeds as they stream in.

Spark keeps the recent active days of every account in its state, with a timer for the
day on which the account would have been quiet for too long. The timers follow the
event time of the feeds, not the clock, so a restart or a slow day changes no alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lendscope.config import BORROWER_FLOOR_USD, COUNTED_ACTIONS
from lendscope.plans.activity import with_actor
from lendscope.plans.positions import position_values, user_totals
from lendscope.plans.store import read_if_exists
from lendscope.session import work_folder
from lendscope.sources.tables import Tables, events_from_raw
from lendscope.streaming.common import run_available, table_stream, write_batch

DAY_MS = 86_400_000


def quiet_accounts(raw_events: DataFrame, quiet_days: int = 30, lateness_days: int = 3) -> DataFrame:
    """``user_address, last_active`` (days since 1970) for every account that had no
    event in the ``quiet_days`` days after one, as a stream.

    A row comes once the latest block day seen is more than ``lateness_days`` past
    the quiet time; events up to that late still count.
    """
    rows = with_actor(events_from_raw(raw_events)).where("block_ts is not null")
    account = F.when(F.col("action").isin(*COUNTED_ACTIONS), F.col("actor"))
    days = rows.select(account.alias("user_address"), F.unix_date(F.to_date("block_ts")).alias("active"))

    def once(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # An account that acts all day is one row of a task, not thousands in its state.
        for part in parts:
            yield part.drop_duplicates()

    # Rows without an account stay until here, as their days move the event time on.
    seen = days.mapInPandas(once, "user_address string, active int").withColumn("seen_at", F.timestamp_seconds(F.col("active") * 86400))
    # Spark drops rows at the watermark itself, hence one more day.
    seen = seen.withWatermark("seen_at", f"{lateness_days + 1} days")

    def watch(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        active = set(state.get[0]) if state.exists else set()
        for part in parts:
            active.update(part["active"].tolist())
        now, ordered = state.getCurrentWatermarkMs(), sorted(active)
        due = [d for d in ordered if (d + quiet_days) * DAY_MS <= now]
        waiting = ordered[len(due) :]
        if key[0] is None or not waiting:
            state.remove()
        else:
            state.update((waiting,))
            state.setTimeoutTimestamp((waiting[0] + quiet_days) * DAY_MS - 1)
        following = [*ordered[1:], None]
        quiet = [d for d, later in zip(due, following) if later is None or later > d + quiet_days]
        if key[0] is not None:
            yield pd.DataFrame({"user_address": [key[0]] * len(quiet), "last_active": quiet})

    return seen.groupBy("user_address").applyInPandasWithState(
        watch, "user_address string, last_active int", "active array<int>", "append", GroupStateTimeout.EventTimeTimeout
    )


def stream_dormant_borrowers(
    raw_events: DataFrame, balances: DataFrame, reserves: DataFrame, work: str, quiet_days: int = 30, lateness_days: int = 3
) -> DataFrame:
    """``user_address, last_active, alert_day, debt_usd``: one alert for each time an
    account that owes more than $100 has done nothing for ``quiet_days`` days.

    Alerts are written under ``work/alerts`` batch by batch, each as soon as it is due;
    all alerts given so far are returned. The debt is that of the alert day.
    """
    spark = raw_events.sparkSession
    quiet, alerts = f"{work}/quiet", f"{work}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        last = F.date_from_unix_date("last_active")
        write_batch(batch.select("user_address", last.alias("last_active"), F.date_add(last, quiet_days).alias("day")), batch_id, quiet)
        due = spark.read.schema("user_address string, last_active date, day date").parquet(f"{quiet}/batch_id={batch_id}")
        first, stop = due.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        own = balances.join(due.select("day", "user_address"), ["day", "user_address"], "left_semi")
        owing = user_totals(position_values(own, reserves, first, stop)).where(F.col("debt_usd") > F.lit(BORROWER_FLOOR_USD))
        found = due.join(owing, ["day", "user_address"]).select("user_address", "last_active", F.col("day").alias("alert_day"), "debt_usd")
        write_batch(found, batch_id, alerts)

    run_available(quiet_accounts(raw_events, quiet_days, lateness_days), "append", f"{work}/checkpoint", on_batch)
    given = read_if_exists(spark, alerts)
    if given is None:
        return spark.createDataFrame([], "user_address string, last_active date, alert_day date, debt_usd double")
    return given.select("user_address", "last_active", "alert_day", "debt_usd")


def dormant_borrower_alerts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    events = table_stream(spark, root, "protocol_events.parquet", None)
    return stream_dormant_borrowers(events, t.balances, t.reserves, work_folder(spark, "dormant_borrowers"))
