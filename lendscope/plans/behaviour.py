"""How accounts act over time: visits, leverage built up in rounds, and active
accounts over any range of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.config import COUNTED_ACTIONS
from lendscope.operators.neighbours import gap_runs, with_neighbours
from lendscope.plans.activity import with_actor
from lendscope.plans.positions import in_range
from lendscope.plans.store import replace_days
from lendscope.session import work_folder
from lendscope.sources.tables import Tables, events_from_raw

#: Order of an account's events; the last two only part events that are equal otherwise.
EVENT_ORDER = ["block_ts", "logIndex", "transactionHash", "action", "reserve", "amount", "caller", "on_behalf_of"]


def distinct_events(raw_events: DataFrame) -> DataFrame:
    """Counted events with their actor. An event that was delivered again, in the same
    feed day or another, counts once; events without actor or block time are left out."""
    columns = [c for c in raw_events.columns if c != "day"]
    once = raw_events.where(F.col("action").isin(*COUNTED_ACTIONS)).groupBy(*columns).agg(F.min("day").alias("day"))
    return with_actor(events_from_raw(once)).where("actor is not null and block_ts is not null")


def account_sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """``user_address, session_start, session_end, events, assets``: each account's
    visits. An event at most ``gap`` after the one before belongs to the same visit."""
    runs = gap_runs(events.select("actor", "block_ts", "reserve"), "actor", "block_ts", F.lit(gap), "reserve")
    return runs.select(
        F.col("actor").alias("user_address"),
        F.col("first").alias("session_start"),
        F.col("last").alias("session_end"),
        F.col("rows").alias("events"),
        F.col("items").alias("assets"),
    )


def leverage_loops(events: DataFrame, within: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """One row per round in which an account supplies, borrows and supplies again.

    The three events follow one another with nothing of the account in between, each
    at most ``within`` after the last. Rounds that share a supply form a loop; ``loop``
    numbers an account's loops, ``round`` the rounds of a loop.
    """
    whole = events.where("reserve is not null and amount is not null and transactionHash is not null and logIndex is not null")
    linked = with_neighbours(whole.select("actor", *EVENT_ORDER), "actor", "block_ts", EVENT_ORDER, EVENT_ORDER)
    near = F.lit(within)
    rounds = linked.where(
        (F.col("action") == "borrow")
        & (F.col("before.action") == "supply")
        & (F.col("after.action") == "supply")
        & (F.col("block_ts") <= F.col("before.block_ts") + near)
        & (F.col("after.block_ts") <= F.col("block_ts") + near)
    )
    # Only beneficiaries supply and borrow, so no single account holds most rounds.
    by_time = Window.partitionBy("actor").orderBy(*EVENT_ORDER)
    opens = F.when(F.lag("after").over(by_time).eqNullSafe(F.col("before")), 0).otherwise(1)
    loops = rounds.withColumn("_opens", opens).withColumn("loop", F.sum("_opens").over(by_time).cast("int"))
    in_loop = Window.partitionBy("actor", "loop").orderBy(*EVENT_ORDER)
    return loops.select(
        F.col("actor").alias("user_address"),
        "loop",
        F.row_number().over(in_loop).alias("round"),
        F.col("block_ts").alias("borrowed_at"),
        F.col("reserve").alias("borrowed_asset"),
        F.col("amount").alias("borrowed_amount"),
        F.col("after.block_ts").alias("supplied_at"),
        F.col("after.reserve").alias("supplied_asset"),
        F.col("after.amount").alias("supplied_amount"),
    )


# ------------------------------------------------------------ active accounts

#: Sketches of 2^14 registers: a standard error below 1 %, in at most 16 KB a day.
SKETCH_LOG_SIZE = 14


def store_daily_actives(events: DataFrame, path: str, days: Iterable[dt.date] | None = None) -> None:
    """Write one summary of the acting accounts per feed day, replacing those stored.

    Without ``days``, every day of ``events`` is written; named days without events are
    emptied. A summary is a mergeable sketch, so repeated events change nothing.
    """
    rows = with_actor(events)
    actor = F.when(F.col("action").isin(*COUNTED_ACTIONS), F.col("actor"))
    if days is not None:
        days = sorted(set(days))
        named = events.sparkSession.createDataFrame([(d,) for d in days], "day date")
        rows = rows.where(F.col("day").isin(days)).unionByName(named, allowMissingColumns=True)
    replace_days(rows.groupBy("day").agg(F.hll_sketch_agg(actor, F.lit(SKETCH_LOG_SIZE)).alias("accounts")), path)


def active_accounts(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> int:
    """About how many accounts acted on a feed day of ``[first, last]``, by the stored summaries."""
    stored = in_range(spark.read.parquet(path), first, last)
    return stored.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts")), F.lit(0))).first()[0]


def trailing_actives(spark: SparkSession, path: str, windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """``day, window_days, accounts`` for every calendar day between the first and last
    stored one: about how many accounts acted in the ``window_days`` days up to it."""
    stored = spark.read.parquet(path).select("day", "accounts")
    span = stored.agg(F.min("day").alias("_from"), F.max("day").alias("_to"))
    sizes = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    calendar = span.where("_from is not null").select(F.explode(F.sequence("_from", "_to")).alias("day")).select("day", sizes)
    reached = stored.crossJoin(F.broadcast(span)).select("accounts", "day", "_to", sizes).select(
        "accounts", "window_days",
        F.explode(F.sequence("day", F.least("_to", F.expr("date_add(day, window_days - 1)")))).alias("day"),
    )
    counts = reached.groupBy("day", "window_days").agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"))
    return calendar.join(counts, ["day", "window_days"], "left").na.fill(0, ["accounts"])


# ---------------------------------------------------------------- queries


def account_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    return account_sessions(distinct_events(Tables.at(spark, root).raw("protocol_events")))


def leverage_loops_query(spark: SparkSession, root: str) -> DataFrame:
    return leverage_loops(distinct_events(Tables.at(spark, root).raw("protocol_events")))


def active_accounts_by_range_query(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_folder(spark, 'daily_actives')}/actives"
    store_daily_actives(Tables.at(spark, root).events, path)
    return trailing_actives(spark, path)
