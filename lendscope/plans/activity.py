"""Protocol activity: who acts, how often, and how active each deposit decile is.

The actor of a supply or borrow is its beneficiary (``onBehalfOf``); of any
other action, its caller. Addresses are compared as exact text. Counts are
algebraic aggregates combined map-side, so a gateway contract that calls a
large share of all events does not load one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import (
    ACTIVITY_EDGES,
    ACTIVITY_LABELS,
    COUNTED_ACTIONS,
    DEFAULT_SNAPSHOT_DAY,
    DEFAULT_START,
    DEFAULT_STOP,
    LOOKBACK_DAYS,
)
from lendscope.functions import band_label, event_actor
from lendscope.operators.components import connected_components
from lendscope.operators.shares import share_of_group
from lendscope.operators.trailing import trailing_sums
from lendscope.plans.deciles import depositor_days, user_deposit_deciles
from lendscope.functions import digits_ok
from lendscope.operators.broadcast import bounded_broadcast
from lendscope.plans.health import at_risk_accounts, health_factors, weighted_totals
from lendscope.plans.positions import depositors, in_range, parsed_reserves, position_values, symbol_table, user_totals
from lendscope.session import reusable
from lendscope.sources.csv_sink import written_report
from lendscope.sources.tables import Tables


def with_actor(events: DataFrame) -> DataFrame:
    return events.withColumn("actor", event_actor(F.col("action"), F.col("caller"), F.col("on_behalf_of")))


def event_actors(events: DataFrame) -> DataFrame:
    """``day, action, actor, transactionHash, logIndex`` of every counted event."""
    counted = events.where(F.col("action").isin(*COUNTED_ACTIONS))
    return with_actor(counted).select("day", "action", "actor", "transactionHash", "logIndex")


def counted_actions(events: DataFrame, start: dt.date | None, stop: dt.date | None) -> DataFrame:
    """Counted events with a known actor, feed day in ``[start, stop]``."""
    return event_actors(in_range(events, start, stop)).where(F.col("actor").isNotNull())


def interaction_counts(events: DataFrame, stop: dt.date = DEFAULT_STOP, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """``user_address, count``: counted events per actor over feed days
    ``[stop - lookback_days, stop]``."""
    rows = counted_actions(events, stop - dt.timedelta(days=lookback_days), stop)
    return rows.groupBy(F.col("actor").alias("user_address")).agg(F.count(F.lit(1)).alias("count"))


def interaction_counts_by_kind(events: DataFrame, stop: dt.date = DEFAULT_STOP, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """``user_address, action, count`` over the same window."""
    rows = counted_actions(events, stop - dt.timedelta(days=lookback_days), stop)
    return rows.groupBy(F.col("actor").alias("user_address"), "action").agg(F.count(F.lit(1)).alias("count"))


def activity_band(count_col: str = "count"):
    return band_label(F.col(count_col), ACTIVITY_EDGES, ACTIVITY_LABELS)


def depositor_activity(deciles: DataFrame, counts: DataFrame) -> DataFrame:
    """Depositors of one day with decile, event count (0 when none) and activity band."""
    joined = deciles.join(counts, "user_address", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return joined.select("user_address", "deposit_usd", "decile", "count", activity_band().alias("category"))


def activity_bands_by_decile(activity: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Depositors per (keys..., decile, band), with their fraction of the decile."""
    counts = activity.groupBy(*keys, "decile", "category").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(*keys, "decile", "category", "count", share_of_group("count", [*keys, "decile"]).alias("count_ratio"))


def activity_over_time(
    deciles: DataFrame, events: DataFrame, start: dt.date, stop: dt.date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Depositor-days of ``[start, stop]`` with decile, trailing event count and band.

    Each day has its own window ``[day - lookback_days, day]``. Events are
    reduced to one count per actor and feed day before the trailing sums.
    """
    rows = counted_actions(events, start - dt.timedelta(days=lookback_days), stop)
    daily = rows.groupBy(F.col("actor").alias("user_address"), "day").agg(F.count(F.lit(1)).alias("n"))
    probes = deciles.select("day", "user_address", "decile")
    with_counts = trailing_sums(daily, probes, "user_address", "day", "n", lookback_days, "count")
    return with_counts.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")).withColumn(
        "category", activity_band()
    )


def event_counts_over_time(events: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """``day, action, events, actors`` for every feed day and action.

    ``actors`` counts distinct non-NULL actors, exactly, or with the given
    relative standard deviation from a HyperLogLog++ sketch.
    """
    rows = with_actor(events)
    distinct = (
        F.countDistinct("actor") if approx_rsd is None else F.approx_count_distinct("actor", rsd=approx_rsd)
    )
    return rows.groupBy("day", "action").agg(F.count(F.lit(1)).alias("events"), distinct.alias("actors"))


def credit_delegation_groups(events: DataFrame) -> DataFrame:
    """``user_address, group_id, group_size``: accounts linked by borrowing on
    behalf of one another, grouped into connected components."""
    edges = events.where(
        (F.col("action") == "borrow")
        & F.col("caller").isNotNull()
        & F.col("on_behalf_of").isNotNull()
        & (F.col("caller") != F.col("on_behalf_of"))
    ).select("caller", "on_behalf_of")
    groups = connected_components(edges, "caller", "on_behalf_of")
    return groups.select(
        F.col("node").alias("user_address"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


def event_volume_usd(
    events: DataFrame, balances: DataFrame, reserves: DataFrame, start: dt.date | None = None, stop: dt.date | None = None
) -> DataFrame:
    """``day, action, asset, events, volume_usd`` per feed day of ``[start, stop]``.

    An event's amount is valued at its feed day's reserve price with the
    asset's token decimals (taken from the balance feed, one value per asset).
    Amounts that are not digit strings, or days without a price, add nothing;
    ``volume_usd`` is NULL when no event of the group could be valued.
    """
    decimals = balances.groupBy("asset").agg(F.max("decimals").alias("_decimals"))
    prices = parsed_reserves(reserves, start, stop).select("day", "asset", "price_usd")
    rows = in_range(events, start, stop).select("day", "action", F.col("reserve").alias("asset"), "amount")
    amount = F.when(F.coalesce(digits_ok(F.col("amount")), F.lit(False)), F.col("amount").cast("double"))
    valued = rows.join(decimals, "asset", "left").join(prices, ["day", "asset"], "left").withColumn(
        "_usd", amount / F.pow(F.lit(10.0), F.col("_decimals")) * F.col("price_usd")
    )
    return valued.groupBy("day", "action", "asset").agg(
        F.count(F.lit(1)).alias("events"), F.sum("_usd").alias("volume_usd")
    )


def liquidations(events: DataFrame, symbols: DataFrame, at_risk: DataFrame, snapshot_days: DataFrame) -> DataFrame:
    """``day, asset, symbol, liquidations, accounts, flagged_before`` per feed
    day and collateral reserve of liquidation calls.

    ``accounts`` counts distinct liquidated accounts; ``flagged_before`` those
    among them that were depositors with a health factor below 1 on the
    previous snapshot day (``at_risk`` holds ``day, user_address``). It is NULL
    where ``snapshot_days`` holds no snapshot of the previous day.
    """
    calls = events.where(F.col("action") == "liquidation_call").select(
        "day", F.col("reserve").alias("asset"), F.col("caller").alias("user_address")
    )
    flagged = at_risk.select(F.date_add("day", 1).alias("day"), "user_address", F.lit(True).alias("_flag")).distinct()
    marked = calls.join(flagged, ["day", "user_address"], "left")
    counts = marked.groupBy("day", "asset").agg(
        F.count(F.lit(1)).alias("liquidations"),
        F.countDistinct("user_address").alias("accounts"),
        F.countDistinct(F.when(F.col("_flag"), F.col("user_address"))).alias("flagged_before"),
    )
    known = snapshot_days.select(F.date_add("day", 1).alias("day"), F.lit(True).alias("_known")).distinct()
    counts = counts.join(known, "day", "left").withColumn("flagged_before", F.when(F.col("_known"), F.col("flagged_before")))
    sym = bounded_broadcast(symbol_table(symbols))
    return counts.join(sym, "asset", "left").select("day", "asset", "symbol", "liquidations", "accounts", "flagged_before")


# ---------------------------------------------------------------- queries


def event_actors_query(spark: SparkSession, root: str) -> DataFrame:
    return event_actors(Tables.at(spark, root).events)


def interaction_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return interaction_counts(Tables.at(spark, root).events)


def interaction_counts_by_kind_query(spark: SparkSession, root: str) -> DataFrame:
    return interaction_counts_by_kind(Tables.at(spark, root).events)


def snapshot_activity(positions: DataFrame, events: DataFrame, day: dt.date = DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    """Depositors of ``day`` with decile, six-month event count and band."""
    deciles = user_deposit_deciles(reusable(depositors(user_totals(in_range(positions, day, day)))))
    return depositor_activity(deciles, interaction_counts(events, day))


def _snapshot_activity(spark: SparkSession, root: str, day: dt.date = DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    t = Tables.at(spark, root)
    return snapshot_activity(position_values(t.balances, t.reserves, day, day), t.events, day)


def depositor_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot_activity(spark, root)


def activity_bands_by_decile_query(spark: SparkSession, root: str) -> DataFrame:
    return written_report(activity_bands_by_decile(_snapshot_activity(spark, root)), "inter_per_decile")


def activity_bands_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    deciles = user_deposit_deciles(depositor_days(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP))
    activity = activity_over_time(deciles, t.events, DEFAULT_START, DEFAULT_STOP)
    return activity_bands_by_decile(activity, ("day",))


def event_counts_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    return event_counts_over_time(Tables.at(spark, root).events)


def approx_distinct_actors_query(spark: SparkSession, root: str) -> DataFrame:
    return event_counts_over_time(Tables.at(spark, root).events, approx_rsd=0.01)


def credit_delegation_groups_query(spark: SparkSession, root: str) -> DataFrame:
    return credit_delegation_groups(Tables.at(spark, root).events)


def event_volume_usd_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return event_volume_usd(t.events, t.balances, t.reserves)


def liquidations_over_time_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    positions = position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP)
    risk = at_risk_accounts(health_factors(weighted_totals(positions, t.emode, DEFAULT_START, DEFAULT_STOP, None)))
    snapshot_days = in_range(t.balances, DEFAULT_START, DEFAULT_STOP).select("day").distinct()
    return liquidations(t.events, t.symbols, risk.select("day", "user_address"), snapshot_days)
