"""Account statements: how each position got from its opening to its closing balance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import COUNTED_ACTIONS, RAY
from lendscope.functions import digits_ok
from lendscope.operators.broadcast import bounded_broadcast
from lendscope.operators.checks import fail_where
from lendscope.plans.activity import with_actor
from lendscope.plans.positions import AMOUNTS, in_range, parsed_reserves
from lendscope.sources.tables import Tables, events_from_raw

#: First and last day of each statement; a period opens with the last one's closing balance.
MONTHS = ((dt.date(2025, 5, 1), dt.date(2025, 5, 31)), (dt.date(2025, 5, 31), dt.date(2025, 6, 30)))
KEYS = ["period_end", "user_address", "asset", "side"]
SUMS = ["opening", "added", "removed", "interest", "closing"]


def _in_periods(rows: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """A copy of each row for every period that holds its day, with the period's ends."""
    known = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in periods])
    own = F.filter(known, lambda p: F.col("day").between(p["first"], p["last"]))
    return rows.withColumn("_period", F.explode(own)).select("*", "_period.*").drop("_period")


def balance_entries(balances: DataFrame, reserves: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """What each balance row adds to its account's statements, one entry per side.

    A balance earns the index's rise up to the next day. A missing reserve row or index,
    also on the next day, fails the job, as does an amount that is not a digit string.
    """
    start, stop = min(a for a, _ in periods), max(b for _, b in periods)
    index = parsed_reserves(reserves, start, stop).select("day", "asset", "_liq_index", "_borrow_index")
    tomorrow = index.select(
        F.date_sub("day", 1).alias("day"), "asset", F.col("_liq_index").alias("_next_liq"), F.col("_borrow_index").alias("_next_borrow")
    )
    indices = bounded_broadcast(index.join(tomorrow, ["day", "asset"], "left"))
    rows = _in_periods(in_range(balances, start, stop).distinct().join(indices, ["day", "asset"], "left"), periods)
    unearned = (F.col("day") < F.col("last")) & F.col("_next_liq").isNull() & (
        F.col("scaled_deposit").rlike("[1-9]") | F.col("scaled_debt").rlike("[1-9]")
    )
    rows = fail_where(
        rows,
        *[(~digits_ok(F.col(c)), f"{name}: not a digit string") for c, name in AMOUNTS],
        (F.col("_liq_index").isNull() | unearned, F.concat(F.lit("no index for a balance of "), F.col("asset"))),
    )

    def entry(side: str, amount: str, now: str, following: str):
        scaled, none = F.col(amount).cast("double"), F.lit(0.0)
        value = scaled * F.col(now) * RAY
        return F.struct(
            F.lit(side).alias("side"),
            F.when(F.col("day") == F.col("first"), value).otherwise(none).alias("opening"),
            none.alias("added"),
            none.alias("removed"),
            F.when((F.col("day") < F.col("last")) & (scaled != 0), scaled * (F.col(following) - F.col(now)) * RAY).otherwise(none).alias("interest"),
            F.when(F.col("day") == F.col("last"), value).otherwise(none).alias("closing"),
            (scaled != 0).alias("used"),
        )

    sides = F.array(entry("deposit", "scaled_deposit", "_liq_index", "_next_liq"), entry("debt", "scaled_debt", "_borrow_index", "_next_borrow"))
    return rows.select(F.col("last").alias("period_end"), "user_address", "asset", F.explode(sides).alias("_entry")).select(*KEYS[:3], "_entry.*")


def event_entries(raw_events: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """What each event adds: supplies and borrows raise a side, withdrawals and
    repayments lower it. Exact copies count once; events without actor, reserve or
    amount are left out, and so are those of a period's first day, which opens with them."""
    start, stop = min(a for a, _ in periods), max(b for _, b in periods)
    counted = in_range(raw_events, start, stop).where(F.col("action").isin(*COUNTED_ACTIONS)).distinct()
    known = with_actor(events_from_raw(counted)).where("actor is not null and reserve is not null and amount is not null")
    rows = _in_periods(known, periods).where("day > first")
    amount, none = F.col("amount").cast("double"), F.lit(0.0)
    return rows.select(
        F.col("last").alias("period_end"),
        F.col("actor").alias("user_address"),
        F.col("reserve").alias("asset"),
        F.when(F.col("action").isin("supply", "withdraw"), "deposit").otherwise("debt").alias("side"),
        none.alias("opening"),
        F.when(F.col("action").isin("supply", "borrow"), amount).otherwise(none).alias("added"),
        F.when(F.col("action").isin("withdraw", "repay"), amount).otherwise(none).alias("removed"),
        none.alias("interest"),
        none.alias("closing"),
        F.lit(True).alias("used"),
    )


def account_statements(
    balances: DataFrame, reserves: DataFrame, raw_events: DataFrame, periods: Sequence[tuple[dt.date, dt.date]] = MONTHS
) -> DataFrame:
    """``period_end, user_address, asset, side, opening, added, removed, interest,
    closing, unexplained`` in the token's smallest unit.

    ``unexplained`` is the part of the change that neither events nor interest account
    for, as where a feed lacks an event. A side that was neither held nor moved in a
    period has no statement.
    """
    entries = balance_entries(balances, reserves, periods).unionByName(event_entries(raw_events, periods))
    sums = entries.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS], F.max("used").alias("used")).where("used")
    rest = F.col("closing") - F.col("opening") - F.col("added") + F.col("removed") - F.col("interest")
    return sums.select(*KEYS, *SUMS, rest.alias("unexplained"))


# ---------------------------------------------------------------- queries


def account_statements_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return account_statements(t.balances, t.reserves, t.raw("protocol_events"))
