"""E-mode state of accounts, from daily observation files.

Files are visible from their own day on; among visible rows the one with the
highest ``snapshot_block`` wins (ties: later file day, then higher mode), so a
late file carrying an older block never overrides. State never expires.

For a range of days the state is built once as validity intervals (one row
per account and change) and attached to account-days by an as-of join, rather
than recomputing the latest row for every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import DEFAULT_START, DEFAULT_STOP
from lendscope.functions import effective_threshold
from lendscope.operators.latest import asof_join, latest_per_key, validity_intervals
from lendscope.plans.positions import in_range, position_values, user_totals
from lendscope.sources.tables import Tables

ORDER = ("snapshot_block", "day", "emode")


def counted_rows(emode: DataFrame, history_start: dt.date | None, cutoff: dt.date | None) -> DataFrame:
    """Observation rows with file day in ``[history_start, cutoff]``.

    A NULL block fails the job; rows without an account are not state of any account.
    """
    rows = in_range(emode, history_start, cutoff)
    block = F.when(
        F.col("snapshot_block").isNull(), F.raise_error(F.lit("e-mode observation without snapshot_block"))
    ).otherwise(F.col("snapshot_block"))
    return rows.select("day", "user_address", block.alias("snapshot_block"), "emode").where(
        F.col("user_address").isNotNull()
    )


def emode_latest(emode: DataFrame, cutoff: dt.date | None, history_start: dt.date | None = None) -> DataFrame:
    """``user_address, snapshot_block, day, emode``: each account's state as known on ``cutoff``."""
    rows = counted_rows(emode, history_start, cutoff)
    return latest_per_key(rows, "user_address", ORDER, []).select("user_address", "snapshot_block", "day", "emode")


def emode_intervals(emode: DataFrame, history_start: dt.date | None = None, cutoff: dt.date | None = None) -> DataFrame:
    """``user_address, valid_from, valid_to, snapshot_block, emode``.

    A row starts on each file day where the account's winning block or mode
    changes; ``valid_to`` is the next such day (NULL: still valid).
    """
    rows = counted_rows(emode, history_start, cutoff)
    return validity_intervals(rows, "user_address", "day", ORDER, [], ["snapshot_block", "emode"]).select(
        "user_address", "valid_from", "valid_to", "snapshot_block", "emode"
    )


def attach_emode(account_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Adds ``emode`` and ``has_record`` to rows keyed by ``day, user_address``."""
    joined = asof_join(account_days, intervals, "user_address", "day", ["emode"])
    return joined.withColumnRenamed("_matched", "has_record")


def emode_asof(
    positions: DataFrame,
    emode: DataFrame,
    start: dt.date | None = DEFAULT_START,
    stop: dt.date | None = DEFAULT_STOP,
    history_start: dt.date | None = DEFAULT_START,
) -> DataFrame:
    """``day, user_address, emode, has_record`` for every account-day in ``[start, stop]``."""
    days = user_totals(in_range(positions, start, stop)).select("day", "user_address")
    return attach_emode(days, emode_intervals(emode, history_start, stop)).select("day", "user_address", "emode", "has_record")


# ---------------------------------------------------------------- queries


def emode_latest_query(spark: SparkSession, root: str) -> DataFrame:
    return emode_latest(Tables.at(spark, root).emode, DEFAULT_STOP)


def emode_intervals_query(spark: SparkSession, root: str) -> DataFrame:
    return emode_intervals(Tables.at(spark, root).emode)


def emode_asof_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return emode_asof(position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP), t.emode)


def effective_thresholds(
    positions: DataFrame,
    emode: DataFrame,
    start: dt.date | None = DEFAULT_START,
    stop: dt.date | None = DEFAULT_STOP,
    history_start: dt.date | None = DEFAULT_START,
) -> DataFrame:
    """``day, user_address, asset, emode, threshold`` for every balance row in range."""
    rows = in_range(positions, start, stop)
    with_mode = attach_emode(rows, emode_intervals(emode, history_start, stop))
    return with_mode.select(
        "day", "user_address", "asset", "emode", effective_threshold(F.col("emode"), F.col("liq_threshold")).alias("threshold")
    )
