"""Broadcast behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.config import BROADCAST_MAX_ROWS

_checked: dict[tuple[int, int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Only used on sides whose size does not grow with the number of accounts
    (reserves per day and asset, symbols); the count reads at most
    ``max_rows + 1`` rows of that small side, and its outcome is remembered per
    session and plan. Beyond the bound the join is left to Catalyst and AQE,
    which shuffle both sides.
    """
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return F.broadcast(df) if small else df
