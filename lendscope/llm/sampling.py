"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def hashed_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows, or all if there are fewer, chosen by a hash
    of ``key``: the same rows are chosen again whenever the table is read."""
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_STEPS)) < int(_STEPS * limit / count))
