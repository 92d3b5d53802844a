"""Liquidation thresholds and health factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.config import EMODE_THRESHOLD, NO_DEBT_HEALTH_FACTOR


def effective_threshold(emode: Column, reserve_threshold: Column, emode_threshold: float = EMODE_THRESHOLD) -> Column:
    """Threshold that applies to a position.

    The reserve's own threshold when the account's e-mode is 0; otherwise the
    flat e-mode threshold, which also covers a NULL mode and accounts with no
    e-mode record. A mode-0 position whose reserve threshold is NULL fails the job.
    """
    return (
        F.when(
            (emode == 0) & reserve_threshold.isNull(),
            F.raise_error(F.lit("mode-0 position with no reserve liquidation threshold")),
        )
        .when(emode == 0, reserve_threshold)
        .otherwise(F.lit(emode_threshold))
    )


def health_factor(weighted_collateral: Column, debt: Column, no_debt: float = NO_DEBT_HEALTH_FACTOR) -> Column:
    """Threshold-weighted collateral over debt; a fixed large value without debt."""
    return F.when(debt == 0, F.lit(no_debt)).otherwise(F.try_divide(weighted_collateral, debt))
