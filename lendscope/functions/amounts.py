"""Big-integer amounts and USD valuation.

Token amounts and interest indices arrive as digit strings because they exceed
64 bits. ``decimal(38, 0)`` cannot hold 40-digit amounts nor their products
with an index, so values are parsed to double, which keeps every value finite
and exact to about 16 significant digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.config import RAY

_DIGITS = r"\A[0-9]+\z"


def digits_ok(col: Column) -> Column:
    """True when ``col`` is a non-null string of ASCII digits only."""
    return col.isNotNull() & col.rlike(_DIGITS)


def checked_digits(col: Column, what: str) -> Column:
    """Parse a digit string to double; fail the job on null or non-digit input.

    The check sits inside the value that later steps consume, so column pruning
    cannot drop it while the value is used.
    """
    return F.when(
        ~F.coalesce(digits_ok(col), F.lit(False)),
        F.raise_error(F.concat(F.lit(f"{what}: not a digit string: "), F.coalesce(col, F.lit("NULL")))),
    ).otherwise(col.cast("double"))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, so that sums skip it instead of turning into NaN."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def usd_value(amount: Column, decimals: Column, index: Column, price: Column) -> Column:
    """``amount / 10^decimals * index * 1e-27 * price``, evaluated left to right.

    ``amount`` and ``index`` are doubles already parsed from digit strings.
    """
    return amount / F.pow(F.lit(10.0), decimals) * index * F.lit(RAY) * price
