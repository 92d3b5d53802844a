"""Display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_label(symbol_from: Column, symbol_to: Column) -> Column:
    """``FROM=>TO``; NULL when either symbol is missing (``concat`` keeps NULLs)."""
    return F.concat(symbol_from, F.lit("=>"), symbol_to)
