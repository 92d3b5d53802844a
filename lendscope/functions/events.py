"""Protocol event helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.config import BENEFICIARY_ACTIONS


def event_actor(action: Column, caller: Column, on_behalf_of: Column) -> Column:
    """The acting account: the beneficiary of supplies and borrows, else the caller.

    Addresses are kept as exact text; no case folding.
    """
    return F.when(action.isin(*BENEFICIARY_ACTIONS), on_behalf_of).otherwise(caller)
