"""Column expressions used by the plans. All are built-in Spark expressions."""

from lendscope.functions.amounts import checked_digits, digits_ok, usd_value, nan_to_null
from lendscope.functions.bands import band_label
from lendscope.functions.risk import effective_threshold, health_factor
from lendscope.functions.events import event_actor
from lendscope.functions.labels import pair_label

__all__ = [
    "checked_digits",
    "digits_ok",
    "usd_value",
    "nan_to_null",
    "band_label",
    "effective_threshold",
    "health_factor",
    "event_actor",
    "pair_label",
]
