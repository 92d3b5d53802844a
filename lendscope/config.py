"""Constants of the reports: band edges and labels, floors and defaults.

The labels are output data and must stay exactly as written.
"""

from __future__ import annotations

import datetime as _dt

# Deposit and debt size bands, in USD. Left edge included; a value on an edge
# takes the upper band.
SIZE_EDGES = (1e3, 1e4, 1e5, 1e6)
SIZE_LABELS = (
    "less than 1000",
    "between 1000 and 10000",
    "between 10000 and 100000",
    "between 100000 and 1e6",
    "more than 1e6",
)

# Health-factor bands.
HEALTH_EDGES = (1.0, 1.25, 1.5, 2.0, 3.0, 4.0, 5.0, 100.0)
HEALTH_LABELS = (
    "[0, 1[",
    "[1, 1.25[",
    "[1.25, 1.50[",
    "[1.50, 2.00[",
    "[2.00, 3.00[",
    "[3.00, 4.00[",
    "[4.00, 5.00[",
    "[5.00, 100[",
    "[100, +inf[",
)

# Activity bands over a six-month window: a month is 30.5 days, so the edges
# are 6 events (once a month), 6 * 30.5 / 7 (once a week), 6 * 30.5 (once a
# day) and 5 * 6 * 30.5 (five a day).
ACTIVITY_EDGES = (6.0, 6 * 30.5 / 7, 6 * 30.5, 6 * 30.5 * 5)
ACTIVITY_LABELS = (
    "< 1/month",
    "1/month to 1/week",
    "1/week to 1/day",
    "1/day to 5/day",
    "> 5/day",
)

# An account counts as a depositor (or borrower) when its total deposit (or
# debt) is strictly above this many USD.
DEPOSITOR_FLOOR_USD = 100.0
BORROWER_FLOOR_USD = 100.0

# Liquidation threshold applied to every asset of an account whose e-mode is
# not 0, including accounts with no e-mode record.
EMODE_THRESHOLD = 0.95

# Health factor reported for an account without debt.
NO_DEBT_HEALTH_FACTOR = 1e6

# Interest indices and rates are integers scaled by 1e27.
RAY = 1e-27

# Reserve thresholds are in basis points.
BPS = 1e-4

# The event actions that count as interactions, and those whose actor is the
# beneficiary (onBehalfOf) rather than the caller.
COUNTED_ACTIONS = ("supply", "borrow", "withdraw", "repay")
BENEFICIARY_ACTIONS = ("supply", "borrow")

# Trailing window of the activity reports: 6 * 31 days back, both ends included.
LOOKBACK_DAYS = 186

# Quantile levels of the deciles: 0, 0.1, ..., 1, as k / 10.
DECILE_STEPS = 10

# Default reporting window and snapshot day.
DEFAULT_START = _dt.date(2025, 5, 1)
DEFAULT_STOP = _dt.date(2025, 6, 30)
DEFAULT_SNAPSHOT_DAY = DEFAULT_STOP

# Number of rows a side may hold to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

# Output names of the seven chart reports.
REPORT_OUTPUTS = (
    "deposits_repartition_over_time",
    "debt_repartition_over_time",
    "hf_over_time",
    "ata_rep_over_time",
    "hf_per_decile",
    "ata_rep_per_decile",
    "inter_per_decile",
)

# Sink order of each report: period first, then the label as text; matrices by asset key.
REPORT_ORDER = {
    "deposits_repartition_over_time": ["day", "deposit_category"],
    "debt_repartition_over_time": ["day", "debt_category"],
    "hf_over_time": ["day", "category"],
    "ata_rep_over_time": ["day", "asset_from", "asset_to"],
    "hf_per_decile": ["decile", "category"],
    "ata_rep_per_decile": ["decile", "asset_from", "asset_to"],
    "inter_per_decile": ["decile", "category"],
}
