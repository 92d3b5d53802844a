"""DuckDB statements stating what the matrix plans return, from every pair of
rows of each borrower-day (not factored per asset)."""

from __future__ import annotations

from lendscope.plans.deciles_sql import decile_ctes
from lendscope.plans.positions_sql import RESERVES_CTE, TOTALS_CTE, VALUED_CTE, with_ctes

START = "DATE '2025-05-01'"
STOP = "DATE '2025-06-30'"
SNAP = "DATE '2025-06-30'"


def grid_cte(day_filter: str) -> str:
    return f"""listed AS (SELECT DISTINCT day, asset FROM reserves WHERE day {day_filter}),
grid AS (
    SELECT f.day, f.asset AS asset_from, t.asset AS asset_to, sf.symbol AS symbol_from, st.symbol AS symbol_to,
           sf.symbol || '=>' || st.symbol AS category
    FROM listed f JOIN listed t ON t.day = f.day
    LEFT JOIN reserve_symbols sf ON sf.underlyingAsset = f.asset
    LEFT JOIN reserve_symbols st ON st.underlyingAsset = t.asset
)"""


def pairs_cte(borrower_filter: str, extra_join: str = "", extra_cols: str = "") -> str:
    return f"""borrower_rows AS (
    SELECT v.day, v.user_address, v.asset, v.deposit_usd, v.debt_usd, t.deposit_usd AS total_dep {extra_cols}
    FROM valued v JOIN totals t USING (day, user_address) {extra_join}
    WHERE {borrower_filter}
),
pairs AS (
    SELECT c.day, c.user_address, c.asset AS asset_from, b.asset AS asset_to {extra_cols.replace('d.', 'c.')},
           b.debt_usd * (CASE WHEN c.total_dep = 0 THEN NULL ELSE c.deposit_usd / c.total_dep END) AS contribution
    FROM borrower_rows c JOIN borrower_rows b ON b.day = c.day AND b.user_address = c.user_address
)"""


def _matrix(keys: str, skip: bool) -> str:
    debt = (
        "SUM(contribution)"
        if skip
        else "CASE WHEN BOOL_OR(contribution IS NULL) THEN NULL ELSE SUM(contribution) END"
    )
    return f"""cells AS (
    SELECT {keys}, asset_from, asset_to, {debt} AS debt FROM pairs GROUP BY ALL
),
dense AS (
    SELECT g.*, CASE WHEN c.asset_from IS NULL THEN 0.0 ELSE COALESCE(c.debt, {'0.0' if skip else 'NULL'}) END AS debt
    FROM grid g LEFT JOIN cells c USING ({keys}, asset_from, asset_to)
),
shares AS (
    SELECT *, CASE WHEN debt IS NULL OR SUM(debt) OVER (PARTITION BY {keys}) = 0 THEN NULL
                   ELSE debt / SUM(debt) OVER (PARTITION BY {keys}) END AS debt_ratio
    FROM dense
)"""


_OVER_TIME = (RESERVES_CTE, VALUED_CTE, TOTALS_CTE, grid_cte(f"BETWEEN {START} AND {STOP}"), pairs_cte(f"t.debt_usd > 100 AND v.day BETWEEN {START} AND {STOP}"))

COLLATERAL_DEBT_MATRIX_OVER_TIME_SQL = with_ctes(*_OVER_TIME, _matrix("day", skip=False)) + (
    "SELECT asset_from, asset_to, symbol_from, symbol_to, debt, day, debt_ratio, category FROM shares"
)

COLLATERAL_DEBT_MATRIX_OVER_TIME_SKIP_SQL = with_ctes(*_OVER_TIME, _matrix("day", skip=True)) + (
    "SELECT asset_from, asset_to, symbol_from, symbol_to, debt, day, debt_ratio, category FROM shares"
)

ASSET_PAIR_GRID_SQL = with_ctes(RESERVES_CTE, grid_cte(f"BETWEEN {START} AND {STOP}")) + (
    "SELECT day, asset_from, asset_to, symbol_from, symbol_to, category FROM grid"
)

DEBT_ATTRIBUTION_SQL = with_ctes(*_OVER_TIME) + """SELECT day, user_address, asset_from, asset_to,
       CASE WHEN BOOL_OR(contribution IS NULL) THEN NULL ELSE SUM(contribution) END AS amount
FROM pairs GROUP BY ALL"""


def _by_decile(day_filter: str) -> tuple[str, ...]:
    dec = decile_ctes(day_filter, weighted=True)
    return (
        *dec,
        grid_cte(day_filter).replace(
            "FROM listed f JOIN listed t ON t.day = f.day",
            "FROM listed f JOIN listed t ON t.day = f.day CROSS JOIN range(1, 11) dd(decile)",
        ).replace("SELECT f.day, f.asset", "SELECT f.day, CAST(dd.decile AS INTEGER) AS decile, f.asset"),
        pairs_cte("t.debt_usd > 100", "JOIN dec d USING (day, user_address)", ", d.decile"),
        _matrix("day, decile", skip=False),
    )


COLLATERAL_DEBT_MATRIX_BY_DECILE_SQL = with_ctes(*_by_decile(f"= {SNAP}")) + (
    "SELECT asset_from, asset_to, symbol_from, symbol_to, debt, decile, debt_ratio, category FROM shares"
)

COLLATERAL_DEBT_MATRIX_BY_DECILE_OVER_TIME_SQL = with_ctes(*_by_decile(f"BETWEEN {START} AND {STOP}")) + (
    "SELECT day, decile, asset_from, asset_to, symbol_from, symbol_to, debt, debt_ratio, category FROM shares"
)
