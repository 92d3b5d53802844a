"""DuckDB statements stating what the decile plans return: positions in the
sorted list from ``row_number``, cuts by the linear rule with integer ``h``."""

from __future__ import annotations

from lendscope.plans.positions_sql import BASE, with_ctes

START = "DATE '2025-05-01'"
STOP = "DATE '2025-06-30'"


def decile_ctes(day_filter: str = f"BETWEEN {START} AND {STOP}", weighted: bool = False) -> tuple[str, ...]:
    """CTEs ``dep`` (depositors of the days), ``cuts`` (day, k, cut) and ``dec`` (with decile)."""
    expand = "JOIN range(0, 100000) t(i) ON t.i < d.positions" if weighted else ""
    return (
        *BASE,
        f"""dep AS (SELECT day, user_address, deposit_usd, positions FROM depositors WHERE day {day_filter})""",
        f"""entries AS (
    SELECT d.day, d.deposit_usd AS x,
           row_number() OVER (PARTITION BY d.day ORDER BY d.deposit_usd) - 1 AS pos,
           COUNT(*) OVER (PARTITION BY d.day) AS n
    FROM dep d {expand}
)""",
        """targets AS (
    SELECT day, n, k, ((n - 1) * k) // 10 AS lo, ((n - 1) * k) % 10 AS rem
    FROM (SELECT DISTINCT day, n FROM entries), range(0, 11) r(k)
)""",
        """cuts AS (
    SELECT t.day, CAST(t.k AS INTEGER) AS k,
           CASE WHEN t.rem = 0 THEN a.x ELSE a.x + (t.rem / 10.0) * (b.x - a.x) END AS cut
    FROM targets t JOIN entries a ON a.day = t.day AND a.pos = t.lo
    LEFT JOIN entries b ON b.day = t.day AND b.pos = t.lo + 1
)""",
        """dec AS (
    SELECT d.day, d.user_address, d.deposit_usd, d.positions,
           CAST(1 + (SELECT COUNT(*) FROM cuts c WHERE c.day = d.day AND c.k BETWEEN 1 AND 9 AND d.deposit_usd >= c.cut) AS INTEGER) AS decile
    FROM dep d
)""",
    )


DEPOSIT_QUANTILE_CUTS_SQL = with_ctes(*decile_ctes()) + "SELECT day, k, cut FROM cuts"

USER_DEPOSIT_DECILES_SQL = with_ctes(*decile_ctes()) + "SELECT day, user_address, deposit_usd, decile FROM dec"

POSITION_WEIGHTED_DECILES_SQL = with_ctes(*decile_ctes(weighted=True)) + (
    "SELECT day, user_address, deposit_usd, positions, decile FROM dec"
)

DECILE_TOTALS_SQL = with_ctes(*decile_ctes()) + """SELECT d.day, d.decile, CAST(COUNT(*) AS BIGINT) AS depositors,
       SUM(d.deposit_usd) AS deposit_usd, SUM(p.debt_usd) AS debt_usd,
       MIN(d.deposit_usd) AS min_deposit_usd, MAX(d.deposit_usd) AS max_deposit_usd
FROM dec d JOIN depositors p USING (day, user_address)
GROUP BY d.day, d.decile"""

RATE_WEIGHTED_YIELD_BY_DECILE_SQL = with_ctes(*decile_ctes("= DATE '2025-06-30'"), """rates AS (
    SELECT day, underlyingAsset AS asset,
           MAX(CASE WHEN regexp_full_match(liquidityRate, '[0-9]+') THEN CAST(liquidityRate AS DOUBLE) * 1e-27 END) AS supply_rate,
           MAX(CASE WHEN regexp_full_match(variableBorrowRate, '[0-9]+') THEN CAST(variableBorrowRate AS DOUBLE) * 1e-27 END) AS borrow_rate
    FROM reserve_snapshots GROUP BY 1, 2
)""") + """SELECT d.decile, CAST(COUNT(DISTINCT v.user_address) AS BIGINT) AS depositors,
       COALESCE(SUM(v.deposit_usd), 0) AS deposit_usd, COALESCE(SUM(v.debt_usd), 0) AS debt_usd,
       CASE WHEN COALESCE(SUM(v.deposit_usd), 0) = 0 THEN NULL ELSE SUM(v.deposit_usd * r.supply_rate) / SUM(v.deposit_usd) END AS supply_rate,
       CASE WHEN COALESCE(SUM(v.debt_usd), 0) = 0 THEN NULL ELSE SUM(v.debt_usd * r.borrow_rate) / SUM(v.debt_usd) END AS borrow_rate
FROM valued v JOIN dec d USING (day, user_address) LEFT JOIN rates r USING (day, asset)
GROUP BY d.decile"""
