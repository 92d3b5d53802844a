"""DuckDB statements stating what the market plans return."""

from __future__ import annotations

from lendscope.plans.positions_sql import BASE, RESERVES_CTE, TOTALS_CTE, VALUED_CTE, with_ctes

START = "DATE '2025-05-01'"
STOP = "DATE '2025-06-30'"

DAILY_MARKET_TOTALS_SQL = with_ctes(RESERVES_CTE, VALUED_CTE, TOTALS_CTE) + """SELECT day, CAST(COUNT(*) AS BIGINT) AS accounts,
       CAST(COUNT(*) FILTER (WHERE deposit_usd > 100) AS BIGINT) AS depositors,
       CAST(COUNT(*) FILTER (WHERE debt_usd > 100) AS BIGINT) AS borrowers,
       SUM(deposit_usd) AS deposit_usd, SUM(debt_usd) AS debt_usd
FROM totals GROUP BY day"""

ASSET_EXPOSURE_OVER_TIME_SQL = with_ctes(RESERVES_CTE, VALUED_CTE) + """SELECT r.day, r.asset, s.symbol, r.price AS price_usd,
       COALESCE((SELECT SUM(v.deposit_usd) FROM valued v WHERE v.day = r.day AND v.asset = r.asset), 0.0) AS deposit_usd,
       COALESCE((SELECT SUM(v.debt_usd) FROM valued v WHERE v.day = r.day AND v.asset = r.asset), 0.0) AS debt_usd,
       (SELECT CAST(COUNT(DISTINCT b.user_address) AS BIGINT) FROM user_balances b
         WHERE b.day = r.day AND b.underlyingAsset = r.asset AND ltrim(b.scaledATokenBalance, '0') <> '') AS suppliers,
       (SELECT CAST(COUNT(DISTINCT b.user_address) AS BIGINT) FROM user_balances b
         WHERE b.day = r.day AND b.underlyingAsset = r.asset AND ltrim(b.scaledVariableDebt, '0') <> '') AS debtors
FROM reserves r LEFT JOIN reserve_symbols s ON s.underlyingAsset = r.asset"""

TOP_DEPOSITORS_SQL = with_ctes(RESERVES_CTE, VALUED_CTE, TOTALS_CTE) + """SELECT day, CAST(rank AS INTEGER) AS rank, user_address, deposit_usd, debt_usd, share FROM (
    SELECT day, user_address, deposit_usd, debt_usd,
           row_number() OVER (PARTITION BY day ORDER BY deposit_usd DESC, user_address ASC) AS rank,
           CASE WHEN SUM(deposit_usd) OVER (PARTITION BY day) = 0 THEN NULL
                ELSE deposit_usd / SUM(deposit_usd) OVER (PARTITION BY day) END AS share
    FROM totals
) WHERE rank <= 10"""

DEPOSITOR_CHURN_OVER_TIME_SQL = with_ctes(*BASE) + f"""SELECT d.day,
       CAST((SELECT COUNT(*) FROM depositors c WHERE c.day = d.day
              AND NOT EXISTS (SELECT 1 FROM depositors p WHERE p.day = d.day - 1 AND p.user_address = c.user_address)) AS BIGINT) AS joined,
       CAST((SELECT COUNT(*) FROM depositors p WHERE p.day = d.day - 1
              AND NOT EXISTS (SELECT 1 FROM depositors c WHERE c.day = d.day AND c.user_address = p.user_address)) AS BIGINT) AS departed,
       CAST((SELECT COUNT(*) FROM depositors c WHERE c.day = d.day
              AND EXISTS (SELECT 1 FROM depositors p WHERE p.day = d.day - 1 AND p.user_address = c.user_address)) AS BIGINT) AS stayed
FROM (SELECT DISTINCT day FROM depositors WHERE day > {START} AND day <= {STOP}) d"""


UTILIZATION_OVER_TIME_SQL = """WITH listed AS (
    SELECT DISTINCT day, underlyingAsset AS asset, CAST(liquidityIndex AS DOUBLE) * 1e-27 AS li, CAST(variableBorrowIndex AS DOUBLE) * 1e-27 AS bi,
           CAST(liquidityRate AS DOUBLE) * 1e-27 AS supply_rate, CAST(variableBorrowRate AS DOUBLE) * 1e-27 AS borrow_rate
    FROM reserve_snapshots
), held AS (
    SELECT day, underlyingAsset AS asset, SUM(CAST(scaledATokenBalance AS DOUBLE) / pow(10.0, decimals)) AS deposits,
           SUM(CAST(scaledVariableDebt AS DOUBLE) / pow(10.0, decimals)) AS debt
    FROM user_balances GROUP BY ALL
), tokens AS (
    SELECT day, asset, COALESCE(deposits * li, 0) AS deposits, COALESCE(debt * bi, 0) AS debt, supply_rate, borrow_rate
    FROM listed LEFT JOIN held USING (day, asset)
)
SELECT t.day, t.asset, s.symbol, deposits, debt, CASE WHEN deposits <> 0 THEN debt / deposits END AS utilization, supply_rate, borrow_rate
FROM tokens t LEFT JOIN reserve_symbols s ON s.underlyingAsset = t.asset"""

DEPOSITOR_COHORT_RETENTION_SQL = with_ctes(
    *BASE,
    f"""ranged AS (
    SELECT *, CAST(date_trunc('week', day) AS DATE) AS week FROM depositors WHERE day BETWEEN {START} AND {STOP}
)""",
    "cohorts AS (SELECT user_address, MIN(week) AS cohort_week FROM ranged GROUP BY user_address)",
    "sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_week)",
    f"""weeks AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week, MAX(day) AS closing FROM user_balances
    WHERE day BETWEEN {START} AND {STOP} GROUP BY 1
)""",
) + """SELECT s.cohort_week, w.week, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(COUNT(DISTINCT r.user_address) AS BIGINT) AS retained,
       COUNT(DISTINCT r.user_address) / s.cohort_size AS retention,
       COALESCE(SUM(r.deposit_usd) FILTER (WHERE r.day = w.closing), 0) AS deposit_usd
FROM sizes s JOIN weeks w ON w.week >= s.cohort_week JOIN cohorts c ON c.cohort_week = s.cohort_week
LEFT JOIN ranged r ON r.user_address = c.user_address AND r.week = w.week
GROUP BY s.cohort_week, w.week, s.cohort_size"""

UNUSUAL_MARKET_DAYS_SQL = """
WITH held AS (
    SELECT day, "underlyingAsset" AS asset, sum(CAST("scaledATokenBalance" AS DOUBLE)) AS deposits, sum(CAST("scaledVariableDebt" AS DOUBLE)) AS debt
    FROM (SELECT DISTINCT * FROM user_balances) GROUP BY ALL),
listed AS (SELECT DISTINCT day, "underlyingAsset" AS asset, "underlyingTokenPriceUSD" AS price FROM reserve_snapshots),
series AS (
    SELECT day, asset, unnest(['price', 'deposits', 'debt']) AS measure, unnest([price, coalesce(deposits, 0), coalesce(debt, 0)]) AS value
    FROM listed LEFT JOIN held USING (day, asset)),
changes AS (
    SELECT s.day, s.asset, s.measure, p.value AS previous, s.value, s.value / p.value - 1 AS change
    FROM series s JOIN series p ON p.day = s.day - 1 AND p.asset = s.asset AND p.measure = s.measure
    WHERE s.value IS NOT NULL AND p.value <> 0),
usual AS (
    SELECT c.day, c.asset, c.measure, median(h.change) AS m, list(h.change) AS past
    FROM changes c JOIN changes h ON h.asset = c.asset AND h.measure = c.measure AND h.day BETWEEN c.day - 14 AND c.day - 1
    GROUP BY ALL HAVING count(*) = 14)
SELECT day, asset, measure, previous, value, change FROM changes JOIN usual USING (day, asset, measure)
WHERE abs(change) >= 0.05 AND abs(change - m) > 5 * list_median(list_transform(past, lambda x: abs(x - m)))
"""
