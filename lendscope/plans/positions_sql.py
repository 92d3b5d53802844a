"""DuckDB statements stating what the position-level plans return.

Written independently of the Spark plans, over the raw tables registered as
views under their own names; the tests compare both. Shared steps are common
table expressions combined with ``with_ctes``.
"""

from __future__ import annotations


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


RESERVES_CTE = """reserves AS (
    SELECT DISTINCT day, underlyingAsset AS asset, liquidityIndex, variableBorrowIndex,
           CASE WHEN isnan(underlyingTokenPriceUSD) THEN NULL ELSE underlyingTokenPriceUSD END AS price,
           reserveLiquidationThreshold / 10000.0 AS liq_threshold
    FROM reserve_snapshots
)"""

VALUED_CTE = """valued AS (
    SELECT b.day, b.user_address, b.underlyingAsset AS asset,
           CAST(b.scaledATokenBalance AS DOUBLE) / pow(10.0, b.decimals) * CAST(r.liquidityIndex AS DOUBLE) * 1e-27 * r.price AS deposit_usd,
           CAST(b.scaledVariableDebt AS DOUBLE) / pow(10.0, b.decimals) * CAST(r.variableBorrowIndex AS DOUBLE) * 1e-27 * r.price AS debt_usd,
           r.liq_threshold
    FROM user_balances b
    JOIN reserves r ON r.day = b.day AND r.asset = b.underlyingAsset
)"""

TOTALS_CTE = """totals AS (
    SELECT day, user_address, COALESCE(SUM(deposit_usd), 0) AS deposit_usd, COALESCE(SUM(debt_usd), 0) AS debt_usd,
           CAST(COUNT(*) AS BIGINT) AS positions
    FROM valued GROUP BY day, user_address
)"""

DEPOSITORS_CTE = """depositors AS (
    SELECT day, user_address, deposit_usd, debt_usd, positions FROM totals WHERE deposit_usd > 100
)"""


def size_band_sql(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN NULL
         WHEN {col} < 1000 THEN 'less than 1000'
         WHEN {col} < 10000 THEN 'between 1000 and 10000'
         WHEN {col} < 100000 THEN 'between 10000 and 100000'
         WHEN {col} < 1000000 THEN 'between 100000 and 1e6'
         ELSE 'more than 1e6' END"""


BASE = (RESERVES_CTE, VALUED_CTE, TOTALS_CTE, DEPOSITORS_CTE)

POSITION_USD_VALUES_SQL = with_ctes(RESERVES_CTE, VALUED_CTE) + "SELECT * FROM valued"

USER_TOTALS_SQL = with_ctes(RESERVES_CTE, VALUED_CTE, TOTALS_CTE) + "SELECT * FROM totals"

DEPOSITORS_SQL = with_ctes(*BASE) + "SELECT day, user_address, deposit_usd, debt_usd FROM depositors"

SIZE_BANDS_SQL = with_ctes(*BASE) + f"""SELECT day, user_address, deposit_usd, debt_usd,
       {size_band_sql('deposit_usd')} AS deposit_category,
       {size_band_sql('debt_usd')} AS debt_category
FROM depositors"""

DEPOSIT_BANDS_OVER_TIME_SQL = with_ctes(*BASE) + f"""SELECT {size_band_sql('deposit_usd')} AS deposit_category,
       CAST(COUNT(*) AS BIGINT) AS count, day
FROM depositors WHERE day BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
GROUP BY ALL"""

DEBT_BANDS_OVER_TIME_SQL = with_ctes(*BASE) + f"""SELECT {size_band_sql('debt_usd')} AS debt_category,
       CAST(COUNT(*) AS BIGINT) AS count, day
FROM depositors WHERE day BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
GROUP BY ALL"""

BORROWER_POSITIONS_SQL = with_ctes(RESERVES_CTE, VALUED_CTE, TOTALS_CTE) + """SELECT v.day, v.user_address, v.asset, v.deposit_usd, v.debt_usd,
       t.deposit_usd AS total_deposit_usd, t.debt_usd AS total_debt_usd
FROM valued v JOIN totals t USING (day, user_address)
WHERE t.debt_usd > 100"""

DEPOSITOR_POSITIONS_SQL = with_ctes(RESERVES_CTE, VALUED_CTE, TOTALS_CTE) + """SELECT v.day, v.user_address, v.asset, v.deposit_usd, v.debt_usd,
       t.deposit_usd AS total_deposit_usd, t.debt_usd AS total_debt_usd
FROM valued v JOIN totals t USING (day, user_address)
WHERE t.deposit_usd > 100"""

COLLATERAL_RATIOS_SQL = with_ctes(RESERVES_CTE, VALUED_CTE, TOTALS_CTE) + """SELECT v.day, v.user_address, v.asset, v.debt_usd,
       CASE WHEN t.deposit_usd = 0 THEN NULL ELSE v.deposit_usd / t.deposit_usd END AS collateral_ratio
FROM valued v JOIN totals t USING (day, user_address)
WHERE t.debt_usd > 100"""
