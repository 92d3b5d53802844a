"""DuckDB statements stating what the e-mode and health plans return.

E-mode state is found by brute force: for every account-day, the best
observation among all files dated up to that day.
"""

from __future__ import annotations

from lendscope.plans.deciles_sql import decile_ctes
from lendscope.plans.positions_sql import RESERVES_CTE, VALUED_CTE, with_ctes

START = "DATE '2025-05-01'"
STOP = "DATE '2025-06-30'"

OBS_CTE = """obs AS (
    SELECT day AS fday, active_user_address AS user_address, snapshot_block, emode
    FROM emode_snapshots WHERE active_user_address IS NOT NULL
)"""


def asof_cte(history_start: str | None) -> str:
    lower = f"AND o.fday >= {history_start}" if history_start else ""
    return f"""account_days AS (
    SELECT DISTINCT day, user_address FROM valued WHERE day BETWEEN {START} AND {STOP}
), ranked_obs AS (
    SELECT a.day, a.user_address, o.emode,
           row_number() OVER (PARTITION BY a.day, a.user_address
                              ORDER BY o.snapshot_block DESC, o.fday DESC, o.emode DESC NULLS LAST) AS rn
    FROM account_days a JOIN obs o ON o.user_address = a.user_address AND o.fday <= a.day {lower}
), emode_at AS (
    SELECT a.day, a.user_address, r.emode, r.user_address IS NOT NULL AS has_record
    FROM account_days a LEFT JOIN (SELECT * FROM ranked_obs WHERE rn = 1) r USING (day, user_address)
)"""


def hf_ctes(history_start: str | None) -> tuple[str, ...]:
    return (
        RESERVES_CTE,
        VALUED_CTE,
        OBS_CTE,
        asof_cte(history_start),
        """thresholds AS (
    SELECT v.day, v.user_address, v.asset, v.deposit_usd, v.debt_usd, s.emode, s.has_record,
           CASE WHEN s.emode = 0 THEN v.liq_threshold ELSE 0.95 END AS threshold
    FROM valued v JOIN emode_at s USING (day, user_address)
)""",
        """weighted AS (
    SELECT day, user_address, COALESCE(SUM(deposit_usd), 0) AS deposit_usd, COALESCE(SUM(debt_usd), 0) AS debt_usd,
           COALESCE(SUM(threshold * deposit_usd), 0) AS weighted_collateral_usd,
           ANY_VALUE(emode) AS emode, BOOL_OR(has_record) AS has_record
    FROM thresholds GROUP BY day, user_address
)""",
        f"""hf AS (
    SELECT day, user_address, deposit_usd, debt_usd, weighted_collateral_usd, emode, has_record,
           CASE WHEN debt_usd = 0 THEN 1000000.0 ELSE weighted_collateral_usd / debt_usd END AS hf
    FROM weighted WHERE deposit_usd > 100
), hfb AS (
    SELECT *, {health_band_sql('hf')} AS category FROM hf
)""",
    )


def health_band_sql(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN NULL
         WHEN {col} < 1 THEN '[0, 1['
         WHEN {col} < 1.25 THEN '[1, 1.25['
         WHEN {col} < 1.5 THEN '[1.25, 1.50['
         WHEN {col} < 2 THEN '[1.50, 2.00['
         WHEN {col} < 3 THEN '[2.00, 3.00['
         WHEN {col} < 4 THEN '[3.00, 4.00['
         WHEN {col} < 5 THEN '[4.00, 5.00['
         WHEN {col} < 100 THEN '[5.00, 100['
         ELSE '[100, +inf[' END"""


EMODE_LATEST_SQL = with_ctes(OBS_CTE) + f"""SELECT user_address, snapshot_block, fday AS day, emode FROM (
    SELECT *, row_number() OVER (PARTITION BY user_address
                                 ORDER BY snapshot_block DESC, fday DESC, emode DESC NULLS LAST) AS rn
    FROM obs WHERE fday <= {STOP}
) WHERE rn = 1"""

EMODE_INTERVALS_SQL = with_ctes(
    OBS_CTE,
    """file_days AS (SELECT DISTINCT user_address, fday AS day FROM obs)""",
    """winners AS (
    SELECT d.user_address, d.day, o.snapshot_block, o.emode,
           row_number() OVER (PARTITION BY d.user_address, d.day
                              ORDER BY o.snapshot_block DESC, o.fday DESC, o.emode DESC NULLS LAST) AS rn
    FROM file_days d JOIN obs o ON o.user_address = d.user_address AND o.fday <= d.day
)""",
    """changes AS (
    SELECT user_address, day, snapshot_block, emode,
           lag(snapshot_block) OVER w AS prev_block, lag(emode) OVER w AS prev_emode,
           row_number() OVER w AS pos
    FROM winners WHERE rn = 1
    WINDOW w AS (PARTITION BY user_address ORDER BY day)
)""",
) + """SELECT user_address, day AS valid_from, lead(day) OVER (PARTITION BY user_address ORDER BY day) AS valid_to,
       snapshot_block, emode
FROM changes
WHERE pos = 1 OR snapshot_block IS DISTINCT FROM prev_block OR emode IS DISTINCT FROM prev_emode"""

EMODE_ASOF_SQL = with_ctes(RESERVES_CTE, VALUED_CTE, OBS_CTE, asof_cte(START)) + "SELECT day, user_address, emode, has_record FROM emode_at"

EFFECTIVE_THRESHOLDS_SQL = with_ctes(*hf_ctes(START)[:5]) + "SELECT day, user_address, asset, emode, threshold FROM thresholds"

USER_WEIGHTED_TOTALS_SQL = with_ctes(*hf_ctes(START)[:6]) + (
    "SELECT day, user_address, deposit_usd, debt_usd, weighted_collateral_usd FROM weighted"
)

HEALTH_FACTORS_SQL = with_ctes(*hf_ctes(START)) + (
    "SELECT day, user_address, deposit_usd, debt_usd, weighted_collateral_usd, emode, hf, category FROM hfb"
)

_BANDS = """SELECT category, quantity, day, 100 * quantity / SUM(quantity) OVER (PARTITION BY day) AS hf_ratio
FROM (SELECT day, category, CAST(COUNT(*) AS BIGINT) AS quantity FROM hfb GROUP BY day, category)"""

HEALTH_BANDS_OVER_TIME_SQL = with_ctes(*hf_ctes(START)) + _BANDS

HEALTH_BANDS_OVER_TIME_FULL_HISTORY_SQL = with_ctes(*hf_ctes(None)) + _BANDS

AT_RISK_ACCOUNTS_SQL = with_ctes(*hf_ctes(None)) + """SELECT day, user_address, deposit_usd, debt_usd, hf,
       debt_usd - weighted_collateral_usd AS shortfall_usd
FROM hfb WHERE hf < 1"""

HEALTH_BAND_TRANSITIONS_SQL = with_ctes(*hf_ctes(None)) + f"""SELECT c.day, p.category AS from_category, c.category AS to_category,
       CAST(COUNT(*) AS BIGINT) AS accounts
FROM hfb c JOIN hfb p ON p.user_address = c.user_address AND p.day = c.day - 1
WHERE c.day > {START}
GROUP BY ALL"""

EMODE_USAGE_OVER_TIME_SQL = with_ctes(*hf_ctes(None)) + """SELECT day, emode, has_record, CAST(COUNT(*) AS BIGINT) AS depositors,
       SUM(deposit_usd) AS deposit_usd
FROM hfb GROUP BY ALL"""

DEBT_BY_HEALTH_BAND_OVER_TIME_SQL = with_ctes(*hf_ctes(START)) + """SELECT day, category, depositors, debt_usd, deposit_usd, weighted_collateral_usd,
       CASE WHEN SUM(debt_usd) OVER (PARTITION BY day) = 0 THEN NULL
            ELSE debt_usd / SUM(debt_usd) OVER (PARTITION BY day) END AS debt_ratio
FROM (SELECT day, category, CAST(COUNT(*) AS BIGINT) AS depositors, SUM(debt_usd) AS debt_usd,
             SUM(deposit_usd) AS deposit_usd, SUM(weighted_collateral_usd) AS weighted_collateral_usd
      FROM hfb GROUP BY day, category)"""

_SHOCK_RESERVES = """reserves AS (
    SELECT r.day, r.asset, r.liquidityIndex, r.variableBorrowIndex,
           CASE WHEN r.asset = (SELECT asset FROM top_asset) THEN r.price * 0.7 ELSE r.price END AS price,
           r.liq_threshold
    FROM base_reserves r WHERE r.day = DATE '2025-06-30'
)"""

HEALTH_BANDS_PRICE_SHOCK_SQL = with_ctes(
    RESERVES_CTE.replace("reserves AS (", "base_reserves AS (", 1),
    VALUED_CTE.replace("valued AS (", "base_valued AS (", 1).replace("JOIN reserves r", "JOIN base_reserves r"),
    """top_asset AS (
    SELECT asset FROM base_valued WHERE day = DATE '2025-06-30' GROUP BY asset
    ORDER BY SUM(deposit_usd) DESC NULLS LAST, asset LIMIT 1
)""",
    _SHOCK_RESERVES,
    *hf_ctes(None)[1:],
).replace(f"BETWEEN {START} AND {STOP}", "BETWEEN DATE '2025-06-30' AND DATE '2025-06-30'") + """SELECT category, accounts, accounts / SUM(accounts) OVER () AS share
FROM (SELECT category, CAST(COUNT(*) AS BIGINT) AS accounts FROM hfb GROUP BY category)"""


def _by_decile_sql(day_filter: str, keys: str) -> str:
    ctes = with_ctes(*decile_ctes(day_filter), *hf_ctes(None)[2:]).replace(
        f"BETWEEN {START} AND {STOP}", day_filter
    )
    return ctes + f"""SELECT {keys}, category, hf, hf / SUM(hf) OVER (PARTITION BY {keys}) AS hf_ratio FROM (
    SELECT {', '.join('h.' + k if k == 'day' else 'd.' + k for k in keys.split(', '))}, h.category, CAST(COUNT(*) AS BIGINT) AS hf
    FROM hfb h JOIN dec d USING (day, user_address) GROUP BY ALL
)"""


HEALTH_BANDS_BY_DECILE_SQL = _by_decile_sql("= DATE '2025-06-30'", "decile")

HEALTH_BANDS_BY_DECILE_OVER_TIME_SQL = _by_decile_sql(f"BETWEEN {START} AND {STOP}", "day, decile")

LIQUIDATION_EXPOSURE_OVER_TIME_SQL = with_ctes(*hf_ctes(None)) + """SELECT v.day, v.asset, CAST(COUNT(DISTINCT v.user_address) AS BIGINT) AS accounts,
       COALESCE(SUM(v.deposit_usd), 0) AS deposit_usd, COALESCE(SUM(v.debt_usd), 0) AS debt_usd
FROM valued v JOIN hfb h USING (day, user_address)
WHERE h.hf < 1
GROUP BY v.day, v.asset"""

EMODE_CATEGORY_EXPOSURE_SQL = with_ctes(*hf_ctes(None)) + """SELECT day, emode, has_record, CAST(COUNT(*) AS BIGINT) AS depositors,
       SUM(deposit_usd) AS deposit_usd, SUM(debt_usd) AS debt_usd, SUM(weighted_collateral_usd) AS weighted_collateral_usd
FROM hfb GROUP BY ALL"""

LIQUIDATION_PRICE_LEVELS_SQL = with_ctes(
    *hf_ctes(None),
    """assets AS (
    SELECT user_address, asset, SUM(COALESCE(deposit_usd, 0)) AS d, SUM(COALESCE(debt_usd, 0)) AS b,
           SUM(COALESCE(threshold * deposit_usd, 0)) AS w
    FROM thresholds WHERE day = DATE '2025-06-30' GROUP BY ALL
)""",
    """drops AS (
    SELECT a.asset, a.d, h.debt_usd, (h.weighted_collateral_usd - h.debt_usd) / (a.w - a.b) AS fall
    FROM assets a JOIN hf h ON h.user_address = a.user_address AND h.day = DATE '2025-06-30'
    WHERE h.debt_usd > 0 AND h.hf >= 1 AND a.w > a.b
)""",
) + """SELECT l.asset, s.symbol, l.drop_from_pct, l.accounts, l.collateral_usd, l.debt_usd FROM (
    SELECT asset, CAST(5 * floor(100 * fall / 5) AS INTEGER) AS drop_from_pct, CAST(COUNT(*) AS BIGINT) AS accounts,
           SUM(d) AS collateral_usd, SUM(debt_usd) AS debt_usd
    FROM drops WHERE fall < 1 GROUP BY ALL
) l LEFT JOIN reserve_symbols s ON s.underlyingAsset = l.asset"""
