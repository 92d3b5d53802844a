"""DuckDB statements stating the final results of the streaming jobs once the
whole input has been read."""

from __future__ import annotations

from lendscope.plans.activity_sql import ACTORS_CTE
from lendscope.plans.health_sql import HEALTH_BANDS_OVER_TIME_SQL, OBS_CTE
from lendscope.plans.positions_sql import RESERVES_CTE, VALUED_CTE, with_ctes

STREAMING_INTERACTION_COUNTS_SQL = with_ctes(ACTORS_CTE) + """SELECT actor AS user_address, CAST(COUNT(*) AS BIGINT) AS count
FROM actors WHERE action IN ('supply', 'borrow', 'withdraw', 'repay') AND actor IS NOT NULL
GROUP BY actor"""

STREAMING_EMODE_STATE_SQL = with_ctes(OBS_CTE) + """SELECT user_address, snapshot_block, fday AS day, emode FROM (
    SELECT *, row_number() OVER (PARTITION BY user_address
                                 ORDER BY snapshot_block DESC, fday DESC, emode DESC NULLS LAST) AS rn
    FROM obs
) WHERE rn = 1"""

STREAMING_EVENT_COUNTS_BY_BLOCK_DAY_SQL = """SELECT CAST(blockTimestamp AS DATE) AS block_day, action, CAST(COUNT(*) AS BIGINT) AS events
FROM protocol_events GROUP BY ALL"""

STREAMING_HEALTH_BANDS_SQL = HEALTH_BANDS_OVER_TIME_SQL
DORMANT_BORROWER_ALERTS_SQL = with_ctes(
    RESERVES_CTE,
    VALUED_CTE,
    """active AS (
    SELECT DISTINCT CASE WHEN action IN ('supply', 'borrow') THEN "onBehalfOf" ELSE "user" END AS user_address,
           CAST(blockTimestamp AS DATE) AS last_active
    FROM protocol_events WHERE action IN ('supply', 'borrow', 'withdraw', 'repay') AND blockTimestamp IS NOT NULL),
quiet AS (
    SELECT *, last_active + 30 AS alert_day, lead(last_active) OVER (PARTITION BY user_address ORDER BY last_active) AS following
    FROM active WHERE user_address IS NOT NULL)""",
) + """SELECT user_address, last_active, alert_day, sum(debt_usd) AS debt_usd
FROM quiet JOIN valued USING (user_address) WHERE valued.day = alert_day AND (following IS NULL OR following > alert_day)
  AND alert_day + 3 < (SELECT CAST(max(blockTimestamp) AS DATE) FROM protocol_events)
GROUP BY user_address, last_active, alert_day HAVING sum(debt_usd) > 100"""
