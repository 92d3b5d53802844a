"""DuckDB statements stating what the activity plans return."""

from __future__ import annotations

from lendscope.plans.deciles_sql import decile_ctes
from lendscope.plans.health_sql import hf_ctes
from lendscope.plans.positions_sql import RESERVES_CTE
from lendscope.plans.positions_sql import with_ctes

START = "DATE '2025-05-01'"
STOP = "DATE '2025-06-30'"

ACTORS_CTE = """actors AS (
    SELECT day, action,
           CASE WHEN action IN ('supply', 'borrow') THEN onBehalfOf ELSE "user" END AS actor,
           transactionHash, logIndex
    FROM protocol_events
)"""

COUNTS_CTE = f"""counts AS (
    SELECT actor AS user_address, CAST(COUNT(*) AS BIGINT) AS count FROM actors
    WHERE action IN ('supply', 'borrow', 'withdraw', 'repay') AND actor IS NOT NULL
      AND day BETWEEN {STOP} - 186 AND {STOP}
    GROUP BY actor
)"""


def activity_band_sql(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN NULL
         WHEN {col} < 6 THEN '< 1/month'
         WHEN {col} < 6 * 30.5 / 7 THEN '1/month to 1/week'
         WHEN {col} < 6 * 30.5 THEN '1/week to 1/day'
         WHEN {col} < 6 * 30.5 * 5 THEN '1/day to 5/day'
         ELSE '> 5/day' END"""


EVENT_ACTORS_SQL = with_ctes(ACTORS_CTE) + """SELECT day, action, actor, transactionHash, logIndex FROM actors
WHERE action IN ('supply', 'borrow', 'withdraw', 'repay')"""

INTERACTION_COUNTS_SQL = with_ctes(ACTORS_CTE, COUNTS_CTE) + "SELECT user_address, count FROM counts"

INTERACTION_COUNTS_BY_KIND_SQL = with_ctes(ACTORS_CTE) + f"""SELECT actor AS user_address, action, CAST(COUNT(*) AS BIGINT) AS count
FROM actors
WHERE action IN ('supply', 'borrow', 'withdraw', 'repay') AND actor IS NOT NULL
  AND day BETWEEN {STOP} - 186 AND {STOP}
GROUP BY ALL"""

_SNAPSHOT = (*decile_ctes(f"= {STOP}"), ACTORS_CTE, COUNTS_CTE, f"""activity AS (
    SELECT d.user_address, d.deposit_usd, d.decile, COALESCE(c.count, 0) AS count,
           {activity_band_sql('COALESCE(c.count, 0)')} AS category
    FROM dec d LEFT JOIN counts c USING (user_address)
)""")

DEPOSITOR_ACTIVITY_SQL = with_ctes(*_SNAPSHOT) + "SELECT user_address, deposit_usd, decile, count, category FROM activity"

ACTIVITY_BANDS_BY_DECILE_SQL = with_ctes(*_SNAPSHOT) + """SELECT decile, category, count, count / SUM(count) OVER (PARTITION BY decile) AS count_ratio
FROM (SELECT decile, category, CAST(COUNT(*) AS BIGINT) AS count FROM activity GROUP BY ALL)"""

ACTIVITY_BANDS_OVER_TIME_SQL = with_ctes(*decile_ctes(), ACTORS_CTE, """daily_activity AS (
    SELECT d.day, d.user_address, d.decile,
           (SELECT COUNT(*) FROM actors a
            WHERE a.actor = d.user_address AND a.action IN ('supply', 'borrow', 'withdraw', 'repay')
              AND a.day BETWEEN d.day - 186 AND d.day) AS n
    FROM dec d
)""") + f"""SELECT day, decile, category, count, count / SUM(count) OVER (PARTITION BY day, decile) AS count_ratio
FROM (SELECT day, decile, {activity_band_sql('n')} AS category, CAST(COUNT(*) AS BIGINT) AS count
      FROM daily_activity GROUP BY ALL)"""

EVENT_COUNTS_OVER_TIME_SQL = with_ctes(ACTORS_CTE) + """SELECT day, action, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT actor) AS BIGINT) AS actors
FROM actors GROUP BY ALL"""

CREDIT_DELEGATION_GROUPS_SQL = """WITH RECURSIVE edges AS (
    SELECT "user" AS a, onBehalfOf AS b FROM protocol_events
    WHERE action = 'borrow' AND "user" IS NOT NULL AND onBehalfOf IS NOT NULL AND "user" <> onBehalfOf
), undirected AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
), reach(n, r) AS (
    SELECT a, b FROM undirected
    UNION
    SELECT reach.n, undirected.b FROM reach JOIN undirected ON reach.r = undirected.a
)
SELECT n AS user_address, MIN(r) AS group_id, CAST(COUNT(DISTINCT r) AS BIGINT) AS group_size
FROM reach GROUP BY n"""

EVENT_VOLUME_USD_OVER_TIME_SQL = with_ctes(RESERVES_CTE) + """SELECT e.day, e.action, e.reserve AS asset, CAST(COUNT(*) AS BIGINT) AS events,
       SUM(CASE WHEN regexp_full_match(e.amount, '[0-9]+') THEN CAST(e.amount AS DOUBLE) END
           / pow(10.0, d.decimals) * r.price) AS volume_usd
FROM protocol_events e
LEFT JOIN (SELECT underlyingAsset, MAX(decimals) AS decimals FROM user_balances GROUP BY 1) d ON d.underlyingAsset = e.reserve
LEFT JOIN reserves r ON r.day = e.day AND r.asset = e.reserve
GROUP BY e.day, e.action, e.reserve"""

LIQUIDATIONS_OVER_TIME_SQL = with_ctes(*hf_ctes(None)) + f"""SELECT e.day, e.reserve AS asset, s.symbol, CAST(COUNT(*) AS BIGINT) AS liquidations,
       CAST(COUNT(DISTINCT e."user") AS BIGINT) AS accounts,
       CASE WHEN e.day - 1 IN (SELECT day FROM user_balances WHERE day BETWEEN {START} AND {STOP}) THEN
       CAST(COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM hfb h WHERE h.user_address = e."user" AND h.day = e.day - 1 AND h.hf < 1)
                                THEN e."user" END) AS BIGINT) END AS flagged_before
FROM protocol_events e LEFT JOIN reserve_symbols s ON s.underlyingAsset = e.reserve
WHERE e.action = 'liquidation_call'
GROUP BY e.day, e.reserve, s.symbol"""
