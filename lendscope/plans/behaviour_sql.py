"""What the reports on account behaviour return, as DuckDB statements."""

_DISTINCT_EVENTS = """
    SELECT DISTINCT * FROM (
        SELECT CASE WHEN action IN ('supply', 'borrow') THEN "onBehalfOf" ELSE "user" END AS actor, * EXCLUDE (day)
        FROM protocol_events WHERE action IN ('supply', 'borrow', 'withdraw', 'repay'))
    WHERE actor IS NOT NULL AND "blockTimestamp" IS NOT NULL
"""

ACCOUNT_SESSIONS_SQL = f"""
WITH e AS ({_DISTINCT_EVENTS}),
marked AS (
    SELECT *, CASE WHEN "blockTimestamp" - lag("blockTimestamp") OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
    FROM e WINDOW w AS (PARTITION BY actor ORDER BY "blockTimestamp")),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY actor ORDER BY "blockTimestamp") AS visit FROM marked)
SELECT actor AS user_address, min("blockTimestamp") AS session_start, max("blockTimestamp") AS session_end,
       count(*) AS events, count(DISTINCT reserve) AS assets
FROM numbered GROUP BY actor, visit
"""

LEVERAGE_LOOPS_SQL = f"""
WITH e AS (
    SELECT *, row_number() OVER (PARTITION BY actor ORDER BY "blockTimestamp", "logIndex", "transactionHash", action, reserve, amount) AS n
    FROM ({_DISTINCT_EVENTS})
    WHERE reserve IS NOT NULL AND amount IS NOT NULL AND "transactionHash" IS NOT NULL AND "logIndex" IS NOT NULL),
rounds AS (
    SELECT b.actor, b.n, b."blockTimestamp" AS borrowed_at, b.reserve AS borrowed_asset, b.amount AS borrowed_amount,
           s."blockTimestamp" AS supplied_at, s.reserve AS supplied_asset, s.amount AS supplied_amount
    FROM e b JOIN e p ON p.actor = b.actor AND p.n = b.n - 1 JOIN e s ON s.actor = b.actor AND s.n = b.n + 1
    WHERE b.action = 'borrow' AND p.action = 'supply' AND s.action = 'supply'
      AND b."blockTimestamp" - p."blockTimestamp" <= INTERVAL 24 HOUR AND s."blockTimestamp" - b."blockTimestamp" <= INTERVAL 24 HOUR),
loops AS (
    SELECT *, n - 2 * row_number() OVER (PARTITION BY actor ORDER BY n) AS chain FROM rounds)
SELECT actor AS user_address, CAST(dense_rank() OVER (PARTITION BY actor ORDER BY chain) AS INTEGER) AS loop,
       CAST(row_number() OVER (PARTITION BY actor, chain ORDER BY n) AS INTEGER) AS round,
       borrowed_at, borrowed_asset, borrowed_amount, supplied_at, supplied_asset, supplied_amount
FROM loops
"""

# The exact numbers, of which the stored summaries give estimates.
ACTIVE_ACCOUNTS_EXACT_SQL = """
WITH days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM protocol_events),
acted AS (
    SELECT DISTINCT day, CASE WHEN action IN ('supply', 'borrow') THEN "onBehalfOf" ELSE "user" END AS actor
    FROM protocol_events WHERE action IN ('supply', 'borrow', 'withdraw', 'repay'))
SELECT d.day, w.window_days, count(DISTINCT a.actor) AS accounts
FROM days d CROSS JOIN (VALUES (1), (7), (30)) w(window_days)
LEFT JOIN acted a ON a.day BETWEEN d.day - (w.window_days - 1) AND d.day
GROUP BY ALL
"""
