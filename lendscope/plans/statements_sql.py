"""What the account statements return, as a DuckDB statement."""

ACCOUNT_STATEMENTS_SQL = """
WITH periods(first, last) AS (VALUES (DATE '2025-05-01', DATE '2025-05-31'), (DATE '2025-05-31', DATE '2025-06-30')),
index AS (
    SELECT DISTINCT day, "underlyingAsset" AS asset, 'deposit' AS side, CAST("liquidityIndex" AS DOUBLE) AS idx FROM reserve_snapshots
    UNION ALL
    SELECT DISTINCT day, "underlyingAsset", 'debt', CAST("variableBorrowIndex" AS DOUBLE) FROM reserve_snapshots),
once AS (SELECT DISTINCT * FROM user_balances),
held AS (
    SELECT day, user_address, "underlyingAsset" AS asset, 'deposit' AS side, CAST("scaledATokenBalance" AS DOUBLE) AS amount FROM once
    UNION ALL
    SELECT day, user_address, "underlyingAsset", 'debt', CAST("scaledVariableDebt" AS DOUBLE) FROM once),
balances AS (
    SELECT last AS period_end, user_address, asset, side,
           sum(CASE WHEN day = first THEN amount * i.idx * 1e-27 ELSE 0 END) AS opening,
           sum(CASE WHEN day = last THEN amount * i.idx * 1e-27 ELSE 0 END) AS closing,
           sum(CASE WHEN day < last THEN amount * (n.idx - i.idx) * 1e-27 ELSE 0 END) AS interest,
           bool_or(amount <> 0) AS used
    FROM held h JOIN periods ON day BETWEEN first AND last
    JOIN index i USING (day, asset, side)
    LEFT JOIN index n ON n.day = h.day + 1 AND n.asset = h.asset AND n.side = h.side
    GROUP BY 1, 2, 3, 4),
events AS (
    SELECT DISTINCT * FROM protocol_events WHERE action IN ('supply', 'borrow', 'withdraw', 'repay')),
flows AS (
    SELECT last AS period_end, CASE WHEN action IN ('supply', 'borrow') THEN "onBehalfOf" ELSE "user" END AS user_address,
           reserve AS asset, CASE WHEN action IN ('supply', 'withdraw') THEN 'deposit' ELSE 'debt' END AS side,
           sum(CASE WHEN action IN ('supply', 'borrow') THEN CAST(amount AS DOUBLE) ELSE 0 END) AS added,
           sum(CASE WHEN action IN ('withdraw', 'repay') THEN CAST(amount AS DOUBLE) ELSE 0 END) AS removed
    FROM events JOIN periods ON day > first AND day <= last
    WHERE amount IS NOT NULL AND reserve IS NOT NULL GROUP BY 1, 2, 3, 4),
both_sides AS (
    SELECT period_end, user_address, asset, side, coalesce(opening, 0) AS opening, coalesce(added, 0) AS added,
           coalesce(removed, 0) AS removed, coalesce(interest, 0) AS interest, coalesce(closing, 0) AS closing,
           coalesce(used, false) OR added IS NOT NULL AS used
    FROM balances FULL JOIN flows USING (period_end, user_address, asset, side))
SELECT period_end, user_address, asset, side, opening, added, removed, interest, closing,
       closing - opening - added + removed - interest AS unexplained
FROM both_sides WHERE used AND user_address IS NOT NULL
"""
