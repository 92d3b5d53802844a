"""DuckDB statement stating the input problems found in the raw tables."""

from __future__ import annotations

INPUT_VIOLATIONS_SQL = """WITH keys AS (SELECT DISTINCT day, underlyingAsset FROM reserve_snapshots),
conflicts AS (
    SELECT day, underlyingAsset FROM (SELECT DISTINCT * FROM reserve_snapshots)
    GROUP BY day, underlyingAsset HAVING COUNT(*) > 1
)
SELECT 'missing_reserve' AS check_name, 'user_balances' AS table_name, b.day,
       concat_ws('/', b.user_address, b.underlyingAsset) AS place, CAST(COUNT(*) AS BIGINT) AS row_count
FROM user_balances b WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.day = b.day AND k.underlyingAsset = b.underlyingAsset)
GROUP BY ALL
UNION ALL
SELECT 'bad_amount', 'user_balances', day, concat_ws('/', user_address, underlyingAsset), CAST(COUNT(*) AS BIGINT)
FROM user_balances
WHERE NOT COALESCE(regexp_full_match(scaledATokenBalance, '[0-9]+') AND regexp_full_match(scaledVariableDebt, '[0-9]+'), FALSE)
GROUP BY ALL
UNION ALL
SELECT 'repeated_balance', 'user_balances', day, concat_ws('/', user_address, underlyingAsset), CAST(SUM(n) AS BIGINT)
FROM (SELECT day, user_address, underlyingAsset, decimals, scaledATokenBalance, scaledVariableDebt, COUNT(*) AS n
      FROM user_balances GROUP BY ALL HAVING COUNT(*) > 1)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'repeated_reserve', 'reserve_snapshots', day, underlyingAsset, CAST(SUM(n) AS BIGINT)
FROM (SELECT day, underlyingAsset, liquidityIndex, variableBorrowIndex, liquidityRate, variableBorrowRate,
             underlyingTokenPriceUSD, reserveLiquidationThreshold, COUNT(*) AS n
      FROM reserve_snapshots GROUP BY ALL HAVING COUNT(*) > 1)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'conflicting_reserve', 'reserve_snapshots', r.day, r.underlyingAsset, CAST(COUNT(*) AS BIGINT)
FROM reserve_snapshots r JOIN conflicts c USING (day, underlyingAsset)
GROUP BY ALL
UNION ALL
SELECT 'null_price', 'reserve_snapshots', day, underlyingAsset, CAST(COUNT(*) AS BIGINT)
FROM reserve_snapshots WHERE underlyingTokenPriceUSD IS NULL OR isnan(underlyingTokenPriceUSD)
GROUP BY ALL
UNION ALL
SELECT 'null_block', 'emode_snapshots', day, active_user_address, CAST(COUNT(*) AS BIGINT)
FROM emode_snapshots WHERE snapshot_block IS NULL
GROUP BY ALL"""
