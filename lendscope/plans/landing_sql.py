"""DuckDB statements stating what the landing jobs land."""

from __future__ import annotations

BALANCE_FEED_INGEST_SQL = """SELECT day, user_address, underlyingAsset AS asset, decimals,
       scaledATokenBalance AS scaled_deposit, scaledVariableDebt AS scaled_debt
FROM user_balances
WHERE user_address IS NOT NULL AND underlyingAsset IS NOT NULL AND decimals IS NOT NULL AND decimals >= 0
  AND regexp_full_match(scaledATokenBalance, '[0-9]+') AND regexp_full_match(scaledVariableDebt, '[0-9]+')"""

RESERVE_FEED_INGEST_SQL = """SELECT DISTINCT day, underlyingAsset AS asset, liquidityIndex AS liquidity_index,
       variableBorrowIndex AS borrow_index,
       CASE WHEN isnan(underlyingTokenPriceUSD) THEN NULL ELSE underlyingTokenPriceUSD END AS price_usd,
       reserveLiquidationThreshold AS liq_threshold_bps
FROM reserve_snapshots
WHERE underlyingAsset IS NOT NULL
  AND regexp_full_match(liquidityIndex, '[0-9]+') AND regexp_full_match(variableBorrowIndex, '[0-9]+')"""

EMODE_FILE_INGEST_SQL = """SELECT DISTINCT day, active_user_address AS user_address, snapshot_block, emode
FROM emode_snapshots WHERE active_user_address IS NOT NULL AND snapshot_block IS NOT NULL"""

EVENT_FEED_INGEST_SQL = """SELECT day, action, "user" AS caller, onBehalfOf AS on_behalf_of, transactionHash, logIndex
FROM protocol_events WHERE action IS NOT NULL"""

SYMBOL_TABLE_LOAD_SQL = "SELECT underlyingAsset AS asset, symbol FROM reserve_symbols"
