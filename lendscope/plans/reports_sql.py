"""DuckDB statements stating what the report run and the valued store hold."""

from __future__ import annotations

from lendscope.plans import activity_sql, health_sql, matrix_sql, positions_sql
from lendscope.plans.positions_sql import RESERVES_CTE, with_ctes

_REPORTS = {
    "deposits_repartition_over_time": positions_sql.DEPOSIT_BANDS_OVER_TIME_SQL,
    "debt_repartition_over_time": positions_sql.DEBT_BANDS_OVER_TIME_SQL,
    "hf_over_time": health_sql.HEALTH_BANDS_OVER_TIME_SQL,
    "ata_rep_over_time": matrix_sql.COLLATERAL_DEBT_MATRIX_OVER_TIME_SQL,
    "hf_per_decile": health_sql.HEALTH_BANDS_BY_DECILE_SQL,
    "ata_rep_per_decile": matrix_sql.COLLATERAL_DEBT_MATRIX_BY_DECILE_SQL,
    "inter_per_decile": activity_sql.ACTIVITY_BANDS_BY_DECILE_SQL,
}

ALL_REPORTS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS row_count FROM (\n{sql}\n)" for name, sql in _REPORTS.items()
)

POSITION_VALUES_STORE_SQL = with_ctes(RESERVES_CTE) + """SELECT b.day, b.user_address, b.underlyingAsset AS asset, b.decimals,
       CAST(b.scaledATokenBalance AS DOUBLE) / pow(10.0, b.decimals) * CAST(r.liquidityIndex AS DOUBLE) * 1e-27 * r.price AS deposit_usd,
       CAST(b.scaledVariableDebt AS DOUBLE) / pow(10.0, b.decimals) * CAST(r.variableBorrowIndex AS DOUBLE) * 1e-27 * r.price AS debt_usd,
       r.liq_threshold
FROM user_balances b JOIN reserves r ON r.day = b.day AND r.asset = b.underlyingAsset"""
