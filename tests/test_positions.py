import pytest

from lendscope.plans import positions as P
from lendscope.plans import positions_sql as S
from tests.compare import assert_matches_sql

CASES = [
    (P.position_usd_values_query, S.POSITION_USD_VALUES_SQL),
    (P.user_totals_query, S.USER_TOTALS_SQL),
    (P.depositors_query, S.DEPOSITORS_SQL),
    (P.size_bands_query, S.SIZE_BANDS_SQL),
    (P.deposit_bands_over_time_query, S.DEPOSIT_BANDS_OVER_TIME_SQL),
    (P.debt_bands_over_time_query, S.DEBT_BANDS_OVER_TIME_SQL),
    (P.borrower_positions_query, S.BORROWER_POSITIONS_SQL),
    (P.depositor_positions_query, S.DEPOSITOR_POSITIONS_SQL),
    (P.collateral_ratios_query, S.COLLATERAL_RATIOS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql)
