"""Every exact query against an independent DuckDB statement over the same tables."""

import pytest

from lendscope.plans import  emode, health, health_sql
from tests.compare import assert_matches_sql

DECILE_CASES = [
    (health.health_bands_by_decile_query, health_sql.HEALTH_BANDS_BY_DECILE_SQL),
    (health.health_bands_by_decile_over_time_query, health_sql.HEALTH_BANDS_BY_DECILE_OVER_TIME_SQL),
]


@pytest.mark.parametrize("query,sql", DECILE_CASES, ids=[q.__name__ for q, _ in DECILE_CASES])
def test_health_by_decile_matches_sql(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql, rel=1e-7, abs_=1e-6)
