"""Landing jobs, the valued store, the report run and the input checks against DuckDB statements."""

import pytest

from lendscope.plans import landing, landing_sql, reports, reports_sql, store, violations, violations_sql
from tests.compare import assert_matches_sql, duckdb_over

CASES = [
    (landing.balance_feed_ingest_query, landing_sql.BALANCE_FEED_INGEST_SQL),
    (landing.reserve_feed_ingest_query, landing_sql.RESERVE_FEED_INGEST_SQL),
    (landing.emode_file_ingest_query, landing_sql.EMODE_FILE_INGEST_SQL),
    (landing.event_feed_ingest_query, landing_sql.EVENT_FEED_INGEST_SQL),
    (landing.symbol_table_load_query, landing_sql.SYMBOL_TABLE_LOAD_SQL),
    (store.position_values_store_query, reports_sql.POSITION_VALUES_STORE_SQL),
    (reports.all_reports_run_query, reports_sql.ALL_REPORTS_RUN_SQL),
    (violations.input_violations_query, violations_sql.INPUT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql)


@pytest.mark.parametrize("query,sql", [c for c in CASES if c[0] in (landing.balance_feed_ingest_query, landing.reserve_feed_ingest_query, landing.emode_file_ingest_query, violations.input_violations_query)], ids=["balances", "reserves", "emode", "violations"])
def test_odd_tables_match_sql(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    assert_matches_sql(query(spark, odd), duckdb_over(odd), sql)
