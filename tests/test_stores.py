"""Stored tables kept by daily runs equal the direct queries, also after reruns."""

import datetime as dt

from pyspark.sql import functions as F

from lendscope.plans import activity, emode, health, positions, reports, store, violations
from lendscope.plans.positions_sql import POSITION_USD_VALUES_SQL
from lendscope.session import work_folder
from lendscope.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows


def _same(a, b):
    assert_same_rows(a.toPandas(), b.select(*a.columns).toPandas(), rel=1e-9, abs_=1e-9)


def test_position_values_store_resumes_and_matches(spark, sf001, duck001):
    t = Tables.at(spark, sf001)
    path = f"{work_folder(spark, 'test_store')}/valued"
    # A first run that stops after one week, then a run that resumes.
    store.store_position_values(spark, t.balances, t.reserves, path, dt.date(2025, 5, 1), dt.date(2025, 5, 7))
    stored = store.store_position_values(spark, t.balances, t.reserves, path)
    assert_matches_sql(stored.drop("decimals"), duck001, POSITION_USD_VALUES_SQL)


def test_health_band_upsert_is_idempotent(spark, sf001):
    t = Tables.at(spark, sf001)
    path = f"{work_folder(spark, 'test_upsert')}/report"
    days = [dt.date(2025, 6, 1) + dt.timedelta(days=i) for i in range(4)]
    # Runs out of order, with a rerun.
    for group in ([days[2]], [days[0], days[1]], [days[3]], [days[2]]):
        store.upsert_health_bands(spark, t.balances, t.reserves, t.emode, group, path)
    got = store.read_health_bands(spark, path)
    want = health.health_bands_over_time_query(spark, sf001).where(F.col("day").isin(days))
    _same(got, want)


def test_emode_merge_equals_latest(spark, sf001):
    t = Tables.at(spark, sf001)
    path = f"{work_folder(spark, 'test_emode_state')}/state"
    for cut in (dt.date(2025, 1, 15), dt.date(2025, 1, 15), dt.date(2025, 4, 2), dt.date(2025, 6, 30)):
        store.merge_emode_state(spark, t.emode, path, cut)
    _same(store.read_emode_state(spark, path), emode.emode_latest_query(spark, sf001))


def test_event_count_merge_equals_window_counts(spark, sf001):
    got = store.interaction_count_merge_query(spark, sf001)
    _same(got, activity.interaction_counts_query(spark, sf001))


def test_report_csv_round_trip(spark, sf001):
    got = reports.report_csv_export_query(spark, sf001)
    _same(got, positions.deposit_bands_over_time_query(spark, sf001))


def test_all_reports_counts(spark, sf001):
    got = {r["report"]: r["row_count"] for r in reports.all_reports_run_query(spark, sf001).collect()}
    assert got["deposits_repartition_over_time"] == positions.deposit_bands_over_time_query(spark, sf001).count()
    assert got["hf_over_time"] == health.health_bands_over_time_query(spark, sf001).count()
    assert got["inter_per_decile"] == activity.activity_bands_by_decile_query(spark, sf001).count()
    assert len(got) == 7


def test_violations_on_odd_tables(spark, data_dir):
    odd = f"{data_dir}/odd"
    rows = violations.input_violations_query(spark, odd)
    checks = {r["check_name"] for r in rows.select("check_name").distinct().collect()}
    assert {"bad_amount", "repeated_balance", "repeated_reserve", "null_price", "null_block"} <= checks
    assert "missing_reserve" not in checks


def test_half_written_emode_state_is_not_read(spark):
    days = [dt.date(2025, 5, 1), dt.date(2025, 5, 2)]
    observed = spark.createDataFrame([(d, "0xa", k, k) for k, d in enumerate(days)], "day date, user_address string, snapshot_block long, emode int")
    root = f"{work_folder(spark, 'test_half_written')}/state"
    store.merge_emode_state(spark, observed, root, days[0])
    # What a run stopped during its last write leaves: a version without all its rows.
    observed.where("false").write.parquet(f"{root}/versions/merged_through={days[1]}")
    assert [r["emode"] for r in store.read_emode_state(spark, root).collect()] == [0]
    store.merge_emode_state(spark, observed, root, days[1])
    assert [r["emode"] for r in store.read_emode_state(spark, root).collect()] == [1]


def test_violations_of_missing_and_conflicting_reserves(spark):
    day = dt.date(2025, 5, 1)
    balance = "day date, user_address string, underlyingAsset string, decimals int, scaledATokenBalance string, scaledVariableDebt string"
    held = [(day, "0xa", "0x1", 6, "5", "0"), (day, "0xa", "0x2", 6, "5", "0"), (day, "0xa", "0x2", 6, "5", "0")]
    reserve = (
        "day date, underlyingAsset string, liquidityIndex string, variableBorrowIndex string, liquidityRate string, "
        "variableBorrowRate string, underlyingTokenPriceUSD double, reserveLiquidationThreshold int"
    )
    listed = [(day, "0x1", "1", "1", "1", "1", price, 8000) for price in (1.0, 2.0)]
    emode = spark.createDataFrame([], "day date, active_user_address string, snapshot_block long, emode int")
    found = violations.input_violations(spark.createDataFrame(held, balance), spark.createDataFrame(listed, reserve), emode)
    assert {tuple(r) for r in found.collect()} == {
        ("missing_reserve", "user_balances", day, "0xa/0x2", 2),
        ("repeated_balance", "user_balances", day, "0xa/0x2", 2),
        ("conflicting_reserve", "reserve_snapshots", day, "0x1", 2),
    }


def test_stored_values_follow_corrected_balances(spark, sf001):
    t = Tables.at(spark, sf001)
    day = dt.date(2025, 5, 1)
    path = f"{work_folder(spark, 'test_corrected')}/valued"
    store.store_position_values(spark, t.balances, t.reserves, path, day, day)
    empty = t.balances.withColumn("scaled_deposit", F.lit("0"))
    resumed = store.store_position_values(spark, empty, t.reserves, path, day, day, resume=True)
    assert resumed.agg(F.sum("deposit_usd")).first()[0] > 0
    assert store.store_position_values(spark, empty, t.reserves, path, day, day).agg(F.sum("deposit_usd")).first()[0] == 0
    assert store.store_position_values(spark, empty.where("false"), t.reserves, path, day, day).count() == 0
