"""Landing jobs: every record lands or is set aside, reruns replace, resumes skip."""

import datetime as dt

from pyspark.sql import functions as F

from lendscope.plans import emode
from lendscope.session import work_folder
from lendscope.sources.ingest import (
    ingest_balance_feed,
    ingest_emode_files,
    ingest_event_feed,
    ingest_reserve_feed,
    load_symbol_table,
    read_landed,
)
from lendscope.sources.tables import Tables, emode_from_raw


def _paths(spark, job):
    w = work_folder(spark, job)
    return f"{w}/landed", f"{w}/quarantine"


def test_balance_landing_accounts_for_every_record(spark, data_dir):
    t = Tables.at(spark, f"{data_dir}/odd")
    raw = t.raw("user_balances")
    landed_path, quarantine_path = _paths(spark, "test_balances")
    first = ingest_balance_feed(spark, raw, landed_path, quarantine_path, days=[dt.date(2025, 5, 1)])
    assert first.select("day").distinct().count() == 1
    landed = ingest_balance_feed(spark, raw, landed_path, quarantine_path)
    quarantined = read_landed(spark, quarantine_path)
    n_landed = landed.count()
    assert n_landed + quarantined.count() == raw.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    # Rerunning a day replaces it.
    again = ingest_balance_feed(spark, raw, landed_path, quarantine_path, days=[dt.date(2025, 5, 1)])
    assert again.count() == n_landed
    ingest_balance_feed(spark, raw.where(F.col("day") == dt.date(2025, 5, 1)), landed_path, quarantine_path)
    assert read_landed(spark, landed_path).count() == n_landed


def test_reserve_landing_one_row_per_key(spark, data_dir):
    raw = Tables.at(spark, f"{data_dir}/odd").raw("reserve_snapshots")
    landed = ingest_reserve_feed(spark, raw, *_paths(spark, "test_reserves"))
    assert landed.count() == landed.select("day", "asset").distinct().count()
    assert landed.where(F.isnan("price_usd")).count() == 0


def test_emode_landing_keeps_latest_state(spark, sf001):
    raw = Tables.at(spark, sf001).raw("emode_snapshots")
    landed = ingest_emode_files(spark, raw, *_paths(spark, "test_emode"))
    from_landed = emode.emode_latest(landed, dt.date(2025, 6, 30))
    direct = emode.emode_latest(emode_from_raw(raw), dt.date(2025, 6, 30))
    assert sorted(from_landed.collect()) == sorted(direct.collect())


def test_event_landing_partitions_hold_their_rows(spark, sf001):
    raw = Tables.at(spark, sf001).raw("protocol_events")
    landed = ingest_event_feed(spark, raw, *_paths(spark, "test_events"))
    want = raw.groupBy("day", "action").count()
    got = landed.groupBy("day", "action").count()
    assert sorted(want.collect()) == sorted(got.collect())


def test_symbol_table_keeps_symbols_exactly(spark, sf001):
    raw = Tables.at(spark, sf001).raw("reserve_symbols")
    got = load_symbol_table(raw)
    assert sorted(got.collect()) == sorted(raw.select(F.col("underlyingAsset").alias("asset"), "symbol").collect())


def test_landing_a_named_day_again_replaces_it(spark, sf001):
    day = dt.date(2025, 5, 1)
    raw = Tables.at(spark, sf001).raw("user_balances").where(F.col("day") == day)
    landed_path, quarantine_path = _paths(spark, "test_rerun")
    ingest_balance_feed(spark, raw, landed_path, quarantine_path, days=[day])
    corrected = raw.withColumn("scaledATokenBalance", F.lit("7"))
    again = ingest_balance_feed(spark, corrected, landed_path, quarantine_path, days=[day])
    assert {r[0] for r in again.select("scaled_deposit").distinct().collect()} == {"7"}
    all_bad = raw.withColumn("scaledATokenBalance", F.lit("7\n"))
    assert ingest_balance_feed(spark, all_bad, landed_path, quarantine_path, days=[day]).count() == 0
    assert read_landed(spark, quarantine_path).count() == raw.count()
    ingest_balance_feed(spark, raw, landed_path, quarantine_path, days=[day])
    assert read_landed(spark, quarantine_path).count() == 0


def test_a_day_read_by_one_task_is_written_by_several(spark, sf001):
    """A task sorts what it writes, so none may hold all that another has read."""
    day = dt.date(2025, 5, 1)
    raw = Tables.at(spark, sf001).raw("user_balances").where(F.col("day") == day).coalesce(1)
    landed_path, quarantine_path = _paths(spark, "test_spread")
    # Without this, Spark merges the small parts of a small table.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        landed = ingest_balance_feed(spark, raw, landed_path, quarantine_path, days=[day])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = [r["count"] for r in landed.groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == raw.count() and max(rows) < 0.75 * sum(rows)
