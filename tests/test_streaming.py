"""Streaming jobs end with the same rows as their batch statements, and a
restart on the same checkpoint neither loses nor repeats input."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from lendscope.plans import health
from lendscope.session import work_folder
from lendscope.sources.tables import Tables
from lendscope.streaming import queries, streaming_sql
from lendscope.streaming.common import table_stream
from lendscope.streaming.jobs import stream_block_day_counts, stream_health_bands, stream_interaction_counts
from tests.compare import assert_matches_sql, assert_same_rows

CASES = [
    (queries.streaming_interaction_counts_query, streaming_sql.STREAMING_INTERACTION_COUNTS_SQL),
    (queries.streaming_emode_state_query, streaming_sql.STREAMING_EMODE_STATE_SQL),
    (queries.streaming_event_counts_by_block_day_query, streaming_sql.STREAMING_EVENT_COUNTS_BY_BLOCK_DAY_SQL),
    (queries.streaming_health_bands_query, streaming_sql.STREAMING_HEALTH_BANDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_final_result(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql, rel=1e-7, abs_=1e-6)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_of_tables_of_several_files(spark, split_tables, duck001, query, sql):
    assert_matches_sql(query(spark, split_tables), duck001, sql, rel=1e-7, abs_=1e-6)


def test_restart_repeats_nothing(spark, sf001, duck001):
    work = work_folder(spark, "test_restart")
    stream_interaction_counts(table_stream(spark, sf001, "protocol_events.parquet"), work)
    # The same checkpoint again: no new files, so no new counts.
    again = stream_interaction_counts(table_stream(spark, sf001, "protocol_events.parquet"), work)
    assert_matches_sql(again, duck001, streaming_sql.STREAMING_INTERACTION_COUNTS_SQL)


def test_health_bands_across_batches(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables.at(spark, root)
    raw = t.raw("user_balances")
    folder = work_folder(spark, "test_stream_days")
    edges = [dt.date(2025, 5, 1), dt.date(2025, 5, 11), dt.date(2025, 6, 2), dt.date(2025, 7, 1)]
    # Three files in day order, each ending mid-stream, so days complete across batches.
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = raw.where((F.col("day") >= lo) & (F.col("day") < hi)).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/in/part{i}")
        time.sleep(1.1)
    os.makedirs(f"{folder}/feed".removeprefix("file:"), exist_ok=True)
    src = folder.removeprefix("file:")
    for i in range(3):
        f = next(n for n in os.listdir(f"{src}/in/part{i}") if n.endswith(".parquet"))
        os.link(f"{src}/in/part{i}/{f}", f"{src}/feed/user_balances_{i}.parquet")
        time.sleep(1.1)
    stream = table_stream(spark, f"{folder}/feed", "user_balances_*.parquet")
    got = stream_health_bands(stream, t.reserves, t.emode, f"{folder}/work")
    want = health.health_bands_over_time_query(spark, root)
    assert_same_rows(got.toPandas(), want.toPandas(), rel=1e-9, abs_=1e-9)


def test_health_bands_of_a_day_split_over_two_runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables.at(spark, root)
    raw = t.raw("user_balances")
    folder = work_folder(spark, "test_stream_split_day")
    first, second = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    half = F.pmod(F.xxhash64("user_address"), F.lit(2)) == 0
    for part in (half & (F.col("day") == first), (~half & (F.col("day") == first)) | (F.col("day") == second)):
        raw.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        got = stream_health_bands(table_stream(spark, f"{folder}/feed", "*.parquet"), t.reserves, t.emode, f"{folder}/work")
    want = health.health_bands_over_time_query(spark, root).where(F.col("day") <= second)
    assert_same_rows(got.toPandas(), want.toPandas(), rel=1e-9, abs_=1e-9)


def test_block_days_do_not_depend_on_the_session_time_zone(spark, sf001, duck001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = stream_block_day_counts(table_stream(spark, sf001, "protocol_events.parquet"), work_folder(spark, "test_zone"))
        assert_matches_sql(got, duck001, streaming_sql.STREAMING_EVENT_COUNTS_BY_BLOCK_DAY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_block_days_are_published_once_final(spark):
    """Days more than three before the latest one are published; the others, and
    events without a time, when the run ends."""
    folder = work_folder(spark, "test_block_days")
    schema = "action string, blockTimestamp timestamp_ntz"
    days = lambda *numbers: [("supply", dt.datetime(2025, 5, n, 12)) for n in numbers]
    deliveries = [days(1, 2, 5) + [("supply", None)], days(2, 6), days(10)]
    seen = []
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        got = stream_block_day_counts(table_stream(spark, f"{folder}/feed", "*.parquet"), f"{folder}/work")
        seen.append({(None if r[0] is None else r[0].day): r[2] for r in got.collect()})
    assert seen == [{1: 1, 2: 1, 5: 1, None: 1}, {1: 1, 2: 2, 5: 1, 6: 1, None: 1}, {1: 1, 2: 2, 5: 1, 6: 1, 10: 1, None: 1}]
