"""Dormant-borrower alerts: the whole table at once, and feeds that arrive bit by bit."""

import datetime as dt

from pyspark.sql import functions as F

from lendscope.session import work_folder
from lendscope.sources.tables import Tables
from lendscope.streaming.common import table_stream
from lendscope.streaming.dormancy import dormant_borrower_alerts_query, stream_dormant_borrowers
from lendscope.streaming.streaming_sql import DORMANT_BORROWER_ALERTS_SQL
from tests.compare import assert_matches_sql


def test_alerts_match_sql(spark, sf001, duck001):
    found = dormant_borrower_alerts_query(spark, sf001)
    assert found.count() > 0
    assert_matches_sql(found, duck001, DORMANT_BORROWER_ALERTS_SQL, rel=1e-7)


def test_alerts_from_tables_of_several_files(spark, split_tables, duck001):
    assert_matches_sql(dormant_borrower_alerts_query(spark, split_tables), duck001, DORMANT_BORROWER_ALERTS_SQL, rel=1e-7)


def test_alerts_come_when_due_and_once_over_restarts(spark, sf001, duck001):
    t = Tables.at(spark, sf001)
    folder = work_folder(spark, "test_dormancy")
    raw, cuts = t.raw("protocol_events"), [dt.date(2024, 10, 1), dt.date(2025, 5, 20), dt.date(2025, 6, 12), dt.date(2025, 7, 9)]
    seen = []
    for after, upto in zip(cuts, cuts[1:]):
        part = raw.where((F.col("day") > F.lit(after)) & (F.col("day") <= F.lit(upto)))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        # Each call is a new run that goes on from the checkpoint.
        feed = table_stream(spark, f"{folder}/feed", "*.parquet")
        given = stream_dormant_borrowers(feed, t.balances, t.reserves, f"{folder}/work")
        newest = raw.where(F.col("day") <= F.lit(upto)).agg(F.max(F.to_date("blockTimestamp"))).first()[0]
        assert all(r["alert_day"] + dt.timedelta(days=3) < newest for r in given.collect())
        seen.append(given.count())
    assert 0 < seen[0] < seen[1] < seen[2]
    assert_matches_sql(given, duck001, DORMANT_BORROWER_ALERTS_SQL, rel=1e-7)
