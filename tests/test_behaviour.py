"""Visits, leverage loops and active accounts against SQL and plain scans."""

import datetime as dt
import random

import pytest

from lendscope.plans import behaviour, behaviour_sql
from lendscope.session import work_folder
from lendscope.sources.tables import Tables
from tests.compare import assert_matches_sql

RAW = (
    "day date, action string, reserve string, user string, onBehalfOf string, amount string, transactionHash string, "
    "logIndex int, blockNumber long, blockTimestamp timestamp_ntz"
)
START = dt.datetime(2025, 6, 1, 22)


def event(action, minutes, reserve="A", account="u", log=0, day=0):
    caller, holder = (None, account) if action in ("supply", "borrow") else (account, None)
    ts = START + dt.timedelta(minutes=minutes)
    return (ts.date() + dt.timedelta(days=day), action, reserve, caller, holder, "5", f"tx{minutes}", log, 1, ts)


@pytest.mark.parametrize(
    "query,sql",
    [
        (behaviour.account_sessions_query, behaviour_sql.ACCOUNT_SESSIONS_SQL),
        (behaviour.leverage_loops_query, behaviour_sql.LEVERAGE_LOOPS_SQL),
    ],
)
def test_matches_sql(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql)


def test_sessions_equal_a_plain_split(spark):
    draw = random.Random(2)
    minutes = sorted(draw.sample(range(8000), 300)) + [9000, 9060, 9121]
    rows = [event("repay", m, draw.choice("ABC")) for m in minutes]
    expected, last = [], None
    for r in rows:
        if last is None or r[9] - last > dt.timedelta(hours=1):
            expected.append([r[9], r[9], 0, set()])
        expected[-1][1:] = [r[9], expected[-1][2] + 1, expected[-1][3] | {r[2]}]
        last = r[9]
    again = [(r[0] + dt.timedelta(days=1), *r[1:]) for r in rows[:50]]
    shuffled = rows + again
    draw.shuffle(shuffled)
    found = behaviour.account_sessions(behaviour.distinct_events(spark.createDataFrame(shuffled, RAW))).orderBy("session_start").collect()
    assert [tuple(r)[1:] for r in found] == [(a, b, n, len(s)) for a, b, n, s in expected]
    # 9000 and 9060 are exactly an hour apart, 9121 is later.
    assert [r["events"] for r in found[-2:]] == [2, 1]


def test_loops_need_unbroken_rounds(spark):
    rows = [
        event("supply", 0), event("borrow", 10), event("supply", 200), event("borrow", 210), event("supply", 220),
        event("withdraw", 230), event("borrow", 240), event("supply", 250), event("borrow", 260), event("supply", 260 + 24 * 60),
        event("borrow", 270 + 48 * 60), event("supply", 280 + 48 * 60),
        event("supply", 0, account="v", log=1), event("borrow", 0, account="v", log=2), event("supply", 0, account="v", log=3),
    ]
    rows += [(r[0] + dt.timedelta(days=2), *r[1:]) for r in rows]
    found = behaviour.leverage_loops(behaviour.distinct_events(spark.createDataFrame(rows[::-1], RAW))).collect()
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    assert sorted((r["user_address"], r["loop"], r["round"], r["borrowed_at"]) for r in found) == [
        ("u", 1, 1, at(10)), ("u", 1, 2, at(210)), ("u", 2, 1, at(260)), ("v", 1, 1, at(0)),
    ]


def test_actives_stay_within_their_bound_and_reruns_replace(spark, sf001, duck001):
    exact = {(r[0], r[1]): r[2] for r in duck001.execute(behaviour_sql.ACTIVE_ACCOUNTS_EXACT_SQL).fetchall()}
    found = {(r["day"], r["window_days"]): r["accounts"] for r in behaviour.active_accounts_by_range_query(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= -(-n * 5 // 100) and (n == 0) == (found[k] == 0) for k, n in exact.items())
    path = f"{work_folder(spark, 'test_actives')}/actives"
    events = Tables.at(spark, sf001).events
    behaviour.store_daily_actives(events, path)
    first, last = dt.date(2025, 1, 10), dt.date(2025, 3, 3)
    before = behaviour.active_accounts(spark, path, first, last)
    behaviour.store_daily_actives(events.union(events), path, [first, last])
    assert behaviour.active_accounts(spark, path, first, last) == before > 0
    behaviour.store_daily_actives(events.limit(0), path, [first])
    assert behaviour.active_accounts(spark, path, first, first) == 0
