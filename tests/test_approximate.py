"""Approximate queries stay within their stated bounds of the exact ones."""

import math

from lendscope.plans import activity, deciles


def test_approx_cuts_rank_error(spark, sf001):
    deps = deciles._depositors(spark, sf001).select("day", "deposit_usd").collect()
    by_day = {}
    for r in deps:
        by_day.setdefault(r["day"], []).append(r["deposit_usd"])
    cuts = deciles.approx_deposit_quantile_cuts_query(spark, sf001).collect()
    eps = 0.01
    for r in cuts:
        xs = by_day[r["day"]]
        n, k = len(xs), r["k"]
        below = sum(1 for x in xs if x <= r["cut"])
        assert r["cut"] in xs
        assert math.floor(n * (k / 10 - eps)) <= below <= math.ceil(n * (k / 10 + eps)) or (k == 0 and below >= 1)
        if k == 0:
            assert r["cut"] == min(xs)
        if k == 10:
            assert r["cut"] == max(xs)


def test_approx_deciles_misplace_few(spark, sf001):
    exact = {(r["day"], r["user_address"]): r["decile"] for r in deciles.user_deposit_deciles_query(spark, sf001).collect()}
    approx = {(r["day"], r["user_address"]): r["decile"] for r in deciles.approx_user_deposit_deciles_query(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    per_day = {}
    for key, d in exact.items():
        diff = abs(d - approx[key])
        assert diff <= 1
        per_day.setdefault(key[0], []).append(diff)
    for diffs in per_day.values():
        assert sum(1 for d in diffs if d) <= math.ceil(0.02 * len(diffs))


def test_approx_distinct_actors(spark, sf001):
    exact = {(r["day"], r["action"]): r for r in activity.event_counts_over_time_query(spark, sf001).collect()}
    approx = {(r["day"], r["action"]): r for r in activity.approx_distinct_actors_query(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a["events"] == e["events"]
        assert abs(a["actors"] - e["actors"]) <= math.ceil(0.05 * e["actors"])
        assert (a["actors"] == 0) == (e["actors"] == 0)
