"""Operators against brute-force versions on small rows built here, with ties,
repeats and NULLs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lendscope.operators.attribution import item_sums, pair_contributions
from lendscope.operators.components import connected_components
from lendscope.operators.latest import asof_join, latest_per_key, validity_intervals
from lendscope.operators.quantiles import bucket_by_cuts, exact_quantile_cuts


def brute_cuts(values, steps=10):
    xs = sorted(values)
    n = len(xs)
    out = []
    for k in range(steps + 1):
        lo, rem = divmod((n - 1) * k, steps)
        cut = xs[lo] if rem == 0 else xs[lo] + (rem / steps) * (xs[lo + 1] - xs[lo])
        out.append(cut)
    return out


@pytest.mark.parametrize("weighted", [False, True])
def test_exact_cuts_and_buckets(spark, weighted):
    rng = random.Random(11 + weighted)
    rows = []
    for g in range(40):
        n = rng.choice([1, 2, 3, 7, 10, 11, 25, 60])
        pool = [round(rng.uniform(0, 50), rng.choice([0, 1, 3])) for _ in range(rng.choice([1, 3, n]))]
        for i in range(n):
            rows.append((g, f"u{i}", rng.choice(pool), rng.randint(1, 4) if weighted else 1))
    rows.append((99, "x", None, 1))  # a NULL value is ignored; its group has no cuts
    df = spark.createDataFrame(rows, "g int, u string, x double, w int")
    cuts = exact_quantile_cuts(df, ["g"], "x", "w" if weighted else None)
    got = {}
    for r in cuts.collect():
        got.setdefault(r["g"], {})[r["k"]] = r["cut"]
    buckets = {(r["g"], r["u"]): r["decile"] for r in bucket_by_cuts(df.where(F.col("x").isNotNull()), cuts, ["g"], "x").collect()}
    for g in range(40):
        vals = [x for gg, _, x, w in rows if gg == g for _ in range(w)]
        want = brute_cuts(vals)
        assert [got[g][k] for k in range(11)] == pytest.approx(want, rel=1e-12, abs=1e-12)
        for gg, u, x, w in rows:
            if gg == g:
                assert buckets[(g, u)] == 1 + sum(1 for c in want[1:10] if x >= c)
    assert 99 not in got


def brute_latest(obs, cutoff, start=None):
    best = {}
    for day, user, block, mode in obs:
        if day > cutoff or (start and day < start):
            continue
        key = (block, day, -1 if mode is None else mode)
        if user not in best or key > best[user][0]:
            best[user] = (key, mode)
    return {u: v[1] for u, v in best.items()}


def test_intervals_and_asof(spark):
    rng = random.Random(5)
    base = dt.date(2025, 1, 1)
    obs = []
    for _ in range(400):
        d = base + dt.timedelta(days=rng.randint(0, 30))
        # Late files: a block may be older than one already seen.
        obs.append((d, f"a{rng.randint(0, 12)}", rng.randint(0, 40), rng.choice([0, 1, 2, None])))
    obs += obs[:20]  # exact repeats
    df = spark.createDataFrame(obs, "day date, user_address string, snapshot_block bigint, emode int")
    order = ("snapshot_block", "day", "emode")
    intervals = validity_intervals(df, "user_address", "day", order, [], ["snapshot_block", "emode"])
    probes = spark.createDataFrame(
        [(base + dt.timedelta(days=i), f"a{u}") for i in range(-1, 33) for u in range(14)], "day date, user_address string"
    )
    got = {(r["day"], r["user_address"]): (r["_matched"], r["emode"]) for r in asof_join(probes, intervals, "user_address", "day", ["emode"]).collect()}
    for i in range(-1, 33):
        day = base + dt.timedelta(days=i)
        want = brute_latest(obs, day)
        for u in range(14):
            user = f"a{u}"
            matched, mode = got[(day, user)]
            assert matched == (user in want)
            assert mode == want.get(user)
    latest = {r["user_address"]: r["emode"] for r in latest_per_key(df, "user_address", order, []).collect()}
    assert latest == brute_latest(obs, base + dt.timedelta(days=40))


def test_connected_components(spark):
    rng = random.Random(9)
    edges = [(f"n{rng.randint(0, 60):02d}", f"n{rng.randint(0, 60):02d}") for _ in range(45)]
    edges += [("n70", None), (None, "n71"), ("n72", "n72")]  # ignored
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long path
    df = spark.createDataFrame(edges + chain, "a string, b string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df, "a", "b").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges + chain:
        if a is not None and b is not None and a != b:
            parent[find(a)] = find(b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_pair_contributions(spark):
    rng = random.Random(21)
    rows = []
    for u in range(30):
        for _ in range(rng.randint(1, 5)):
            dep = rng.choice([0.0, 10.0, 25.5, None]) if u % 7 == 3 else rng.choice([0.0, 10.0, 25.5])
            debt = rng.choice([0.0, 5.0, 40.0, None]) if u % 11 == 5 else rng.choice([0.0, 5.0, 40.0])
            rows.append((f"u{u}", rng.choice("ABC"), dep, debt))
    rows += rows[:5]  # repeated rows count each time
    df = spark.createDataFrame(rows, "u string, asset string, dep double, debt double")
    got = {
        (r["u"], r["f"], r["t"]): (r["amount"], r["amount_known"])
        for r in pair_contributions(item_sums(df, ["u"], "asset", "dep", "debt"), ["u"], "asset", "f", "t").collect()
    }
    for u in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == u]
        total = sum(r[2] or 0.0 for r in mine)
        cells = {}
        for c in mine:
            for b in mine:
                ratio = None if total == 0 or c[2] is None else c[2] / total
                contrib = None if ratio is None or b[3] is None else b[3] * ratio
                cells.setdefault((c[1], b[1]), []).append(contrib)
        for (f, t), contribs in cells.items():
            amount, known = got[(u, f, t)]
            if any(x is None for x in contribs):
                assert amount is None
            else:
                assert amount == pytest.approx(sum(contribs), rel=1e-12, abs=1e-12)
            assert known == pytest.approx(sum(x for x in contribs if x is not None), rel=1e-12, abs=1e-12)
        assert len([k for k in got if k[0] == u]) == len(cells)


def test_exact_cuts_do_not_depend_on_reused_shuffles(spark):
    values = spark.range(200_000).select((F.col("id") % 2).alias("g"), (F.xxhash64("id") / 1e9).alias("x"))
    want = {
        (r["g"], k): v
        for r in values.groupBy("g").agg(F.expr("percentile(x, array(0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1))").alias("p")).collect()
        for k, v in enumerate(r["p"])
    }
    names = ("spark.sql.adaptive.enabled", "spark.sql.exchange.reuse")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "false")
        got = {(r["g"], r["k"]): r["cut"] for r in exact_quantile_cuts(values, ["g"], "x").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * abs(want[k]) for k in want)


def test_item_sums_shuffle_once(spark):
    rows = spark.range(100).selectExpr("id % 7 as account", "id % 3 as item", "1.0d as held", "2.0d as owed")
    sums = item_sums(rows, ["account"], "item", "held", "owed")
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r["_rows"] * 1.0, r["_rows"] * 2.0) == (r["_wsum"], r["_asum"]) for r in sums.collect()} == {True}
    assert {(r["account"], r["_wtotal"]) for r in sums.collect()} == {(a, 15.0 if a < 2 else 14.0) for a in range(7)}
