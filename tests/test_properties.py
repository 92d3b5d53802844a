"""Laws the reports obey on the test tables, and plan shapes that matter at scale."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendscope.plans import activity, deciles, health, matrix, positions
from lendscope.sources.tables import Tables


def test_band_counts_and_shares_add_up(spark, sf001):
    deps = positions.depositors_query(spark, sf001).where(F.col("day").between(dt.date(2025, 5, 1), dt.date(2025, 6, 30)))
    per_day = {r["day"]: r["count"] for r in deps.groupBy("day").count().collect()}
    for query in (positions.deposit_bands_over_time_query, positions.debt_bands_over_time_query):
        sums = defaultdict(int)
        for r in query(spark, sf001).collect():
            sums[r["day"]] += r["count"]
        assert dict(sums) == per_day
    ratios = defaultdict(float)
    for r in health.health_bands_over_time_query(spark, sf001).collect():
        ratios[r["day"]] += r["hf_ratio"]
    assert all(v == pytest.approx(100.0) for v in ratios.values())
    by_decile = defaultdict(float)
    for r in activity.activity_bands_by_decile_query(spark, sf001).collect():
        by_decile[r["decile"]] += r["count_ratio"]
    assert all(v == pytest.approx(1.0) for v in by_decile.values())


def test_skip_matrix_conserves_debt(spark, sf001):
    t = Tables.at(spark, sf001)
    pos = positions.position_values(t.balances, t.reserves, dt.date(2025, 5, 1), dt.date(2025, 6, 30))
    totals = positions.user_totals(pos).where((F.col("debt_usd") > 100) & (F.col("deposit_usd") > 0))
    want = {r["day"]: r["d"] for r in totals.groupBy("day").agg(F.sum("debt_usd").alias("d")).collect()}
    got = {r["day"]: r["d"] for r in matrix.collateral_debt_matrix_over_time_skip_query(spark, sf001).groupBy("day").agg(F.sum("debt").alias("d")).collect()}
    assert got.keys() == want.keys()
    for day, d in want.items():
        assert got[day] == pytest.approx(d, rel=1e-9)


def test_deciles_never_fall_as_deposits_rise(spark, sf001):
    rows = deciles.user_deposit_deciles_query(spark, sf001).collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["day"]].append((r["deposit_usd"], r["decile"]))
    for values in by_day.values():
        values.sort()
        assert all(a[1] <= b[1] for a, b in zip(values, values[1:]))
        assert values[-1][1] == 10


def test_future_emode_files_change_no_earlier_day(spark, sf001):
    t = Tables.at(spark, sf001)
    day = dt.date(2025, 5, 31)
    pos = positions.position_values(t.balances, t.reserves, dt.date(2025, 5, 1), dt.date(2025, 6, 30))
    full = health.weighted_totals(pos, t.emode, dt.date(2025, 5, 1), dt.date(2025, 6, 30), None).where(F.col("day") <= day)
    cut = health.weighted_totals(pos, t.emode.where(F.col("day") <= day), dt.date(2025, 5, 1), dt.date(2025, 6, 30), None).where(F.col("day") <= day)
    assert sorted(full.collect()) == sorted(cut.collect())


def test_partition_count_changes_nothing(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = deciles.position_weighted_deciles_query(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(three) == sorted(deciles.position_weighted_deciles_query(spark, sf001).collect())


REPORTS = [
    positions.deposit_bands_over_time_query,
    health.health_bands_over_time_query,
    matrix.collateral_debt_matrix_over_time_query,
    health.health_bands_by_decile_query,
    matrix.collateral_debt_matrix_by_decile_query,
    activity.activity_bands_by_decile_query,
]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_plan_does_not_grow_with_the_date_range(spark, sf001):
    t = Tables.at(spark, sf001)

    def size(stop):
        pos = positions.position_values(t.balances, t.reserves, dt.date(2025, 5, 1), stop)
        plan = health.health_bands_over_time(health.health_factors(health.weighted_totals(pos, t.emode, dt.date(2025, 5, 1), stop, None)))
        return plan._jdf.queryExecution().optimizedPlan().toString().count("\n")

    assert size(dt.date(2025, 5, 7)) == size(dt.date(2025, 6, 30))
