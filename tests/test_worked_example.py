"""A one-day market small enough to work out by hand.

Assets A (6 decimals, price 1, threshold 80%), B (18 decimals, indices 1.1 and
1.2, price 2000, threshold 75%) and C (8 decimals, price 10, threshold 50%,
no symbol). Expected values follow from the valuation and report rules.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendscope.plans import activity, deciles, health, matrix, positions
from lendscope.sources.tables import balances_from_raw, emode_from_raw, events_from_raw, reserves_from_raw, symbols_from_raw

DAY = dt.date(2025, 6, 30)
RAY = "1" + "0" * 27


def ray(x10: int) -> str:
    """An index of x10 / 10, scaled by 1e27."""
    return str(x10) + "0" * 26


@pytest.fixture(scope="module")
def market(spark):
    reserves = spark.createDataFrame(
        [
            (DAY, "A", RAY, RAY, "0", "0", 1.0, 8000),
            (DAY, "B", ray(11), ray(12), "0", "0", 2000.0, 7500),
            (DAY, "C", RAY, RAY, "0", "0", 10.0, 5000),
            (DAY, "A", RAY, RAY, "0", "0", 1.0, 8000),  # an exact copy counts once
        ],
        "day date, underlyingAsset string, liquidityIndex string, variableBorrowIndex string, liquidityRate string, "
        "variableBorrowRate string, underlyingTokenPriceUSD double, reserveLiquidationThreshold int",
    )
    balances = spark.createDataFrame(
        [
            (DAY, "u1", "A", 6, "3000000000", "2600000000"),
            (DAY, "u1", "B", 18, "1" + "0" * 18, "0"),
            (DAY, "u2", "A", 6, "500000000", "0"),
            (DAY, "u3", "B", 18, "1" + "0" * 19, "8" + "0" * 18),
            (DAY, "u4", "A", 6, "50000000", "0"),
            (DAY, "u4", "C", 8, "0", "2000000000"),
            (DAY, "u5", "C", 8, "0", "3000000000"),
        ],
        "day date, user_address string, underlyingAsset string, decimals int, scaledATokenBalance string, scaledVariableDebt string",
    )
    emode = spark.createDataFrame(
        [(DAY, "u1", 10, 1), (DAY, "u1", 20, 0), (DAY, "u2", 5, 0)],
        "day date, active_user_address string, snapshot_block bigint, emode int",
    )
    symbols = spark.createDataFrame([("A", "AAA", "a"), ("B", "BBB", "b")], "underlyingAsset string, symbol string, name string")
    ev = [(DAY, "supply", "r", "u2", "u1", "1", f"0x{i}", i, 1, dt.datetime(2025, 6, 30, 1)) for i in range(6)]
    ev.append((DAY, "repay", "r", "u3", None, "1", "0x9", 9, 1, dt.datetime(2025, 6, 30, 2)))
    events = spark.createDataFrame(
        ev,
        "day date, action string, reserve string, user string, onBehalfOf string, amount string, transactionHash string, "
        "logIndex int, blockNumber bigint, blockTimestamp timestamp_ntz",
    )
    return {
        "positions": positions.position_values(balances_from_raw(balances), reserves_from_raw(reserves)),
        "reserves": reserves_from_raw(reserves),
        "symbols": symbols_from_raw(symbols),
        "emode": emode_from_raw(emode),
        "events": events_from_raw(events),
    }


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_values_and_size_bands(market):
    totals = by(positions.user_totals(market["positions"]), "user_address")
    assert totals["u1"]["deposit_usd"] == pytest.approx(5200)
    assert totals["u1"]["debt_usd"] == pytest.approx(2600)
    assert totals["u3"]["deposit_usd"] == pytest.approx(22000)
    assert totals["u3"]["debt_usd"] == pytest.approx(19200)
    bands = by(positions.size_bands(positions.depositors(positions.user_totals(market["positions"]))), "user_address")
    assert set(bands) == {"u1", "u2", "u3"}
    assert bands["u2"]["deposit_category"] == "less than 1000"
    assert bands["u1"]["deposit_category"] == "between 1000 and 10000"
    assert bands["u3"]["deposit_category"] == "between 10000 and 100000"
    assert bands["u2"]["debt_category"] == "less than 1000"
    assert bands["u3"]["debt_category"] == "between 10000 and 100000"


def test_health_factors(market):
    hf = by(health.health_factors(health.weighted_totals(market["positions"], market["emode"], DAY, DAY, DAY)), "user_address")
    assert hf["u3"]["hf"] == pytest.approx(20900 / 19200)
    assert hf["u3"]["category"] == "[1, 1.25["
    assert hf["u1"]["hf"] == pytest.approx(4050 / 2600)
    assert hf["u1"]["category"] == "[1.50, 2.00["
    assert hf["u2"]["hf"] == 1e6
    assert hf["u2"]["category"] == "[100, +inf["
    bands = health.health_bands_over_time(health.health_factors(health.weighted_totals(market["positions"], market["emode"], DAY, DAY, DAY)))
    assert sorted(r["hf_ratio"] for r in bands.collect()) == pytest.approx([100 / 3] * 3)


def test_matrix(market):
    m = matrix.collateral_debt_matrix(market["positions"], market["reserves"], market["symbols"], DAY, DAY)
    cells = {(r["asset_from"], r["asset_to"]): r for r in m.collect()}
    assert len(cells) == 9
    assert cells[("A", "A")]["debt"] == pytest.approx(1500)
    assert cells[("B", "A")]["debt"] == pytest.approx(1100)
    assert cells[("B", "B")]["debt"] == pytest.approx(19200)
    assert cells[("A", "C")]["debt"] == pytest.approx(200)
    assert cells[("C", "C")]["debt"] is None
    assert cells[("A", "A")]["debt_ratio"] == pytest.approx(1500 / 22000)
    assert cells[("A", "B")]["debt"] == 0
    assert cells[("A", "C")]["category"] is None
    assert cells[("B", "A")]["category"] == "BBB=>AAA"
    skip = matrix.collateral_debt_matrix(market["positions"], market["reserves"], market["symbols"], DAY, DAY, skip=True)
    assert {(r["asset_from"], r["asset_to"]): r["debt"] for r in skip.collect()}[("C", "C")] == 0


def test_deciles(market):
    deps = positions.depositors(positions.user_totals(market["positions"]))
    plain = by(deciles.user_deposit_deciles(deps), "user_address")
    assert {u: plain[u]["decile"] for u in plain} == {"u2": 1, "u1": 6, "u3": 10}
    weighted = by(deciles.position_weighted_deciles(deps), "user_address")
    assert {u: weighted[u]["decile"] for u in weighted} == {"u2": 1, "u1": 7, "u3": 10}
    m = matrix.collateral_debt_matrix_by_decile(market["positions"], market["reserves"], market["symbols"], DAY, DAY)
    assert m.count() == 90
    d7 = {(r["asset_from"], r["asset_to"]): r["debt"] for r in m.where(F.col("decile") == 7).collect()}
    assert d7[("A", "A")] == pytest.approx(1500) and d7[("B", "A")] == pytest.approx(1100)
    assert m.where((F.col("decile") == 3)).where(F.col("debt_ratio").isNotNull()).count() == 0


def test_activity(market):
    counts = by(activity.interaction_counts(market["events"], DAY), "user_address")
    assert {u: counts[u]["count"] for u in counts} == {"u1": 6, "u3": 1}
    bands = activity.activity_bands_by_decile(activity.snapshot_activity(market["positions"], market["events"], DAY))
    got = sorted((r["decile"], r["category"], r["count"], r["count_ratio"]) for r in bands.collect())
    assert got == [(1, "< 1/month", 1, 1.0), (6, "1/month to 1/week", 1, 1.0), (10, "< 1/month", 1, 1.0)]


def test_missing_reserve_fails(spark, market):
    bal = spark.createDataFrame([(DAY, "u9", "Z", 6, "1", "0")], "day date, user_address string, asset string, decimals int, scaled_deposit string, scaled_debt string")
    with pytest.raises(Exception, match="without reserve"):
        positions.user_totals(positions.position_values(bal, market["reserves"])).collect()


def test_bad_amount_fails(spark, market):
    bal = spark.createDataFrame([(DAY, "u9", "A", 6, "1.5", "0")], "day date, user_address string, asset string, decimals int, scaled_deposit string, scaled_debt string")
    with pytest.raises(Exception, match="not a digit string"):
        positions.user_totals(positions.position_values(bal, market["reserves"])).collect()


def test_huge_amount_stays_finite(spark, market):
    bal = spark.createDataFrame([(DAY, "u9", "A", 24, "9" * 78, "0")], "day date, user_address string, asset string, decimals int, scaled_deposit string, scaled_debt string")
    v = positions.position_values(bal, market["reserves"]).collect()[0]["deposit_usd"]
    assert v == pytest.approx(1e54, rel=1e-9)


def test_missing_reserve_can_be_dropped(spark, market):
    bal = spark.createDataFrame(
        [(DAY, "u9", "Z", 6, "1", "0"), (DAY, "u9", "A", 6, "2000000", "0")],
        "day date, user_address string, asset string, decimals int, scaled_deposit string, scaled_debt string",
    )
    rows = positions.position_values(bal, market["reserves"], on_missing_reserve="drop").collect()
    assert [(r["asset"], r["deposit_usd"]) for r in rows] == [("A", pytest.approx(2.0))]
