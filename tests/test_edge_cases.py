"""Boundary cases of the report rules, on rows built here."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lendscope.config import ACTIVITY_EDGES, ACTIVITY_LABELS, HEALTH_EDGES, HEALTH_LABELS, SIZE_EDGES, SIZE_LABELS
from lendscope.functions import band_label
from lendscope.plans import activity, deciles, health, matrix, positions
from lendscope.session import work_folder
from lendscope.sources.ingest import BALANCE_FEED_SCHEMA, read_json_feed
from lendscope.sources.tables import emode_from_raw, events_from_raw, reserves_from_raw

DAY = dt.date(2025, 6, 30)
RAY = "1" + "0" * 27


def _bands(spark, values, edges, labels):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "i int, v double")
    rows = df.select("i", band_label(F.col("v"), edges, labels).alias("b")).collect()
    return [labels.index(r["b"]) + 1 if r["b"] is not None else None for r in sorted(rows)]


def test_edges_take_the_upper_band(spark):
    assert _bands(spark, [999.999, 1000.0, 999999.0, 1e6, None], SIZE_EDGES, SIZE_LABELS) == [1, 2, 4, 5, None]
    assert _bands(spark, [0.99, 1.0, 1.25, 99.9, 100.0], HEALTH_EDGES, HEALTH_LABELS) == [1, 2, 3, 8, 9]
    counts = [5, 6, 26, 27, 182, 183, 914, 915]
    assert _bands(spark, counts, ACTIVITY_EDGES, ACTIVITY_LABELS) == [1, 2, 2, 3, 3, 4, 4, 5]


def _reserves(spark, rows):
    return reserves_from_raw(
        spark.createDataFrame(
            rows,
            "day date, underlyingAsset string, liquidityIndex string, variableBorrowIndex string, liquidityRate string, "
            "variableBorrowRate string, underlyingTokenPriceUSD double, reserveLiquidationThreshold int",
        )
    )


def _balances(spark, rows):
    return spark.createDataFrame(rows, "day date, user_address string, asset string, decimals int, scaled_deposit string, scaled_debt string")


def test_floor_is_strict(spark):
    # USD values given directly: the 1e-27 index factor could move a value off the edge.
    pos = spark.createDataFrame(
        [(DAY, "at", "A", 100.0, 100.0, 0.8), (DAY, "above", "A", 100.5, 100.5, 0.8)],
        "day date, user_address string, asset string, deposit_usd double, debt_usd double, liq_threshold double",
    )
    assert [r["user_address"] for r in positions.depositors(positions.user_totals(pos)).collect()] == ["above"]
    assert {r["user_address"] for r in positions.borrower_positions(pos).collect()} == {"above"}


def test_duplicate_reserve_key_fails(spark):
    res = _reserves(spark, [(DAY, "A", RAY, RAY, "0", "0", 1.0, 8000), (DAY, "A", RAY, RAY, "0", "0", 2.0, 8000)])
    bal = _balances(spark, [(DAY, "u", "A", 0, "500", "0")])
    with pytest.raises(Exception, match="conflicting reserve"):
        positions.user_totals(positions.position_values(bal, res)).collect()


def test_nan_price_adds_nothing(spark):
    res = _reserves(spark, [(DAY, "A", RAY, RAY, "0", "0", float("nan"), 8000), (DAY, "B", RAY, RAY, "0", "0", 1.0, 8000)])
    bal = _balances(spark, [(DAY, "u", "A", 0, "500", "0"), (DAY, "u", "B", 0, "300", "0")])
    pos = positions.position_values(bal, res)
    values = {r["asset"]: r["deposit_usd"] for r in pos.collect()}
    assert values["A"] is None
    assert positions.user_totals(pos).collect()[0]["deposit_usd"] == pytest.approx(300)


def test_single_or_equal_depositors_are_decile_ten(spark):
    totals = spark.createDataFrame(
        [(DAY, "solo", 500.0, 1), (DAY + dt.timedelta(days=1), "a", 700.0, 1), (DAY + dt.timedelta(days=1), "b", 700.0, 3)],
        "day date, user_address string, deposit_usd double, positions long",
    )
    got = {(r["day"], r["user_address"]): r["decile"] for r in deciles.user_deposit_deciles(totals).collect()}
    assert set(got.values()) == {10}


def test_zero_row_moves_weighted_cuts_only(spark):
    base = [(DAY, f"u{i}", float(100 + 50 * i), 1) for i in range(12)]
    more = [(d, u, x, p + (1 if u == "u0" else 0)) for d, u, x, p in base]
    schema = "day date, user_address string, deposit_usd double, positions long"
    plain = [r["cut"] for r in deciles.deposit_quantile_cuts(spark.createDataFrame(base, schema)).orderBy("k").collect()]
    plain2 = [r["cut"] for r in deciles.deposit_quantile_cuts(spark.createDataFrame(more, schema)).orderBy("k").collect()]
    w1 = [r["cut"] for r in deciles.deposit_quantile_cuts(spark.createDataFrame(base, schema), weighted=True).orderBy("k").collect()]
    w2 = [r["cut"] for r in deciles.deposit_quantile_cuts(spark.createDataFrame(more, schema), weighted=True).orderBy("k").collect()]
    assert plain == plain2
    assert w1 != w2


def test_emode_before_start_depends_on_history(spark):
    start = DAY
    res = _reserves(spark, [(DAY, "A", RAY, RAY, "0", "0", 1.0, 5000)])
    bal = _balances(spark, [(DAY, "u", "A", 0, "1000", "400")])
    emode = emode_from_raw(
        spark.createDataFrame([(DAY - dt.timedelta(days=10), "u", 7, 0)], "day date, active_user_address string, snapshot_block bigint, emode int")
    )
    pos = positions.position_values(bal, res)
    from_start = health.weighted_totals(pos, emode, start, DAY, start).collect()[0]
    full = health.weighted_totals(pos, emode, start, DAY, None).collect()[0]
    assert from_start["weighted_collateral_usd"] == pytest.approx(950)
    assert full["weighted_collateral_usd"] == pytest.approx(500)


def test_late_file_with_older_block_loses(spark):
    res = _reserves(spark, [(DAY, "A", RAY, RAY, "0", "0", 1.0, 5000)])
    bal = _balances(spark, [(DAY, "u", "A", 0, "1000", "400")])
    emode = emode_from_raw(
        spark.createDataFrame(
            [(DAY - dt.timedelta(days=3), "u", 20, 0), (DAY - dt.timedelta(days=1), "u", 10, 1), (DAY + dt.timedelta(days=1), "u", 30, 1)],
            "day date, active_user_address string, snapshot_block bigint, emode int",
        )
    )
    row = health.weighted_totals(positions.position_values(bal, res), emode, DAY, DAY, None).collect()[0]
    assert row["emode"] == 0


def test_shared_symbol_keeps_cells_apart_and_no_borrowers_means_zeros(spark):
    res = _reserves(spark, [(DAY, "A", RAY, RAY, "0", "0", 1.0, 8000), (DAY, "B", RAY, RAY, "0", "0", 1.0, 8000)])
    symbols = spark.createDataFrame([("A", "SAME"), ("B", "SAME")], "asset string, symbol string")
    bal = _balances(spark, [(DAY, "u", "A", 0, "500", "0")])
    m = matrix.collateral_debt_matrix(positions.position_values(bal, res), res, symbols, DAY, DAY).collect()
    assert len(m) == 4
    assert {r["debt"] for r in m} == {0.0}
    assert {r["debt_ratio"] for r in m} == {None}
    assert {r["category"] for r in m} == {"SAME=>SAME"}


def test_window_includes_day_186_not_187(spark):
    stop = DAY
    rows = [
        (stop - dt.timedelta(days=186), "supply", "r", "c", "in", "1", "0x1", 1, dt.datetime(2025, 1, 1)),
        (stop - dt.timedelta(days=187), "supply", "r", "c", "out", "1", "0x2", 2, dt.datetime(2025, 1, 1)),
        (stop, "flash_loan", "r", "in", None, "1", "0x3", 3, dt.datetime(2025, 1, 1)),
    ]
    events = events_from_raw(
        spark.createDataFrame(
            rows,
            "day date, action string, reserve string, user string, onBehalfOf string, amount string, transactionHash string, "
            "logIndex int, blockTimestamp timestamp_ntz",
        )
    )
    got = {r["user_address"]: r["count"] for r in activity.interaction_counts(events, stop).collect()}
    assert got == {"in": 1}


def test_empty_json_feed_gives_no_rows(spark):
    folder = work_folder(spark, "test_empty_feed").removeprefix("file:")
    os.makedirs(f"{folder}/day=2025-06-30")
    with open(f"{folder}/day=2025-06-30/feed.json", "w") as fh:
        json.dump([], fh)
    assert read_json_feed(spark, folder, BALANCE_FEED_SCHEMA).count() == 0


def test_missing_emode_can_be_set(spark):
    res = _reserves(spark, [(DAY, "A", RAY, RAY, "0", "0", 1.0, 5000)])
    bal = _balances(spark, [(DAY, "u", "A", 0, "1000", "400")])
    emode = emode_from_raw(spark.createDataFrame([], "day date, active_user_address string, snapshot_block bigint, emode int"))
    pos = positions.position_values(bal, res)
    flat = health.weighted_totals(pos, emode, DAY, DAY, None).collect()[0]
    mode0 = health.weighted_totals(pos, emode, DAY, DAY, None, missing_emode=0).collect()[0]
    assert flat["weighted_collateral_usd"] == pytest.approx(950)
    assert mode0["weighted_collateral_usd"] == pytest.approx(500)
