"""One bad input row fails every report that reads it, whatever the report uses of it."""

import datetime as dt

import pytest

from lendscope.plans import health, positions
from lendscope.session import work_folder
from lendscope.sources.ingest import ingest_reserve_feed
from lendscope.sources.tables import reserves_from_raw

DAY = dt.date(2025, 6, 30)
RAY = "1" + "0" * 27
RESERVE = (
    "day date, underlyingAsset string, liquidityIndex string, variableBorrowIndex string, liquidityRate string, "
    "variableBorrowRate string, underlyingTokenPriceUSD double, reserveLiquidationThreshold int"
)
BALANCE = "day date, user_address string, asset string, decimals int, scaled_deposit string, scaled_debt string"


def valued(spark, balances, reserves=((DAY, "A", RAY, RAY, "0", "0", 1.0, 8000), (DAY, "N", RAY, RAY, "0", "0", 1.0, None))):
    return positions.position_values(
        spark.createDataFrame(balances, BALANCE), reserves_from_raw(spark.createDataFrame(list(reserves), RESERVE)), DAY, DAY
    )


@pytest.mark.parametrize("deposit,debt", [("500", "0"), ("5", "0"), ("500", "7"), ("0", "0")])
def test_null_threshold_of_a_mode_0_account_fails(spark, deposit, debt):
    rows = valued(spark, [(DAY, "u", "N", 0, deposit, debt), (DAY, "v", "A", 0, "500", "0")])
    emode = spark.createDataFrame([(DAY, "u", 1, 0)], "day date, user_address string, snapshot_block long, emode int")
    with pytest.raises(Exception, match="NULL reserve threshold"):
        health.health_bands_over_time(health.health_factors(health.weighted_totals(rows, emode, DAY, DAY, None))).collect()
    # Another mode has a threshold of its own.
    other = emode.selectExpr("day", "user_address", "snapshot_block", "1 AS emode")
    assert health.health_factors(health.weighted_totals(rows, other, DAY, DAY, None)).count() >= 1


@pytest.mark.parametrize("report", [positions.deposit_bands_over_time, positions.debt_bands_over_time])
@pytest.mark.parametrize(
    "row,message",
    [
        ((DAY, "u", "A", 0, "500", "-5"), "not a digit string"),
        ((DAY, "u", "A", 0, None, "5"), "not a digit string"),
        ((DAY, "u", "unlisted", None, "500", "0"), "without reserve row"),
        ((DAY, "u", "unlisted", 0, "0", "0"), "without reserve row"),
    ],
)
def test_bad_balance_row_fails_both_size_reports(spark, report, row, message):
    with pytest.raises(Exception, match=message):
        report(valued(spark, [row, (DAY, "v", "A", 0, "500", "0")]), DAY, DAY).collect()


def test_reserves_that_differ_in_a_rate_are_a_conflict(spark):
    rows = [(DAY, "A", RAY, RAY, rate, "0", 1.0, 8000) for rate in ("1", "2")]
    with pytest.raises(Exception, match="conflicting reserve"):
        valued(spark, [(DAY, "u", "A", 0, "5", "0")], rows).collect()
    with pytest.raises(Exception, match="conflicting reserve"):
        work = work_folder(spark, "test_conflict")
        ingest_reserve_feed(spark, spark.createDataFrame(rows, RESERVE), f"{work}/landed", f"{work}/bad")
