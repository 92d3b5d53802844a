"""Account statements, unusual market days and liquidation risk scores."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lendscope.plans import risk_scores, statements, statements_sql
from lendscope.sources.tables import reserves_from_raw
from tests.compare import assert_matches_sql

DAY = dt.date(2025, 5, 1)
BALANCE = "day date, user_address string, asset string, decimals int, scaled_deposit string, scaled_debt string"
RESERVE = (
    "day date, underlyingAsset string, liquidityIndex string, variableBorrowIndex string, liquidityRate string, "
    "variableBorrowRate string, underlyingTokenPriceUSD double, reserveLiquidationThreshold int"
)
EVENT = (
    "day date, action string, reserve string, user string, onBehalfOf string, amount string, transactionHash string, "
    "logIndex int, blockNumber long, blockTimestamp timestamp_ntz"
)
PERIOD = [(DAY, DAY + dt.timedelta(days=2))]


def on(i):
    return DAY + dt.timedelta(days=i)


def index(units):
    return str(units) + "0" * 24


def test_statements_match_sql(spark, sf001, duck001):
    # What is unexplained is a difference of balances, exact only to their last digits.
    found = statements.account_statements_query(spark, sf001).drop("unexplained")
    assert_matches_sql(found, duck001, f"SELECT * EXCLUDE (unexplained) FROM ({statements_sql.ACCOUNT_STATEMENTS_SQL})")


def test_statement_splits_a_change_into_flows_interest_and_the_rest(spark):
    reserves = reserves_from_raw(
        spark.createDataFrame([(on(i), "A", index(1000 + 100 * i), index(1000), "0", "0", 1.0, 8000) for i in range(3)], RESERVE)
    )
    balances = [(on(0), "u", "A", 0, "1000", "0"), (on(1), "u", "A", 0, "2000", "0"), (on(2), "u", "A", 0, "2000", "0")]
    events = [
        (on(0), "supply", "A", None, "u", "77", "t", 1, 1, None),
        (on(1), "supply", "A", None, "u", "1050", "t", 2, 1, None),
        (on(1), "supply", "A", None, "u", "1050", "t", 2, 1, None),
        (on(2), "repay", "A", "w", None, "5", "t", 3, 1, None),
        (on(2), "repay", "A", None, None, "5", "t", 4, 1, None),
    ]
    make = lambda b: statements.account_statements(
        spark.createDataFrame(b, BALANCE), reserves, spark.createDataFrame(events, EVENT), PERIOD
    )
    found = {(r["user_address"], r["side"]): [round(x, 6) for x in r[4:]] for r in make(balances + balances[:1]).collect()}
    # Interest: 1000 * 0.1 on the second day, 2000 * 0.1 on the third.
    assert found == {("u", "deposit"): [1000, 1050, 0, 300, 2400, 50], ("w", "debt"): [0, 0, 5, 0, 0, 5]}
    for bad, message in (((on(1), "v", "A", 0, "x", "0"), "digit string"), ((on(1), "v", "B", 0, "1", "0"), "no index")):
        with pytest.raises(Exception, match=message):
            make([*balances, bad]).collect()


def health_rows(spark, days=40, accounts=120):
    """Made-up accounts whose health factor wanders; those near 1 fall below it more often."""
    draw = random.Random(9)
    rows = []
    for a in range(accounts):
        hf = 1 + draw.random() * 2
        for i in range(days):
            hf = max(0.5, hf * (1 + draw.gauss(0, 0.03)))
            rows.append((on(i), f"a{a}", hf, 0.0 if a % 10 == 0 else 50.0))
    return spark.createDataFrame(rows, "day date, user_address string, hf double, debt_usd double")


def test_scores_rank_and_match_the_share_and_never_look_ahead(spark):
    hf = health_rows(spark)
    scored = on(32)
    found = risk_scores.liquidation_risk_scores(hf, scored).collect()
    now = {r["user_address"]: r["hf"] for r in hf.where((F.col("day") == scored) & (F.col("hf") >= 1) & (F.col("debt_usd") > 0)).collect()}
    low = {r[0] for r in hf.where((F.col("day") > scored) & (F.col("day") <= on(39)) & (F.col("hf") < 1)).select("user_address").collect()}
    assert {r["user_address"]: (r["hf"], r["breached"]) for r in found} == {u: (x, u in low) for u, x in now.items()}
    fell, stood = ([r["probability"] for r in found if r["breached"] == b] for b in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in fell for b in stood)
    assert wins >= 0.7 * len(fell) * len(stood) > 0
    assert 0.5 <= sum(fell + stood) / len(fell + stood) / (len(fell) / len(found)) <= 2
    changed = hf.withColumn("hf", F.when(F.col("day") > scored, F.lit(0.1)).otherwise(F.col("hf")))
    again = risk_scores.liquidation_risk_scores(changed, scored).collect()
    assert {r["user_address"]: r["probability"] for r in again} == pytest.approx({r["user_address"]: r["probability"] for r in found})


def test_scores_without_a_past_or_a_breach(spark):
    hf = health_rows(spark, days=3, accounts=5)
    assert {r["probability"] for r in risk_scores.liquidation_risk_scores(hf, on(2)).collect()} == {0.5}
    safe = hf.withColumn("hf", F.lit(3.0))
    assert {r["probability"] for r in risk_scores.liquidation_risk_scores(safe, on(2), horizon=1).collect()} == {0.0}
    assert risk_scores.liquidation_risk_scores(hf.limit(0), on(2)).count() == 0
