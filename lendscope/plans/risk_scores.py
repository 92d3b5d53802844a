"""Early warning: how likely a healthy borrower is to fall below a health factor of 1
within some days, learned from what happened to borrowers before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.config import DEFAULT_START, DEFAULT_STOP
from lendscope.plans.health import health_factors, weighted_totals
from lendscope.plans.positions import position_values
from lendscope.session import reusable
from lendscope.sources.tables import Tables

#: Health factors above this one are equally safe.
SAFE = 100.0
FEATURES = ["distance", "week_low", "week_swing"]


def borrower_days(hf_rows: DataFrame, horizon: int) -> DataFrame:
    """``day, user_address, hf, distance, week_low, week_swing, breached`` of every
    depositor-day with debt and a health factor of at least 1.

    The features look back a week at most: the logarithm of the health factor, the
    lowest one of the week, and how far it moved between its extremes. ``breached``
    looks ahead: whether it is below 1 on any of the next ``horizon`` days. Days on
    which an account is no depositor count for nothing.
    """
    by_day = Window.partitionBy("user_address").orderBy(F.unix_date("day"))
    week, ahead = by_day.rangeBetween(-7, 0), by_day.rangeBetween(1, horizon)
    # A health factor of 0 (no collateral that counts) would have no logarithm.
    level = F.log(F.least(F.greatest("hf", F.lit(0.01)), F.lit(SAFE)))
    rows = hf_rows.select("day", "user_address", "hf", "debt_usd", level.alias("distance"))
    seen = rows.select(
        "*",
        F.min("distance").over(week).alias("week_low"),
        (F.max("distance").over(week) - F.min("distance").over(week)).alias("week_swing"),
        F.coalesce(F.max(F.col("hf") < 1).over(ahead), F.lit(False)).alias("breached"),
    )
    return seen.where((F.col("debt_usd") > 0) & (F.col("hf") >= 1)).drop("debt_usd")


def liquidation_risk_scores(hf_rows: DataFrame, scored_day: dt.date, horizon: int = 7) -> DataFrame:
    """``user_address, hf, probability, breached`` of the healthy borrowers of ``scored_day``.

    A logistic model learns from all earlier borrower-days whose next ``horizon`` days
    had passed by ``scored_day``, so nothing later touches a probability. Its mean
    over those days is the share that breached. With no such day there is nothing to
    learn from, and each probability is 0.5.
    """
    rows = reusable(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(borrower_days(hf_rows, horizon)))
    known = rows.where(F.col("day") <= F.lit(scored_day - dt.timedelta(days=horizon))).select(
        "features", F.col("breached").cast("double").alias("label")
    )
    scored = rows.where(F.col("day") == F.lit(scored_day))
    shares = known.agg(F.avg("label")).first()[0]
    if shares is None or shares in (0.0, 1.0):
        probability = F.lit(0.5 if shares is None else shares)
    else:
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(known)
        scored = model.transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select("user_address", "hf", probability.alias("probability"), "breached")


# ---------------------------------------------------------------- queries


def liquidation_risk_scores_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    positions = position_values(t.balances, t.reserves, DEFAULT_START, DEFAULT_STOP)
    hf = health_factors(weighted_totals(positions, t.emode, DEFAULT_START, DEFAULT_STOP, None))
    return liquidation_risk_scores(hf, DEFAULT_STOP - dt.timedelta(days=7))
