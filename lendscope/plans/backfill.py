"""Published reports that take in corrected days.

A publication is a folder that holds what the reports were made from, by day: the
balance rows as delivered, their values in USD, and every report's rows. A
correction of one day's balances touches only what depends on that day: its own
partitions, and the reports per decile if they show that day. The CSV outputs, which
are small, are then written from the stored rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import DEFAULT_SNAPSHOT_DAY, DEFAULT_START, DEFAULT_STOP, REPORT_ORDER
from lendscope.plans.positions import in_range
from lendscope.plans.reports import chart_reports, series_reports, snapshot_reports
from lendscope.plans.store import read_stored_positions, replace_days, store_position_values
from lendscope.session import reusable
from lendscope.sources.csv_sink import write_report_csv
from lendscope.sources.ingest import read_landed, with_markers
from lendscope.sources.tables import Tables

#: What each report is about: the column of its bands or cells, and its figure.
FIGURES = {
    "deposits_repartition_over_time": ("deposit_category", "count"),
    "debt_repartition_over_time": ("debt_category", "count"),
    "hf_over_time": ("category", "quantity"),
    "ata_rep_over_time": ("category", "debt"),
    "hf_per_decile": ("category", "hf"),
    "ata_rep_per_decile": ("category", "debt"),
    "inter_per_decile": ("category", "count"),
}


@dataclass(frozen=True)
class Publication:
    """The reports published in ``folder`` for ``[start, stop]`` and ``snapshot_day``."""

    folder: str
    start: dt.date = DEFAULT_START
    stop: dt.date = DEFAULT_STOP
    snapshot_day: dt.date = DEFAULT_SNAPSHOT_DAY

    @property
    def balances(self) -> str:
        return f"{self.folder}/balances"

    @property
    def valued(self) -> str:
        return f"{self.folder}/valued"

    def rows(self, report: str) -> str:
        return f"{self.folder}/report_rows/{report}"

    def output(self, report: str) -> str:
        return f"{self.folder}/reports/{report}"


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _publish_rows(pub: Publication, reports: dict[str, DataFrame], days: list[dt.date]) -> None:
    """Store the rows of ``reports`` for ``days`` and write their CSV outputs anew."""
    for name, report in reports.items():
        by_day = "day" in report.columns
        dated = report if by_day else report.withColumn("day", F.lit(pub.snapshot_day))
        replace_days(with_markers(dated, days if by_day else [pub.snapshot_day]), pub.rows(name))
        stored = read_landed(report.sparkSession, pub.rows(name))
        write_report_csv(stored.select(*report.columns), pub.output(name), REPORT_ORDER[name])


def publish(pub: Publication, tables: Tables, balances: DataFrame) -> None:
    """Store ``balances``, value them, and write the seven reports."""
    spark, days = tables.spark, _dates(pub.start, pub.stop)
    replace_days(with_markers(in_range(balances, pub.start, pub.stop), days), pub.balances)
    valued = store_position_values(spark, read_landed(spark, pub.balances), tables.reserves, pub.valued, pub.start, pub.stop)
    _publish_rows(
        pub,
        chart_reports(valued, tables.reserves, tables.symbols, tables.emode, tables.events, pub.start, pub.stop, pub.snapshot_day),
        days,
    )


def day_figures(spark: SparkSession, pub: Publication, day: dt.date) -> DataFrame:
    """``report, category, value`` of everything the stored reports say about ``day``."""
    parts = [
        read_landed(spark, pub.rows(name)).where(F.col("day") == F.lit(day)).select(
            F.lit(name).alias("report"), F.col(category).alias("category"), F.col(figure).cast("double").alias("value")
        )
        for name, (category, figure) in FIGURES.items()
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy("report", "category").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))


def _fingerprint(rows: DataFrame) -> tuple:
    """The same for two tables exactly when they hold the same rows, in any order (but
    for a chance of about one in 2^64)."""
    columns = ["user_address", "asset", "decimals", "scaled_deposit", "scaled_debt"]
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())


def correct_day(pub: Publication, tables: Tables, day: dt.date, corrected: DataFrame) -> DataFrame:
    """Replace the balances of ``day`` by the rows ``corrected`` and bring the reports up
    to date: ``report, category, value_before, value_after`` for the day.

    The balances are replaced last, so they tell whether a correction is complete: the
    same rows again change nothing, and after a stop halfway the same call finishes the
    work. Rows of other days in ``corrected`` are not looked at.
    """
    spark = tables.spark
    corrected = corrected.where(F.col("day") == F.lit(day))
    before = reusable(day_figures(spark, pub, day))
    stored = read_landed(spark, pub.balances).where(F.col("day") == F.lit(day))
    if _fingerprint(stored) != _fingerprint(corrected):
        store_position_values(spark, corrected, tables.reserves, pub.valued, day, day)
        valued = read_stored_positions(spark, pub.valued, day, day)
        reports = {}
        if pub.start <= day <= pub.stop:
            reports |= series_reports(valued, tables.reserves, tables.symbols, tables.emode, day, day, pub.start)
        if day == pub.snapshot_day:
            reports |= snapshot_reports(valued, tables.reserves, tables.symbols, tables.emode, tables.events, day)
        _publish_rows(pub, reports, [day])
        replace_days(with_markers(corrected, [day]), pub.balances)
    none = F.lit(0.0)
    both = before.select("report", "category", F.col("value").alias("value_before"), none.alias("value_after")).unionByName(
        day_figures(spark, pub, day).select("report", "category", none.alias("value_before"), F.col("value").alias("value_after"))
    )
    return both.groupBy("report", "category").agg(F.sum("value_before").alias("value_before"), F.sum("value_after").alias("value_after"))
