"""The seven chart reports, written together from one shared valued table.

A scheduled run values every balance row once, lands the valued table, and
computes all reports from it; each report is written as CSV with a header and
replaces its earlier output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import DEFAULT_SNAPSHOT_DAY, DEFAULT_START, DEFAULT_STOP, REPORT_OUTPUTS

from lendscope.plans import activity, health, matrix, positions
from lendscope.plans.store import store_position_values
from lendscope.session import work_folder
from lendscope.sources.csv_sink import read_report_csv, write_report_csv, written_report
from lendscope.sources.tables import Tables


def series_reports(
    valued: DataFrame, reserves: DataFrame, symbols: DataFrame, emode: DataFrame, start: dt.date, stop: dt.date, history_start: dt.date
) -> dict[str, DataFrame]:
    """The four reports with rows for every day of ``[start, stop]``. A day's rows follow
    from its own balances and reserves and the e-mode files from ``history_start`` on."""
    hf_series = health.health_factors(health.weighted_totals(valued, emode, start, stop, history_start))
    return {
        "deposits_repartition_over_time": positions.deposit_bands_over_time(valued, start, stop),
        "debt_repartition_over_time": positions.debt_bands_over_time(valued, start, stop),
        "hf_over_time": health.health_bands_over_time(hf_series),
        "ata_rep_over_time": matrix.collateral_debt_matrix(valued, reserves, symbols, start, stop),
    }


def snapshot_reports(
    valued: DataFrame, reserves: DataFrame, symbols: DataFrame, emode: DataFrame, events: DataFrame, day: dt.date
) -> dict[str, DataFrame]:
    """The three reports per deposit decile, on one day."""
    by_decile = matrix.collateral_debt_matrix_by_decile(valued, reserves, symbols, day, day)
    return {
        "hf_per_decile": health.health_by_decile(valued, emode, day, day, ()),
        "ata_rep_per_decile": by_decile.select(
            "asset_from", "asset_to", "symbol_from", "symbol_to", "debt", "decile", "debt_ratio", "category"
        ),
        "inter_per_decile": activity.activity_bands_by_decile(activity.snapshot_activity(valued, events, day)),
    }


def chart_reports(
    valued: DataFrame,
    reserves: DataFrame,
    symbols: DataFrame,
    emode: DataFrame,
    events: DataFrame,
    start: dt.date = DEFAULT_START,
    stop: dt.date = DEFAULT_STOP,
    snapshot_day: dt.date = DEFAULT_SNAPSHOT_DAY,
) -> dict[str, DataFrame]:
    """The seven reports by output name, all from the valued positions ``valued``."""
    series = series_reports(valued, reserves, symbols, emode, start, stop, start)
    return series | snapshot_reports(valued, reserves, symbols, emode, events, snapshot_day)


def run_all_reports(spark: SparkSession, tables: Tables, out_root: str, valued_path: str) -> DataFrame:
    """Land the valued positions, write the seven reports under ``out_root``,
    and return ``report, row_count`` read back from the written outputs."""
    first = min(DEFAULT_START, DEFAULT_SNAPSHOT_DAY)
    last = max(DEFAULT_STOP, DEFAULT_SNAPSHOT_DAY)
    valued = store_position_values(spark, tables.balances, tables.reserves, valued_path, first, last)
    reports = chart_reports(valued, tables.reserves, tables.symbols, tables.emode, tables.events)
    counts = []
    for name in REPORT_OUTPUTS:
        back = written_report(reports[name], name, f"{out_root.rstrip('/')}/{name}")
        counts.append(back.groupBy().count().select(F.lit(name).alias("report"), F.col("count").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_deposit_bands(spark: SparkSession, tables: Tables, path: str) -> DataFrame:
    """Write the deposit-band report as CSV and return it as read back."""
    report = positions.deposit_bands_over_time(positions.position_values(tables.balances, tables.reserves, DEFAULT_START, DEFAULT_STOP))
    write_report_csv(report, path)
    return read_report_csv(spark, path, report.schema)


# ---------------------------------------------------------------- queries


def all_reports_run_query(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "all_reports")
    return run_all_reports(spark, Tables.at(spark, root), f"{work}/reports", f"{work}/valued")


def report_csv_export_query(spark: SparkSession, root: str) -> DataFrame:
    return export_deposit_bands(spark, Tables.at(spark, root), f"{work_folder(spark, 'report_csv_export')}/deposit_bands")
