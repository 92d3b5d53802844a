"""Landing jobs over the input tables, each writing to a fresh work folder and
returning the landed table as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.session import work_folder
from lendscope.sources.ingest import (
    ingest_balance_feed,
    ingest_emode_files,
    ingest_event_feed,
    ingest_reserve_feed,
    load_symbol_table,
)
from lendscope.sources.tables import Tables


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    work = work_folder(spark, job)
    return f"{work}/landed", f"{work}/quarantine"


def balance_feed_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return ingest_balance_feed(spark, Tables.at(spark, root).raw("user_balances"), *_paths(spark, "balance_feed"))


def reserve_feed_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return ingest_reserve_feed(spark, Tables.at(spark, root).raw("reserve_snapshots"), *_paths(spark, "reserve_feed"))


def emode_file_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return ingest_emode_files(spark, Tables.at(spark, root).raw("emode_snapshots"), *_paths(spark, "emode_files"))


def event_feed_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return ingest_event_feed(spark, Tables.at(spark, root).raw("protocol_events"), *_paths(spark, "event_feed"))


def symbol_table_load_query(spark: SparkSession, root: str) -> DataFrame:
    return load_symbol_table(Tables.at(spark, root).raw("reserve_symbols"))
