"""The streaming jobs over a folder of input tables, each in a fresh work folder.

A finished table no longer tells in which order its files came, and days that came out of
order would count as late. So all its files are one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.session import work_folder
from lendscope.sources.tables import Tables
from lendscope.streaming.common import table_stream
from lendscope.streaming.jobs import (
    stream_block_day_counts,
    stream_emode_state,
    stream_health_bands,
    stream_interaction_counts,
)


def streaming_interaction_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_interaction_counts(table_stream(spark, root, "protocol_events.parquet", None), work_folder(spark, "stream_counts"))


def streaming_emode_state_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_emode_state(table_stream(spark, root, "emode_snapshots.parquet", None), work_folder(spark, "stream_emode"))


def streaming_event_counts_by_block_day_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_block_day_counts(table_stream(spark, root, "protocol_events.parquet", None), work_folder(spark, "stream_block_days"))


def streaming_health_bands_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return stream_health_bands(
        table_stream(spark, root, "user_balances.parquet", None), t.reserves, t.emode, work_folder(spark, "stream_health")
    )
