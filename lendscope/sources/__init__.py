"""Readers of the raw tables, feed ingest jobs, the CSV sink and the feed source."""

from lendscope.sources.tables import Tables, table_path

__all__ = ["Tables", "table_path"]
