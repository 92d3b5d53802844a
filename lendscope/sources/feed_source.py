"""A Spark data source that fetches daily feeds, one request per feed and day.

``spark.read.format("daily_feeds")`` with options:

* ``url``: a template with ``{feed}`` and ``{date}``, e.g.
  ``https://host/{feed}?date={date}``; ``file://`` URLs may name a folder, whose
  ``*.json`` files are read;
* ``feeds``: comma-separated feed names;
* ``start``, ``stop``: ISO dates, both included;
* ``date_format``: ``strftime`` pattern of ``{date}`` (default ``%Y-%m-%d``);
* ``missing``: ``error`` (default) or ``empty``: whether a ``file://`` feed day
  that does not exist fails the read or counts as a day without records.

Every (feed, day) is its own input partition, so requests run in parallel
across the cluster. A response is a JSON array of records or JSON lines; each
record comes out as ``feed, day, record`` with the record's JSON text, which
Spark then parses with ``from_json`` and a declared schema. HTTPS
certificates are verified.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from lendscope.plans.store import read_if_exists, replace_days

SOURCE_NAME = "daily_feeds"


class FeedDay(InputPartition):
    def __init__(self, feed: str, day: str):
        super().__init__((feed, day))
        self.feed = feed
        self.day = day


def _records(text: str) -> Iterator[object]:
    text = text.strip()
    if not text:
        return
    if text.startswith("["):
        yield from json.loads(text)
        return
    for line in text.splitlines():
        if line.strip():
            yield json.loads(line)


def _fetch(url: str, timeout: float, missing_ok: bool) -> Iterator[str]:
    parsed = urllib.parse.urlparse(url)
    if parsed.scheme == "file" and missing_ok and not os.path.exists(urllib.request.url2pathname(parsed.path)):
        return
    if parsed.scheme == "file" and os.path.isdir(urllib.request.url2pathname(parsed.path)):
        folder = urllib.request.url2pathname(parsed.path)
        for name in sorted(os.listdir(folder)):
            if name.endswith(".json"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    yield fh.read()
        return
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        yield resp.read().decode("utf-8")


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.feeds = [f.strip() for f in options["feeds"].split(",") if f.strip()]
        self.start = dt.date.fromisoformat(options["start"])
        self.stop = dt.date.fromisoformat(options["stop"])
        self.date_format = options.get("date_format", "%Y-%m-%d")
        self.timeout = float(options.get("timeout", "60"))
        self.missing_ok = options.get("missing", "error") == "empty"

    def partitions(self):
        days = [self.start + dt.timedelta(days=i) for i in range((self.stop - self.start).days + 1)]
        return [FeedDay(feed, day.isoformat()) for feed in self.feeds for day in days]

    def read(self, partition: FeedDay):
        day = dt.date.fromisoformat(partition.day)
        url = self.url.format(feed=partition.feed, date=day.strftime(self.date_format))
        for body in _fetch(url, self.timeout, self.missing_ok):
            for record in _records(body):
                yield (partition.feed, day, json.dumps(record))


class DailyFeeds(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "feed string, day date, record string"

    def reader(self, schema):
        return FeedReader(self.options)


def fetch_feeds(
    spark: SparkSession,
    url: str,
    feeds: list[str],
    start: dt.date,
    stop: dt.date,
    date_format: str = "%Y-%m-%d",
    missing: str = "error",
) -> DataFrame:
    """``feed, day, record`` for every record of every feed and day in ``[start, stop]``."""
    spark.dataSource.register(DailyFeeds)
    return (
        spark.read.format(SOURCE_NAME)
        .option("url", url)
        .option("feeds", ",".join(feeds))
        .option("start", start.isoformat())
        .option("stop", stop.isoformat())
        .option("date_format", date_format)
        .option("missing", missing)
        .load()
    )


def land_feed(fetched: DataFrame, feed: str, schema: StructType, path: str) -> DataFrame:
    """Parse one feed's records with ``schema`` and land them partitioned by day.

    Returns the landed table (``day`` plus the schema's fields), so that using it
    fetches nothing again.
    """
    parsed = fetched.where(F.col("feed") == feed).select("day", F.from_json("record", schema).alias("r")).select("day", "r.*")
    replace_days(parsed, path)
    landed = read_if_exists(fetched.sparkSession, path)
    return fetched.sparkSession.createDataFrame([], parsed.schema) if landed is None else landed.select(parsed.columns)
