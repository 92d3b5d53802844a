"""The daily feed source: one request per feed and day, arrays or JSON lines."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lendscope.session import work_folder
from lendscope.sources.feed_source import fetch_feeds, land_feed
from lendscope.sources.ingest import BALANCE_FEED_SCHEMA


def _serve(spark):
    folder = work_folder(spark, "test_feed_source").removeprefix("file:")
    # Made-up feed days: an array file, a JSON-lines file, and an empty array.
    os.makedirs(f"{folder}/balances/2025-May-01")
    with open(f"{folder}/balances/2025-May-01/a.json", "w") as fh:
        json.dump([{"user_address": "0xa", "underlyingAsset": "0xt", "decimals": 6, "scaledATokenBalance": "1" * 40, "scaledVariableDebt": "0"}], fh)
    os.makedirs(f"{folder}/balances/2025-May-02")
    with open(f"{folder}/balances/2025-May-02/b.json", "w") as fh:
        fh.write(json.dumps({"user_address": "0xb", "underlyingAsset": "0xt", "decimals": 6, "scaledATokenBalance": "5", "scaledVariableDebt": "7"}) + "\n")
        fh.write(json.dumps({"user_address": "0xc", "underlyingAsset": "0xt", "decimals": 6, "scaledATokenBalance": "6", "scaledVariableDebt": "8", "extra": 1}) + "\n")
    os.makedirs(f"{folder}/balances/2025-May-03")
    with open(f"{folder}/balances/2025-May-03/c.json", "w") as fh:
        fh.write("[]")
    return folder


def test_fetch_and_land(spark):
    folder = _serve(spark)
    url = f"file://{folder}/{{feed}}/{{date}}"
    raw = fetch_feeds(spark, url, ["balances"], dt.date(2025, 5, 1), dt.date(2025, 5, 3), date_format="%Y-%b-%d")
    assert raw.rdd.getNumPartitions() == 3
    landed = land_feed(raw, "balances", BALANCE_FEED_SCHEMA, f"{folder}/landed")
    rows = sorted(landed.collect(), key=lambda r: r["user_address"])
    assert [r["user_address"] for r in rows] == ["0xa", "0xb", "0xc"]
    assert rows[0]["scaledATokenBalance"] == "1" * 40
    assert rows[1]["day"] == dt.date(2025, 5, 2)
    assert spark.read.parquet(f"{folder}/landed").where(F.col("day") == dt.date(2025, 5, 3)).count() == 0


def test_missing_day_fails_unless_allowed(spark):
    folder = _serve(spark)
    url = f"file://{folder}/{{feed}}/{{date}}"
    with pytest.raises(Exception):
        fetch_feeds(spark, url, ["balances"], dt.date(2025, 5, 1), dt.date(2025, 5, 4), date_format="%Y-%b-%d").collect()
    rows = fetch_feeds(spark, url, ["balances"], dt.date(2025, 5, 1), dt.date(2025, 5, 4), date_format="%Y-%b-%d", missing="empty").collect()
    assert len(rows) == 3
