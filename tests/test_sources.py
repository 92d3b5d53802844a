"""Readers of the raw feed layouts give back exactly what was written."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lendscope.session import work_folder
from lendscope.sources.ingest import (
    BALANCE_FEED_SCHEMA,
    load_symbol_table,
    read_emode_csv_files,
    read_event_feeds,
    read_json_feed,
    read_symbol_csv,
)
from lendscope.sources.tables import Tables


def _local(path):
    return path.removeprefix("file:")


def test_balance_json_feed_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw = Tables.at(spark, root).raw("user_balances").where(F.col("day") <= dt.date(2025, 5, 3))
    rows = raw.collect()
    folder = _local(work_folder(spark, "test_json_feed"))
    for day in sorted({r["day"] for r in rows}):
        os.makedirs(f"{folder}/day={day.isoformat()}")
        records = [
            {f.name: r[f.name] for f in BALANCE_FEED_SCHEMA.fields} | {"unused": 1} for r in rows if r["day"] == day
        ]
        with open(f"{folder}/day={day.isoformat()}/part.json", "w") as fh:
            json.dump(records, fh)
    back = read_json_feed(spark, folder, BALANCE_FEED_SCHEMA)
    cols = ["day"] + [f.name for f in BALANCE_FEED_SCHEMA.fields]
    assert sorted(back.select(*cols).collect()) == sorted(raw.select(*cols).collect())


def test_event_feeds_superset_schema(spark):
    folder = _local(work_folder(spark, "test_event_feeds"))
    # Made-up events: a supply carries onBehalfOf, a withdraw does not.
    feeds = {
        ("supply", "2025-05-01"): [{"user": "0xa", "onBehalfOf": "0xb", "amount": "5", "transactionHash": "0x1", "logIndex": 3}],
        ("withdraw", "2025-05-01"): [{"user": "0xc", "amount": "7", "transactionHash": "0x2", "logIndex": 4}],
    }
    for (kind, day), records in feeds.items():
        os.makedirs(f"{folder}/action={kind}/day={day}")
        with open(f"{folder}/action={kind}/day={day}/feed.json", "w") as fh:
            json.dump(records, fh)
    back = {r["action"]: r for r in read_event_feeds(spark, folder).collect()}
    assert back["supply"]["onBehalfOf"] == "0xb"
    assert back["withdraw"]["onBehalfOf"] is None
    assert back["withdraw"]["day"] == dt.date(2025, 5, 1)


def test_emode_csv_columns_by_name(spark, data_dir):
    raw = Tables.at(spark, f"{data_dir}/sf0.001").raw("emode_snapshots").where(F.col("active_user_address").isNotNull())
    rows = raw.collect()
    folder = _local(work_folder(spark, "test_emode_csv"))
    for day in sorted({r["day"] for r in rows})[:5]:
        os.makedirs(f"{folder}/users_balances_snapshot_date={day.isoformat()}")
        with open(f"{folder}/users_balances_snapshot_date={day.isoformat()}/active_users_emodes.csv", "w") as fh:
            # Columns in another order, with an extra one, as files may be.
            fh.write("emode,extra,snapshot_block,active_user_address\n")
            for r in rows:
                if r["day"] == day:
                    fh.write(f"{'' if r['emode'] is None else r['emode']},x,{r['snapshot_block']},{r['active_user_address']}\n")
        with open(f"{folder}/users_balances_snapshot_date={day.isoformat()}/other.csv", "w") as fh:
            fh.write("a,b\n1,2\n")
    back = read_emode_csv_files(spark, folder)
    days = sorted({r["day"] for r in rows})[:5]
    want = raw.where(F.col("day").isin(days)).select("day", "active_user_address", "snapshot_block", "emode")
    assert sorted(back.collect()) == sorted(want.collect())


def test_symbol_csv(spark, data_dir):
    raw = Tables.at(spark, f"{data_dir}/sf0.001").raw("reserve_symbols")
    path = work_folder(spark, "test_symbols")
    raw.select("name", "symbol", "underlyingAsset").write.option("header", True).csv(path)
    got = load_symbol_table(read_symbol_csv(spark, path))
    assert sorted(got.collect()) == sorted(raw.select(F.col("underlyingAsset").alias("asset"), "symbol").collect())
