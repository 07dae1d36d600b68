"""Targets in key buckets, merges in ordered batches, and a join kept up to date."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from changeflow.operators import cdc
from changeflow.plans import feeds
from changeflow.plans.cdc_jobs import WALLET_SCHEMA, apply_typed, decoded, table_changes
from changeflow.sources.tables import read_table
from changeflow.streaming.merges import batch_ends, merge_orders
from oracle import compare

LOG = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def message(offset, op, key, value):
    """A made-up change message of one row."""
    env = {"id": offset, "database": "shop", "table": "item", "isDdl": False, "type": op,
           "data": [{"id": str(key), "name": value}], "mysqlType": {"id": "bigint", "name": "varchar(20)"}}
    return ("binlog.shop", 0, offset, dt.datetime(2026, 11, 1), None, bytearray(json.dumps(env).encode()))


def files_of(folder):
    found = (os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_batch_sizes_differ_by_at_most_one(spark):
    messages = spark.createDataFrame([(p, o) for p in (0, 1) for o in range(7) for _ in range(2)], "partition int, offset long")
    assert batch_ends(messages, 4) == [(0, 3), (1, 0), (1, 3), (1, 6)]
    assert len(batch_ends(messages, 99)) == 14
    assert batch_ends(messages.limit(0), 4) == []


def test_order_batches_equal_merging_each_prefix_of_the_log(spark, small, tmp_path):
    count = 4
    merge_orders(spark, small, str(tmp_path), count, stop_after=2)
    work = merge_orders(spark, small, str(tmp_path), count)
    report = {r["batch"]: r for r in work.report().collect()}
    snapshot = read_table(spark, small, "order_info")
    changes = table_changes(spark, small, "trade", "order_info")
    ends = batch_ends(changes, count)
    before = {r["order_id"]: tuple(r) for r in snapshot.collect()}
    for number, end in enumerate(ends, 1):
        place = F.struct(F.col("partition").cast("long"), F.col("offset"))
        until = changes.where(place <= F.struct(*[F.lit(x).cast("long") for x in end]))
        after = {r["order_id"]: tuple(r) for r in apply_typed(until, snapshot.schema, ["order_id"], snapshot).collect()}
        both = before.keys() & after.keys()
        row = report[number]
        assert (row["inserted"], row["deleted"], row["rows_after"]) == (len(after) - len(both), len(before) - len(both), len(after))
        assert row["updated"] == sum(before[k] != after[k] for k in both)
        before = after
    assert {r["order_id"]: tuple(r) for r in work.rows().collect()} == before
    assert sum(r["changes"] for r in report.values()) == changes.count()
    assert sum(r["envelopes"] for r in report.values()) == changes.select("partition", "offset").distinct().count()


def test_a_batch_merges_only_the_rows_that_it_changes(spark, small, tmp_path, monkeypatch):
    merged, apply = [], cdc.apply_changes
    monkeypatch.setattr(cdc, "apply_changes", lambda *args, state: merged.append((args[0], state)) or apply(*args, state=state))
    merge_orders(spark, small, str(tmp_path), 4)
    assert merged
    for changes, state in merged:
        keys = {r["order_id"] for r in changes.select("order_id").collect()}
        assert {r["order_id"] for r in state.select("order_id").collect()} <= keys


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_start_modes_match_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    ok, message = compare(feeds.source_start_modes(spark, root), feeds.SOURCE_START_MODES_SQL, root, ["binlog_messages"])
    assert ok, message
