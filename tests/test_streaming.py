"""Streaming jobs give the batch result whatever the batch boundaries."""

import datetime as dt
import json
import random
from changeflow.plans.cdc_jobs import WALLET_SCHEMA, apply_typed
from changeflow.plans.feeds import ARRIVAL, dedupe_by_id, on_time, orders_lenient
from changeflow.sources.tables import table_stream

LOG = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
RULES = [(3, "account", "wallet", 1, 1, "ods_account_wallet", "wallet_id", "wallet_id,balance")]
RULE_SCHEMA = (
    "id bigint, db_name string, table_name string, valid int, sync_data_status int, "
    "sync_target_table string, sync_primary_key string, sync_column string"
)


def made_up_log(n=60, seed=2):
    """A made-up wallet change log with key changes and unquoted numbers."""
    rng = random.Random(seed)
    rows = []
    for off in range(n):
        wid = rng.choice(["1", "2", "3", "10001", "10001"])
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "update"])
        data = {"wallet_id": wid, "balance": rng.choice(["1.50", "2", None, "bad", "7.25"])}
        old = [{"wallet_id": rng.choice(["1", "2"])}] if op == "UPDATE" and rng.random() < 0.2 else None
        env = {"id": off, "database": "account", "table": "wallet", "isDdl": False, "type": op, "data": [data], "old": old}
        text = json.dumps(env).replace('"balance": "2"', '"balance": 2')
        rows.append(("binlog.account", 0, off, dt.datetime(2026, 11, 1), None, bytearray(text.encode())))
    return rows


def test_tables_stream_from_a_file_or_a_folder(spark, tmp_path):
    rows = spark.range(100)
    rows.repartition(3).write.parquet(f"{tmp_path}/folder/numbers.parquet")
    rows.toPandas().to_parquet(f"{tmp_path}/numbers.parquet")
    for root in (tmp_path, tmp_path / "folder"):
        name = f"numbers_{root.name}".replace("-", "_")
        stream = table_stream(spark, str(root), "numbers", rows.schema)
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == 100


def message(offset, table, op, data, types=None, old=None):
    """A made-up change message of one row."""
    env = {"id": offset, "database": "shop", "table": table, "isDdl": False, "type": op, "data": [data],
           "old": old, "mysqlType": types or {k: "varchar(20)" for k in data}}
    return ("binlog.shop", 0, offset, dt.datetime(2026, 11, 1), None, bytearray(json.dumps(env).encode()))


# Two shards of one made-up table; the second brings a column that the first lacks.
SHARD_LOG = [
    message(0, "item_0", "INSERT", {"id": "1", "name": "mug"}),
    message(1, "item_0", "INSERT", {"id": "2", "name": "tea"}),
    message(2, "item_1", "INSERT", {"id": "3", "name": "pot", "hidden": "x"}),
    message(3, "item_1", "INSERT", {"id": "4", "name": "jug", "colour": "red"}),
    message(4, "item_0", "UPDATE", {"id": "1", "name": "mug", "colour": "blue"}, old=[{"colour": None}]),
    message(5, "item_0", "DELETE", {"id": "2", "name": "tea"}),
]
SHARD_CUTS = ([0, 6], [0, 2, 3, 6])


def run_cuts(spark, cuts, work):
    for n, (low, high) in enumerate(zip(cuts, cuts[1:])):
        work(spark.createDataFrame(SHARD_LOG[low:high], LOG), n)


def run_batches(stream, folder):
    """Run a stream into files; return its rows and the rows that its state held after the last batch."""
    query = stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ckpt")
    query = query.trigger(availableNow=True).start()
    query.awaitTermination()
    rows = stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/out").collect()
    return rows, query.lastProgress["stateOperators"][0]["numRowsTotal"]
