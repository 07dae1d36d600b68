"""Ordered runs, row versions and transactions against versions that go row by row."""

import datetime as dt
import random

import pytest
from changeflow.plans import logs
from changeflow.plans.cdc_jobs import WALLET_SCHEMA, apply_typed
from oracle import compare

START = dt.datetime(2026, 11, 1)


@pytest.fixture(autouse=True)
def several_runs(spark):
    """Keep small shuffled parts apart, so that groups span several runs here too."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def versions_of(changes, width):
    """(key, op, at, values) in order to the versions of each row."""
    rows, out = {}, {}
    for key, op, at, values in changes:
        old = rows.get(key)
        if op == "DELETE":
            new = None
        elif old is None:
            new = values
        elif op == "INSERT":
            new = old
        else:
            new = tuple(o if v is None else v for o, v in zip(old, values))
        if new != old:
            own = out.setdefault(key, [])
            if old is not None:
                own[-1][1:3] = [at, False]
            if new is not None:
                own.append([at, None, True, *new])
        rows[key] = new
    return {(key, i): tuple(v) for key, own in out.items() for i, v in enumerate(own, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_transactions_match_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    ok, message = compare(logs.log_transaction_assembly(spark, root), logs.LOG_TRANSACTION_ASSEMBLY_SQL, root, ["log_entries"])
    assert ok, message


def test_torn_transactions_in_any_row_order(spark):
    """Made-up entries: a torn transaction, rows outside of any, and an end without a begin."""
    marks = [("f1", 10, "ROWDATA"), ("f1", 20, "TRANSACTIONBEGIN"), ("f1", 30, "ROWDATA"), ("f1", 40, "TRANSACTIONBEGIN")]
    marks += [("f1", 50, "ROWDATA"), ("f1", 60, "ROWDATA"), ("f1", 70, "TRANSACTIONEND"), ("f1", 80, "ROWDATA")]
    marks += [("f1", 90, "TRANSACTIONEND"), ("f1", 99, "TRANSACTIONBEGIN"), ("f2", 5, "TRANSACTIONEND"), ("f2", 6, "ROWDATA")]
    rows = [(i // 2, f, o, kind, 7 if kind.endswith("BEGIN") else None, "t" if kind.endswith("END") else None, "", "d", "t", None) for i, (f, o, kind) in enumerate(marks)]
    schema = "batch_id long, log_file string, log_offset long, entry_type string, thread_id long, transaction_id string, gtid string, database string, table string, row_changes array<string>"
    want = [("f1", 20, None, False, 1, ["d.t"], 2), ("f1", 40, 70, True, 2, ["d.t"], 3), ("f1", 99, None, False, 0, [], 1)]
    random.Random(1).shuffle(rows)
    found = logs.assembled_transactions(spark.createDataFrame(rows, schema).repartition(4)).collect()
    assert sorted((r.log_file, r.begin_offset, r.end_offset, r.complete, r.entries, r.tables, r.batches) for r in found) == want
