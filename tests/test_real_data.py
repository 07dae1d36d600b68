"""Jobs on the sf0.01 tables against row-by-row Python versions of the same rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.operators import cdc
from changeflow.plans import cdc_jobs, logs, stores


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_wallet_table_equals_one_change_at_a_time(spark, root):
    changes = cdc_jobs.wallet_changes(spark, root)
    typed = cdc_jobs.typed_changes(changes, cdc_jobs.WALLET_SCHEMA, ["wallet_id"]).collect()
    cols = [f.name for f in cdc_jobs.WALLET_SCHEMA.fields]
    table = {}
    for ch in sorted(typed, key=lambda r: tuple(r["seq"])):
        key = ch["wallet_id"]
        if key is None:
            continue
        if ch["op"] == "DELETE":
            table.pop(key, None)
        elif ch["op"] == "INSERT":
            table.setdefault(key, {c: ch[c] for c in cols})
        else:
            row = table.setdefault(key, {c: None for c in cols} | {"wallet_id": key})
            for c in cols:
                if ch[c] is not None:
                    row[c] = ch[c]
    want = {tuple(r[c] for c in cols) for r in table.values()}
    got = {tuple(r) for r in cdc_jobs.cdc_apply_typed(spark, root).collect()}
    assert got == want


def test_wide_cells_equal_one_change_at_a_time(spark, root):
    flow = stores.flow_settings(spark, root, 1)
    keys = stores.names_of(flow["rowKey"])
    excluded = set(stores.names_of(flow["excludeColumns"]))
    changes = stores.changes_of(spark, root, "member", "member_info").collect()
    cells = {}

    def key_of(values):
        return "|".join(values.get(k) or "" for k in keys)

    for ch in sorted(changes, key=lambda r: (r["partition"], r["offset"], r["pos"])):
        row, old, op = ch["row"] or {}, ch["old_row"], ch["op"]
        if op == "DELETE":
            cells = {k: v for k, v in cells.items() if k[0] != key_of(row)}
        elif op == "INSERT" or (op == "UPDATE" and old and any(k in old for k in keys)):
            if op == "UPDATE":
                gone = key_of({k: (old[k] if k in old else row.get(k)) for k in keys})
                cells = {k: v for k, v in cells.items() if k[0] != gone}
            for c, v in row.items():
                if v is not None and c not in excluded:
                    cells[(key_of(row), c.upper())] = v
        elif op == "UPDATE" and old:
            for c in old:
                if c not in excluded:
                    cells[(key_of(row), c.upper())] = row.get(c) or ""
    want = {(k[0], k[1], v.encode()) for k, v in cells.items()}
    got = {(r["row_key"], r["qualifier"], bytes(r["value"])) for r in stores.cdc_apply_wide(spark, root).collect()}
    assert got == want


def test_signed_average_equals_python_sums(spark, root):
    signed = logs.wallet_signed(spark, root).collect()
    groups = {}
    for r in signed:
        g = groups.setdefault(r["wallet_id"], [0, 0, Decimal(0)])
        g[0] += r["sign"]
        if r["balance"] is not None:
            g[1] += r["sign"]
            g[2] += r["sign"] * r["balance"]
    want = {
        (k, live, n, (total / n).quantize(Decimal("0.000001")) if n else None)
        for k, (live, n, total) in groups.items()
        if live != 0
    }
    got = {tuple(r) for r in logs.changelog_aggregate(spark, root).collect()}
    assert got == want


def test_rekey_splits_key_changes(spark, root):
    steps = cdc_jobs.cdc_rekey(spark, root)
    moved = steps.where(F.col("phase") == 0)
    assert moved.where(F.col("op") != "DELETE").count() == 0
    pairs = moved.select(*cdc.POSITION, "pos").join(
        steps.where(F.col("phase") == 1), [*cdc.POSITION, "pos"]
    )
    assert pairs.where(F.col("op") != "UPDATE").count() == 0
    assert pairs.count() == moved.count()
