"""Rows as of a moment, sums before a moment, and plans to undo changes, against versions that go row by row."""

import datetime as dt
import random
from collections import Counter

import pytest
from changeflow.plans import undo

START = dt.datetime(2026, 11, 1)
DAY = dt.timedelta(days=1)


@pytest.fixture(autouse=True)
def several_runs(spark):
    """Keep small shuffled parts apart, so that groups span several runs here too."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


IMAGE = "array<struct<name:string,value:string,source_type:string,updated:boolean>>"
ENTRY = f"""log_file string, log_offset long, entry_type string, event_type string, execute_ms long, is_ddl boolean, sql string,
database string, table string, row_changes array<struct<before:{IMAGE},after:{IMAGE}>>"""


def test_undo_brings_the_rows_back(spark):
    """Made-up changes of a consistent table, with changes of keys; the plan is applied to its last state."""
    rng = random.Random(8)
    rows, log, at_moment = {}, [], None
    moment = START.replace(tzinfo=dt.timezone.utc)
    for i in range(200):
        if i == 80:
            at_moment = dict(rows)
        old = rng.choice([None, *rows]) if rows else None
        new = rng.choice([None, old, rng.randint(0, 30)])
        if old == new is None or (new != old and new in rows):
            continue
        images = [None if key is None else [("ID", str(key), "int", False), ("v", value, "int", True)] for key, value in ((old, rows.get(old)), (new, str(i)))]
        rows.pop(old, None)
        if new is not None:
            rows[new] = str(i)
        op = "INSERT" if old is None else "DELETE" if new is None else "UPDATE"
        log.append((f"f{i // 50}", i, "ROWDATA", op, int(moment.timestamp() * 1000) + i - 80, False, "", "d", "t", [tuple(images)]))
    log.append(("f9", 1, "ROWDATA", "TRUNCATE", int(moment.timestamp() * 1000), True, "TRUNCATE TABLE t", "d", "t", []))
    log.append(("f9", 2, "ROWDATA", "DELETE", int(moment.timestamp() * 1000), False, "", "d", "keyless", []))
    rng.shuffle(log)
    entries = spark.createDataFrame(log, ENTRY)
    catalog = spark.createDataFrame(
        [("source", "d", "t", "id", "int", 1, True), ("source", "d", "keyless", "v", "int", 1, False)],
        "system string, database string, table string, column string, data_type string, ordinal int, is_key boolean",
    )
    for step in undo.undo_plan(entries, catalog, moment).collect():
        if step.action == "delete":
            rows.pop(int(step.row_key), None)
        else:
            rows[int(step.row_key)] = step.image[1].value
    assert rows == at_moment
    left = undo.not_undoable(entries, catalog, moment).collect()
    assert Counter(map(tuple, left)) == Counter([("d", "keyless", "no key"), ("d", "t", "truncated")])
