"""Snapshot loads: bucketed by key, key first, an existing target untouched."""

import gzip

from changeflow.plans import stores


def test_snapshot_is_bucketed_and_not_reloaded(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "name string, id bigint")
    table = stores.snapshot_load_table(rows, ["id"], 8, "snapshot_check")
    assert table.columns == ["id", "name"]
    assert sorted(tuple(r) for r in table.collect()) == [(1, "a"), (2, "b"), (3, None)]
    detail = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED snapshot_check").collect()}
    assert detail["Num Buckets"] == "8"
    assert "id" in detail["Bucket Columns"]
    other = spark.createDataFrame([("z", 9)], "name string, id bigint")
    again = stores.snapshot_load_table(other, ["id"], 8, "snapshot_check")
    assert sorted(r["id"] for r in again.collect()) == [1, 2, 3]


def test_pending_tables_are_marked_by_catalog(spark):
    registry = spark.createDataFrame(
        [("d", "keyed", True, 0, None), ("d", "keyless", True, 0, None), ("d", "absent", True, 0, None),
         ("d", "off", False, 0, None), ("d", "done", True, 1, None)],
        "database string, table string, transmission_flag boolean, has_transmission int, structural_differences string",
    )
    catalog = spark.createDataFrame(
        [("source", "d", "keyed", "id", "bigint", 1, True), ("source", "d", "keyless", "v", "int", 1, False)],
        "system string, database string, table string, column string, data_type string, ordinal int, is_key boolean",
    )
    out = {r["table"]: (r["has_transmission"], r["structural_differences"]) for r in stores.pending_outcomes(registry, catalog).collect()}
    assert out["keyed"] == (1, None)
    assert out["keyless"][0] == 2 and out["keyless"][1]
    assert out["absent"][0] == 2 and out["absent"][1]
    assert out["off"] == (0, None) and out["done"] == (1, None)


def test_pending_tables_are_loaded_into_targets_of_their_own(spark):
    registry = spark.createDataFrame(
        [("a_b", "c", True, 0, None), ("a", "b_c", True, 0, None), ("a", "keyless", True, 0, None), ("a", "done", True, 1, None)],
        "database string, table string, transmission_flag boolean, has_transmission int, structural_differences string",
    )
    catalog = spark.createDataFrame(
        [("source", "a_b", "c", "v", "varchar", 1, False), ("source", "a_b", "c", "ID", "bigint", 2, True),
         ("source", "a", "b_c", "k2", "int", 2, True), ("source", "a", "b_c", "k1", "decimal", 1, True),
         ("source", "a", "keyless", "v", "int", 1, False), ("source", "a", "done", "id", "int", 1, True)],
        "system string, database string, table string, column string, data_type string, ordinal int, is_key boolean",
    )
    rows = {("a_b", "c"): spark.createDataFrame([(7, "x"), (8, None)], "id bigint, v string")}
    updated, mappings = stores.load_pending(registry, catalog, rows, "made up")
    found = {(r["database"], r["table"]): r for r in mappings.collect()}
    assert {k: (r["key_columns"], r["column_mapping"], r["rows_loaded"]) for k, r in found.items()} == {
        ("a_b", "c"): ("ID", "v:v,ID:ID", 2),
        ("a", "b_c"): ("k1,k2", "k1:k1,k2:k2", 0),
    }
    assert found["a_b", "c"]["target_table"] != found["a", "b_c"]["target_table"]
    target = spark.table(found["a_b", "c"]["target_table"])
    assert target.columns == ["ID", "v"] and sorted(map(tuple, target.collect())) == [(7, "x"), (8, None)]
    again, none = stores.load_pending(updated, catalog, {}, "made up")
    assert none.count() == 0 and target.count() == 2
    assert sorted(map(tuple, again.select("table", "has_transmission").collect())) == [
        ("b_c", 1), ("c", 1), ("done", 1), ("keyless", 2)
    ]
