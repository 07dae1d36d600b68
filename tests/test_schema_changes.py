"""ALTER TABLE statements, and the plan that brings the warehouse's columns in step."""

import pytest

from changeflow.functions.alters import altered, column_changes
from changeflow.plans import alter_plan

# Made-up statements and the columns that a table with a int, b text has after them.
STATEMENTS = {
    "ALTER TABLE t ADD COLUMN `c` varchar(64) DEFAULT 'x, DROP a' COMMENT 'drop column b', drop b": {"a": "int", "c": "varchar"},
    "alter table `d`.`t` add (c INT, d decimal(10,2), KEY k (c)) -- , drop a": {"a": "int", "b": "text", "c": "int", "d": "decimal"},
    "ALTER TABLE t CHANGE a b bigint(20) unsigned, CHANGE COLUMN b a int": {"a": "int", "b": "bigint"},
    "ALTER TABLE t RENAME COLUMN a TO `Z z`, MODIFY b longtext; ALTER TABLE t ADD x int": {"z z": "int", "b": "longtext", "x": "int"},
    "ALTER TABLE t ADD INDEX a2 (a), DROP PRIMARY KEY, ADD CONSTRAINT c CHECK (a > 1), RENAME TO u": {"a": "int", "b": "text"},
    "ALTER TABLE t /* DROP a, */ ADD a bigint, DROP missing, CHANGE missing m int # drop b": {"a": "int", "b": "text"},
    "ALTER TABLE t /*!50000 ADD c int */, ALTER COLUMN a SET DEFAULT 1": {"a": "int", "b": "text", "c": "int"},
    "ALTER TABLE t DROP COLUMN `key`, ADD `index` int": {"a": "int", "b": "text", "index": "int"},
    "CREATE TABLE t (c int)": {"a": "int", "b": "text"},
    "ALTER TABLE t ADD": {"a": "int", "b": "text"},
    "": {"a": "int", "b": "text"},
}


@pytest.mark.parametrize("sql", STATEMENTS)
def test_columns_after_a_statement(sql):
    columns = {"a": "int", "b": "text"}
    for changes in column_changes(sql):
        columns, _ = altered(columns, changes)
    assert columns == STATEMENTS[sql]


def test_plan_for_the_warehouse(spark):
    """Made-up catalogues: a column to add, one to drop, one that came and went, and large text that stays behind."""
    columns = [("source", "t", "ID ", "BIGINT(20)"), ("source", "t", "note", "text"), ("source", "t", "old", "int"), ("source", "gone", "id", "int")]
    columns += [("warehouse", "t", "id", "bigint"), ("warehouse", "t", "old", "int"), ("warehouse", "t", "etl", "timestamp"), ("warehouse", "new", "id", "int")]
    catalog = spark.createDataFrame([(s, "d", t, c, k) for s, t, c, k in columns], "system string, database string, table string, column string, data_type string")
    ddl = [
        ("t", 0, 1, 1000, "ALTER TABLE t ADD fresh varchar(9), DROP old"),
        ("t", 0, 2, 2000, "ALTER TABLE t ADD brief int"),
        ("t", 0, 3, 3000, "ALTER TABLE t DROP brief, MODIFY fresh char(3)"),
        ("gone", 0, 4, 4000, "ALTER TABLE gone ADD x int"),
    ]
    log = spark.createDataFrame([("d", *row) for row in reversed(ddl)], "database string, table string, partition int, offset long, es long, sql string")
    plan = alter_plan.alter_plan(catalog, log).selectExpr("table", "column", "action", "data_type", "unix_millis(since)").collect()
    want = {("t", "fresh", "add", "char", 1000), ("t", "old", "drop", None, 1000), ("t", "etl", "drop", None, None)}
    assert {tuple(r) for r in plan} == want and len(plan) == len(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plan_without_schema_changes_is_the_drift(spark, data_root, folder):
    """Where no statement touches a table, the plan lists the names that differ in the catalogues."""
    from changeflow.plans import stores
    from changeflow.sources.tables import read_table

    catalog = read_table(spark, f"{data_root}/{folder}", "catalog_columns")
    none = spark.createDataFrame([], "database string, table string, partition int, offset long, es long, sql string")
    got = {(r.database, r.table, r.column) for r in alter_plan.alter_plan(catalog, none).where("action = 'add'").collect()}
    drift = stores.drift(catalog).where("status <> 'absent_at_source'").collect()
    assert got == {(r.database, r.table, column) for r in drift for column in r.only_source}
