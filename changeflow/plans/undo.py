"""Putting changed rows back as they were before a given moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_dir
from changeflow.sources.tables import read_table

TABLE = ["database", "table"]
UNDO_TO = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)


def since(log: DataFrame, moment: dt.datetime) -> DataFrame:
    return log.where((F.col("entry_type") == "ROWDATA") & (F.col("execute_ms") >= int(moment.timestamp() * 1000)))


def row_entries(log: DataFrame, moment: dt.datetime) -> DataFrame:
    return since(log, moment).where(F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))


def key_columns(catalog: DataFrame) -> DataFrame:
    """Lower-cased key columns of each source table, in order."""
    keys = catalog.where((F.col("system") == "source") & F.col("is_key"))
    names = keys.groupBy(*TABLE, F.lower("column").alias("name")).agg(F.min("ordinal").alias("ordinal"))
    ordered = F.array_sort(F.collect_list(F.struct("ordinal", "name")))
    return names.groupBy(*TABLE).agg(F.transform(ordered, lambda key: key["name"]).alias("keys"))


def undo_plan(log: DataFrame, catalog: DataFrame, moment: dt.datetime) -> DataFrame:
    """For each row changed at or after ``moment``, how to put it back.

    The first change that names a row decides.  If the row was there before it,
    the action is ``restore`` and ``image`` holds its columns of that time;
    otherwise the action is ``delete``.  A change of a key names two rows.
    ``row_key`` joins the key's values with ``|``.  Tables without a key are
    left out; ``not_undoable`` lists them.
    """
    keyed = row_entries(log, moment).join(F.broadcast(key_columns(catalog)), TABLE)
    changes = keyed.select(*TABLE, "keys", "log_file", "log_offset", F.posexplode("row_changes").alias("pos", "change"))

    def key_of(image: Column) -> Column:
        def value(key: Column) -> Column:
            return F.get(F.filter(image, lambda column: F.lower(column["name"]) == key), F.lit(0))["value"]

        return F.array_join(F.transform("keys", lambda key: F.coalesce(value(key), F.lit(""))), "|")

    def named(side: int, name: str) -> Column:
        image = F.col("change")[name]
        kept = image if name == "before" else F.lit(None)
        row = F.struct(key_of(image).alias("row_key"), F.lit(side).alias("side"), kept.alias("image"))
        return F.when(F.size(image) > 0, row)

    rows = changes.select(
        *TABLE, "log_file", "log_offset", "pos", F.inline(F.array_compact(F.array(named(0, "before"), named(1, "after"))))
    )
    place = F.struct("log_file", "log_offset", "pos", "side")
    first = rows.groupBy(*TABLE, "row_key").agg(F.min_by(F.struct(place.alias("place"), "image"), place).alias("first"))
    return first.select(
        *TABLE,
        "row_key",
        F.when(F.col("first.place.side") == 0, "restore").otherwise("delete").alias("action"),
        "first.image",
        "first.place.log_file",
        "first.place.log_offset",
    )


def not_undoable(log: DataFrame, catalog: DataFrame, moment: dt.datetime) -> DataFrame:
    """Changed tables whose rows can't all be put back, with the reason: ``no key`` or ``truncated``."""
    changed = row_entries(log, moment).select(*TABLE).distinct()
    keyless = changed.join(F.broadcast(key_columns(catalog)), TABLE, "left_anti")
    emptied = F.col("is_ddl") & (F.upper("event_type").eqNullSafe("TRUNCATE") | F.col("sql").rlike(r"(?i)^\s*truncate\b"))
    truncated = since(log, moment).where(emptied).select(*TABLE).distinct()
    return keyless.withColumn("reason", F.lit("no key")).unionByName(truncated.withColumn("reason", F.lit("truncated")))


def log_undo_plan(spark: SparkSession, root: str) -> DataFrame:
    """How to put all rows back as they were on 20 November; tables that can't be undone go to a table beside the plan."""
    log, catalog = read_table(spark, root, "log_entries"), read_table(spark, root, "catalog_columns")
    not_undoable(log, catalog, UNDO_TO).write.parquet(run_dir(spark, "not-undoable"))
    return undo_plan(log, catalog, UNDO_TO)


# Reference SQL (DuckDB): every naming of a row, ranked by its place in the log.
LOG_UNDO_PLAN_SQL = """
WITH key_names AS (
  SELECT database, "table", lower("column") AS name, min(ordinal) AS ordinal FROM catalog_columns
  WHERE system = 'source' AND is_key GROUP BY ALL),
keys AS (SELECT database, "table", list(name ORDER BY ordinal, name) AS keys FROM key_names GROUP BY ALL),
changes AS (
  SELECT database, "table", log_file, log_offset, unnest(range(len(row_changes))) AS pos, row_changes FROM log_entries
  WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
    AND execute_ms >= epoch_ms(TIMESTAMP '2026-11-20 00:00:00')),
sides AS (
  SELECT database, "table", log_file, log_offset, pos, 0 AS side, row_changes[pos + 1].before AS image FROM changes
  UNION ALL
  SELECT database, "table", log_file, log_offset, pos, 1 AS side, row_changes[pos + 1].after AS image FROM changes),
named AS (
  SELECT s.*, array_to_string(list_transform(keys, lambda k:
           coalesce(list_filter(image, lambda c: lower(c.name) = k)[1].value, '')), '|') AS row_key
  FROM sides s JOIN keys USING (database, "table") WHERE len(image) > 0)
SELECT database, "table", row_key, CASE side WHEN 0 THEN 'restore' ELSE 'delete' END AS action,
       CASE side WHEN 0 THEN image END AS image, log_file, log_offset
FROM named
QUALIFY row_number() OVER (PARTITION BY database, "table", row_key ORDER BY log_file, log_offset, pos, side) = 1
"""
