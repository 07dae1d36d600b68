"""Keeping the warehouse's columns in step with schema changes at the source."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.alters import altered, column_changes
from changeflow.plans.cdc_jobs import ddl_envelopes
from changeflow.plans.stores import LARGE_TEXT_TYPES
from changeflow.sources.tables import read_table

TABLE = ["database", "table"]
COLUMN_STATES = "database string, table string, column string, data_type string, present boolean, since long"


def follow(columns: pd.DataFrame, statements: pd.DataFrame) -> pd.DataFrame:
    """One table's source columns after its schema changes, and the columns that went."""
    first = columns.iloc[0]
    current = dict(zip(columns["column"], columns["data_type"]))
    since: dict[str, int] = {}
    for row in statements.sort_values(["partition", "offset"]).itertuples():
        for changes in column_changes(row.sql):
            current, moved = altered(current, changes)
            since |= dict.fromkeys(moved, row.es)
    names = sorted({*current, *since})
    out = {"database": first["database"], "table": first["table"], "column": names}
    out |= {"data_type": [current.get(name) for name in names], "present": [name in current for name in names]}
    return pd.DataFrame(out | {"since": pd.array([since.get(name) for name in names], dtype="Int64")})


def alter_plan(catalog: DataFrame, ddl: DataFrame) -> DataFrame:
    """Columns to add to or drop from each warehouse table so that it matches its source.

    The source's columns are those of the catalogue, changed by every ALTER
    TABLE of the log since.  Large text and binary columns are not copied.
    ``since`` is when the column last came to the source or went.

    A table's statements are worked through in one task; they are as few as the
    schema changes that its owners made.
    """
    name = F.lower(F.trim("column"))
    kind = F.regexp_extract(F.lower(F.trim("data_type")), r"^\w+", 0)
    columns = catalog.select(*TABLE, "system", name.alias("column"), kind.alias("data_type"))
    columns = columns.dropDuplicates([*TABLE, "system", "column"])
    target = columns.where("system = 'warehouse'").select(*TABLE, "column", F.lit(True).alias("copied"))
    source = columns.where("system = 'source'").join(target.select(*TABLE).distinct(), TABLE, "left_semi")
    alters = ddl.where(F.col("sql").rlike("(?i)alter")).select(*TABLE, "partition", "offset", "es", "sql")
    alters = alters.join(F.broadcast(source.select(*TABLE).distinct()), TABLE, "left_semi")
    states = source.groupBy(*TABLE).cogroup(alters.groupBy(*TABLE)).applyInPandas(follow, COLUMN_STATES)

    both = target.join(source.select(*TABLE).distinct(), TABLE, "left_semi").join(states, [*TABLE, "column"], "full")
    present, copied = F.coalesce("present", F.lit(False)), F.coalesce("copied", F.lit(False))
    wanted = present & ~copied & ~F.coalesce(F.col("data_type").isin(*LARGE_TEXT_TYPES), F.lit(False))
    action = F.when(wanted, "add").when(copied & ~present, "drop")
    planned = both.select(*TABLE, "column", action.alias("action"), "data_type", F.timestamp_millis("since").alias("since"))
    return planned.where("action IS NOT NULL")


def warehouse_alter_plan(spark: SparkSession, root: str) -> DataFrame:
    """Columns by which the warehouse differs from its sources after the log's schema changes."""
    return alter_plan(read_table(spark, root, "catalog_columns"), ddl_envelopes(spark, root))
