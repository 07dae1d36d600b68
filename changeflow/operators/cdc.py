"""Change-data-capture operators.

A change log arrives as topic records whose value is a JSON change envelope:
one statement on one table, with the after-images of the affected rows in
``data`` and the previous values of changed columns in ``old``.  The
operators here decode, split, route and type those envelopes and apply them
to keyed tables.  Everything is expressed with DataFrame operations so that
Catalyst plans a partitioned job; the only collected data are rule tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.casting import typed_value
from changeflow.functions.json import json_object, with_parsed

POSITION = ["topic", "partition", "offset"]
ROW_OPS = ("INSERT", "UPDATE", "DELETE")

_TEXT_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

# Envelope fields as read from JSON.  Scalars that are numbers in the log are
# read as text and typed afterwards, so quoted and unquoted forms both work.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("pkNames", T.ArrayType(T.StringType())),
        T.StructField("isDdl", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("es", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("sql", T.StringType()),
        T.StructField("data", _TEXT_MAPS),
        T.StructField("old", _TEXT_MAPS),
        T.StructField("mysqlType", T.MapType(T.StringType(), T.StringType())),
    ]
)

# A bare JSON number in value position.  The JSON reader renders such numbers
# in its own form (12.50 becomes 12.5), so they are quoted first to keep the
# text exactly as sent.  The match begins with the whole name before the
# number, so text that only looks like a value inside a string is left alone.
_BARE_NUMBER = (
    r'([{,]\s*"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])'
)


def quote_bare_numbers(json_text: Column) -> Column:
    return F.regexp_replace(json_text, _BARE_NUMBER, '$1"$2"')


def decode_envelopes(records: DataFrame, keep_mysql_types: bool = False) -> DataFrame:
    """Topic records to change envelopes, one row per log position.

    Redelivered copies of a record share its (topic, partition, offset) and
    collapse to one row.  ``ok`` is false for a value that is not a JSON
    object carrying ``isDdl``; its envelope columns are then null.

    Dropping copies hash-partitions the log by position, which also spreads
    the JSON parsing evenly over the tasks.
    """
    unique = records.select(*POSITION, "timestamp", "value").dropDuplicates(POSITION)
    parsed = json_object(quote_bare_numbers(F.col("value").cast("string")), ENVELOPE_SCHEMA)
    env = with_parsed(unique, parsed, "e", [*POSITION, "timestamp"])
    flag = F.lower(F.col("e.isDdl"))
    ok = F.col("e.isDdl").isNotNull()

    def field(col: Column) -> Column:
        return F.when(ok, col)

    cols = [
        *POSITION,
        "timestamp",
        ok.alias("ok"),
        field(F.col("e.id").try_cast("bigint")).alias("id"),
        field(F.col("e.database")).alias("database"),
        field(F.col("e.table")).alias("table"),
        field(F.col("e.pkNames")).alias("pk_names"),
        field(F.when(flag == "true", True).when(flag == "false", False)).alias("is_ddl"),
        field(F.col("e.type")).alias("type"),
        field(F.col("e.es").try_cast("bigint")).alias("es"),
        field(F.col("e.ts").try_cast("bigint")).alias("ts"),
        field(F.col("e.sql")).alias("sql"),
        field(F.col("e.data")).alias("data"),
        field(F.col("e.old")).alias("old"),
    ]
    if keep_mysql_types:
        cols.append(field(F.col("e.mysqlType")).alias("mysql_type"))
    return env.select(*cols)


def split_ddl_dml(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Schema changes and row changes of the decodable envelopes."""
    good = envelopes.where("ok")
    return good.where(F.col("is_ddl")), good.where(~F.col("is_ddl"))


def explode_rows(envelopes: DataFrame) -> DataFrame:
    """One change per element of ``data``, paired with the same element of ``old``.

    ``op`` is the statement type upper-cased; other statement types and
    envelopes without rows give nothing.
    """
    dml = envelopes.where(F.col("ok") & ~F.col("is_ddl")).withColumn("op", F.upper("type"))
    dml = dml.where(F.col("op").isin(*ROW_OPS) & (F.size("data") > 0))
    return dml.select(
        *POSITION,
        "timestamp",
        F.posexplode("data").alias("pos", "row"),
        "database",
        "table",
        "op",
        "es",
        "old",
    ).select(
        *POSITION,
        "pos",
        "database",
        "table",
        "op",
        "es",
        "row",
        F.get("old", F.col("pos")).alias("old_row"),
        "timestamp",
    )


def comma_list(text: Column) -> Column:
    """Comma-separated names without white space around them, empty parts removed, in order."""
    parts = F.transform(F.split(text, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != F.lit(""))


def active_rules(rules: DataFrame) -> DataFrame:
    """Replication rules that are valid and enabled, with parsed lists.

    The rule table has one row per replicated table, so it is small and is
    broadcast to every task that routes changes.
    """
    return rules.where((F.col("valid") == 1) & (F.col("sync_data_status") == 1)).select(
        F.col("id").alias("rule_id"),
        F.col("db_name"),
        F.col("table_name"),
        F.col("sync_target_table").alias("target"),
        comma_list(F.col("sync_primary_key")).alias("key_cols"),
        F.when(
            F.col("sync_column").isNotNull() & (F.col("sync_column").rlike(r"\S")),
            comma_list(F.col("sync_column")),
        ).alias("columns"),
    )


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach each active rule matching the change's database and table."""
    ruled = F.broadcast(active_rules(rules))
    cond = (changes["database"] == ruled["db_name"]) & (changes["table"] == ruled["table_name"])
    return changes.join(ruled, cond, "inner").drop("db_name", "table_name")


def gate_by_status(changes: DataFrame, flows: DataFrame, status: int = 2) -> DataFrame:
    """Changes of tables whose wide-column flow is running (status 2)."""
    running = F.broadcast(flows.where(F.col("status") == status))
    cond = (changes["database"] == running["databaseName"]) & (
        changes["table"] == running["tableName"]
    )
    return changes.join(running, cond, "inner")


def lower_keys(row: Column) -> Column:
    """Map with lower-cased names; on a collision the later entry wins."""
    return F.transform_keys(row, lambda k, v: F.lower(k))


def map_columns(row: Column, columns: Column) -> Column:
    """Keep the listed columns of a change, or all columns, names lower-cased."""
    lowered = lower_keys(row)
    return F.when(
        columns.isNull(), lowered
    ).otherwise(F.map_filter(lowered, lambda k, v: F.array_contains(columns, k)))


def rekey(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Split updates that change a key into a delete of the old key and a full write.

    An UPDATE whose ``old_row`` names a key column yields a phase-0 DELETE of
    the previous key (old values where given, the row's values otherwise)
    followed by a phase-1 UPDATE carrying the whole new row.  Every other
    change keeps its op with phase 1.  Ordering by (partition, offset, phase,
    pos) puts all deletes of a message before its writes, so key swaps work.
    """
    keys = F.array(*[F.lit(k) for k in key_cols])
    moves = (F.col("op") == "UPDATE") & F.coalesce(
        F.arrays_overlap(F.map_keys("old_row"), keys), F.lit(False)
    )
    old_key_map = F.map_from_arrays(
        keys,
        F.array(
            *[
                F.when(F.map_contains_key("old_row", k), F.col("old_row")[k]).otherwise(
                    F.col("row")[k]
                )
                for k in key_cols
            ]
        ),
    )
    delete = F.struct(F.lit(0).alias("phase"), F.lit("DELETE").alias("op"), old_key_map.alias("row"))
    write = F.struct(F.lit(1).alias("phase"), F.col("op").alias("op"), F.col("row").alias("row"))
    steps = F.when(moves, F.array(delete, write)).otherwise(F.array(write))
    return changes.withColumn("step", F.explode(steps)).select(
        *[c for c in changes.columns if c not in ("op", "row")],
        F.col("step.phase").alias("phase"),
        F.col("step.op").alias("op"),
        F.col("step.row").alias("row"),
    )


def typed_rows(changes: DataFrame, schema: T.StructType, columns: Sequence[str] | None = None, keep=()) -> DataFrame:
    """Changes with one typed column per target field.

    The lower-cased map is built once per change and materialized as its
    own column before the per-field lookups read it.
    """
    lowered = changes.select(*keep, lower_keys(F.col("row")).alias("_row"))
    return lowered.select(*keep, *type_row_lowered(F.col("_row"), schema, columns))


def type_row_lowered(lowered: Column, schema: T.StructType, columns: Sequence[str] | None = None) -> list[Column]:
    """One typed column per target field, read from a change's lower-cased map.

    Unknown names are ignored; a null, empty or unusable text leaves the
    column unset.
    """
    wanted = {c.lower() for c in columns} if columns is not None else None
    out = []
    for field in schema.fields:
        name = field.name.lower()
        if wanted is not None and name not in wanted:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        out.append(typed_value(F.try_element_at(lowered, F.lit(name)), field.dataType).alias(field.name))
    return out


def seq_struct(rank: int = 1) -> Column:
    """Apply order of a change: source rank, then log position and phase."""
    return F.struct(
        F.lit(rank).alias("rank"),
        F.col("partition").cast("bigint").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("phase").cast("int").alias("phase"),
        F.col("pos").cast("int").alias("pos"),
    )


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    state: DataFrame | None = None,
) -> DataFrame:
    """Final rows of a keyed table after ordered inserts, updates and deletes.

    ``changes`` has the key columns, ``op``, a ``seq`` struct giving the apply
    order, and typed value columns where null means "not set".  ``state``
    holds the table's current rows, which act as inserts before all changes.

    Per key: everything up to and including the last DELETE is discarded; the
    first remaining change creates the row (an UPDATE on a missing key creates
    it); later INSERTs are ignored; each column takes the last value set among
    the remaining changes.  The result equals applying the changes one at a
    time, and applying them batch by batch onto the previous result.

    Plan: one aggregation per key finds the last delete; a join on the key
    drops what precedes it; a second aggregation of ``min_by``/``max_by``
    builds each row.  Both aggregations combine map-side, so a key holding a
    large share of the log does not pile up in one task, and adaptive
    execution splits such a key's part of the join.
    """
    keys = list(keys)
    values = [v for v in values if v not in keys]
    key_set = F.lit(True)
    for k in keys:
        key_set = key_set & F.col(k).isNotNull()
    rows = changes.select(*keys, "op", "seq", *values).where(key_set)
    if state is not None:
        seed = state.select(
            *keys,
            F.lit("INSERT").alias("op"),
            F.struct(
                F.lit(0).alias("rank"),
                F.lit(0).cast("bigint").alias("partition"),
                F.lit(0).cast("bigint").alias("offset"),
                F.lit(0).alias("phase"),
                F.lit(0).alias("pos"),
            ).alias("seq"),
            *[F.col(v) for v in values],
        )
        rows = rows.unionByName(seed)
    remaining = after_last_delete(rows, keys)

    is_update = F.col("op") == "UPDATE"
    aggs = [F.min_by(F.struct("op", *values), F.col("seq")).alias("_first")]
    for v in values:
        aggs.append(
            F.max_by(F.col(v), F.when(is_update & F.col(v).isNotNull(), F.col("seq"))).alias(f"_last_{v}")
        )
    folded = remaining.groupBy(*keys).agg(*aggs)
    created_by_insert = F.col("_first.op") == "INSERT"
    return folded.select(
        *keys,
        *[
            F.coalesce(F.col(f"_last_{v}"), F.when(created_by_insert, F.col(f"_first.{v}"))).alias(v)
            for v in values
        ],
    )


def after_last_delete(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that come after the last DELETE of their key, in ``seq`` order.

    ``rows`` carries the key columns, ``op`` and an orderable ``seq``; it is
    read twice, so callers pass persisted rows.  One aggregation per key
    (combined map-side) finds the last delete, and a join on the key drops the
    rows at or before it.  Adaptive execution splits the join's partition of a
    key with very many rows (``session.JOB_SQL_CONF`` asks for it even where
    that takes another shuffle for the next aggregation).
    """
    keys = list(keys)
    deletes = rows.where(F.col("op") == "DELETE").groupBy(*keys).agg(F.max("seq").alias("last_delete"))
    kept = rows.join(deletes, keys, "left")
    return kept.where(F.col("last_delete").isNull() | (F.col("seq") > F.col("last_delete"))).drop("last_delete")
