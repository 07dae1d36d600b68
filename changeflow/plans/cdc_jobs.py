"""Change-capture jobs over a data folder holding the change log and rules.

Each function takes a Spark session and the folder holding the tables
(``binlog_messages``, ``sync_rules``, ``cell_flows``, ``order_info``) and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.casting import TIMESTAMP_PATTERN
from changeflow.operators import cdc
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

# Target columns of the wallet table replicated from account.wallet.
WALLET_SCHEMA = T.StructType(
    [
        T.StructField("wallet_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("balance", T.DecimalType(16, 2)),
        T.StructField("frozen", T.ByteType()),
        T.StructField("currency", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return cdc.decode_envelopes(read_table(spark, root, "binlog_messages"))


def table_changes(spark: SparkSession, root: str, database: str, table: str) -> DataFrame:
    """Row changes of one source table, one per log position."""
    changes = cdc.explode_rows(decoded(spark, root))
    return changes.where((F.col("database") == database) & (F.col("table") == table))


def cdc_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode the change log; undecodable records also go to a rejects table."""
    folder = run_dir(spark, "envelopes")
    decoded(spark, root).write.parquet(f"{folder}/all")
    env = spark.read.parquet(f"{folder}/all")
    env.where(~F.col("ok")).write.parquet(f"{folder}/rejects")
    return env.drop("timestamp")


def cdc_split_ddl_dml(spark: SparkSession, root: str) -> DataFrame:
    """Write schema changes and row changes to two outputs in one pass, and return both side by side."""
    folder = run_dir(spark, "changes")
    kind = F.when(F.col("is_ddl"), "ddl").otherwise("dml")
    decoded(spark, root).where("ok").withColumn("kind", kind).write.partitionBy("kind").parquet(folder)
    outputs = [spark.read.parquet(f"{folder}/kind={name}").withColumn("kind", F.lit(name)) for name in ("ddl", "dml")]
    return outputs[0].unionByName(outputs[1]).select(*cdc.POSITION, "kind", "database", "table", "type")


def cdc_explode_rows(spark: SparkSession, root: str) -> DataFrame:
    return cdc.explode_rows(decoded(spark, root)).drop("timestamp")


def cdc_route(spark: SparkSession, root: str) -> DataFrame:
    changes = cdc.explode_rows(decoded(spark, root))
    routed = cdc.route(changes, read_table(spark, root, "sync_rules"))
    return routed.select(*cdc.POSITION, "pos", "rule_id", "target", "key_cols", "columns", "op")


def cdc_gate_by_status(spark: SparkSession, root: str) -> DataFrame:
    changes = cdc.explode_rows(decoded(spark, root))
    gated = cdc.gate_by_status(changes, read_table(spark, root, "cell_flows"))
    return gated.select(*cdc.POSITION, "pos", "flowId", "hbaseTable")


def cdc_map_columns(spark: SparkSession, root: str) -> DataFrame:
    changes = cdc.explode_rows(decoded(spark, root))
    routed = cdc.route(changes, read_table(spark, root, "sync_rules"))
    return routed.select(
        *cdc.POSITION, "pos", "rule_id", cdc.map_columns(F.col("row"), F.col("columns")).alias("row")
    )


def order_info_schema(spark: SparkSession, root: str) -> T.StructType:
    return read_table(spark, root, "order_info").schema


def cdc_coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """trade.order_info changes typed to the snapshot table's columns."""
    schema = order_info_schema(spark, root)
    changes = table_changes(spark, root, "trade", "order_info")
    return cdc.typed_rows(changes, schema, keep=(*cdc.POSITION, "pos", "op"))


def cdc_table_batches(spark: SparkSession, root: str, size: str = "5 seconds") -> DataFrame:
    """Routed changes per table in arrival-time windows of ``size``."""
    changes = cdc.explode_rows(decoded(spark, root))
    routed = cdc.route(changes, read_table(spark, root, "sync_rules"))
    return (
        routed.groupBy("database", "table", F.window("timestamp", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(
            "database",
            "table",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "changes",
        )
    )


def cdc_rekey(spark: SparkSession, root: str) -> DataFrame:
    changes = table_changes(spark, root, "trade", "order_info")
    steps = cdc.rekey(changes, ["order_id"])
    return steps.select(
        *cdc.POSITION, "pos", "phase", "op", F.col("row")["order_id"].alias("key"), "row"
    )


def typed_changes(changes: DataFrame, schema: T.StructType, keys: list[str], columns=None) -> DataFrame:
    """Re-keyed changes typed to ``schema``, with their apply order."""
    steps = cdc.rekey(changes, keys).select("op", cdc.seq_struct().alias("seq"), "row")
    return cdc.typed_rows(steps, schema, columns, keep=("op", "seq"))


def apply_typed(
    changes: DataFrame,
    schema: T.StructType,
    keys: list[str],
    state: DataFrame | None = None,
    columns=None,
) -> DataFrame:
    """Final rows of a keyed table after typing and applying ``changes``."""
    typed = typed_changes(changes, schema, keys, columns)
    names = [f.name for f in schema.fields]
    merged = cdc.apply_changes(typed, keys, names, state=state)
    return merged.select(*names)


def write_applied(
    changes: DataFrame,
    schema: T.StructType,
    keys: list[str],
    write,
    state: DataFrame | None = None,
):
    """Type ``changes``, apply them onto ``state`` and hand the rows to ``write``.

    The typed changes are read several times by the merge, so they are kept
    in memory for the write and released after it.
    """
    typed = typed_changes(changes, schema, keys).persist()
    try:
        names = [f.name for f in schema.fields]
        merged = cdc.apply_changes(typed, keys, names, state=state)
        return write(merged.select(*names))
    finally:
        typed.unpersist()


def wallet_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes routed to the wallet target by its rule, one per log position."""
    routed = cdc.route(cdc.explode_rows(decoded(spark, root)), read_table(spark, root, "sync_rules"))
    return routed.where(F.col("target") == "ods_account_wallet")


def cdc_apply_typed(spark: SparkSession, root: str) -> DataFrame:
    """Final rows of ods_account_wallet after applying account.wallet's changes."""
    target = run_dir(spark, "ods_account_wallet")
    write_applied(
        wallet_changes(spark, root), WALLET_SCHEMA, ["wallet_id"], lambda rows: rows.write.mode("overwrite").parquet(target)
    )
    return spark.read.parquet(target)


def ddl_envelopes(spark: SparkSession, root: str) -> DataFrame:
    ddl, _ = cdc.split_ddl_dml(decoded(spark, root))
    return ddl


AUDIT_IDENTITY = ["db_name", "table_name", "binlog_id", "es", "sql"]


def audit_rows(ddl: DataFrame) -> DataFrame:
    """One audit row per schema-change identity, typed from its earliest copy."""
    first = F.min_by(F.struct("type", "ts"), F.struct("partition", "offset"))
    return (
        ddl.select(
            F.col("id").alias("binlog_id"),
            F.col("table").alias("table_name"),
            F.col("database").alias("db_name"),
            "type",
            "sql",
            "es",
            "ts",
            "partition",
            "offset",
        )
        .groupBy(*AUDIT_IDENTITY)
        .agg(first.alias("f"))
        .select("binlog_id", "table_name", "db_name", "f.type", "sql", "es", "f.ts")
    )


def append_audit(spark: SparkSession, ddl: DataFrame, audit_path: str) -> DataFrame:
    """Append the audit rows not yet present; null-safe on the identity."""
    fresh = audit_rows(ddl)
    try:
        existing = spark.read.parquet(audit_path)
        cond = [fresh[c].eqNullSafe(existing[c]) for c in AUDIT_IDENTITY]
        fresh = fresh.join(existing, cond, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    fresh.write.mode("append").parquet(audit_path)
    return spark.read.parquet(audit_path)


def cdc_ddl_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit table after appending the log's schema changes twice."""
    audit = run_dir(spark, "ddl_audit")
    ddl = ddl_envelopes(spark, root)
    append_audit(spark, ddl, audit)
    return append_audit(spark, ddl, audit)


def ddl_notices(ddl: DataFrame, rules: DataFrame) -> DataFrame:
    """JSON notice per schema change of a table with an active rule."""
    watched = F.broadcast(cdc.active_rules(rules).select("db_name", "table_name").distinct())
    cond = (ddl["database"] == watched["db_name"]) & (ddl["table"] == watched["table_name"])
    hits = ddl.join(watched, cond, "left_semi")
    notice = F.to_json(
        F.struct(
            F.col("id").alias("logId"),
            "database",
            "table",
            "type",
            "sql",
            F.date_format(F.timestamp_millis("ts"), TIMESTAMP_PATTERN).alias("changeTime"),
        ),
        {"ignoreNullFields": "false"},
    )
    return hits.select(*cdc.POSITION, "database", "table", notice.alias("notice"))


def cdc_ddl_alerts(spark: SparkSession, root: str) -> DataFrame:
    notices = ddl_notices(ddl_envelopes(spark, root), read_table(spark, root, "sync_rules"))
    outbox = run_dir(spark, "alert_topic")
    notices.select(
        F.lit("table_change_notice").alias("topic"),
        F.encode(F.concat_ws(".", "database", "table"), "UTF-8").alias("key"),
        F.encode("notice", "UTF-8").alias("value"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    ).write.mode("overwrite").parquet(outbox)
    return notices.select(*cdc.POSITION, "notice")


# Reference SQL (DuckDB) over the raw log: one row per log position, the
# JSON value when it is an object carrying isDdl, and its envelope fields.
DECODED_LOG_SQL = """
WITH raw AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM binlog_messages),
txt AS (SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS t FROM raw),
obj AS (SELECT topic, "partition", "offset", "timestamp",
               CASE WHEN json_valid(t) THEN t END AS v FROM txt),
env AS (SELECT topic, "partition", "offset", "timestamp",
               CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM obj),
envelopes AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_extract_string(j, '$.isDdl') IS NOT NULL AS ok,
         lower(json_extract_string(j, '$.isDdl')) = 'true' AS is_ddl,
         json_extract_string(j, '$.database') AS database, json_extract_string(j, '$.table') AS "table",
         json_extract_string(j, '$.type') AS type, TRY_CAST(json_extract_string(j, '$.es') AS BIGINT) AS es,
         TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
         json_extract(j, '$.data') AS data, json_extract(j, '$.old') AS old,
         TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) AS id, json_extract_string(j, '$.sql') AS sql
  FROM env),
changes AS (
  SELECT e.topic, e."partition", e."offset", e."timestamp", e.database, e."table", upper(e.type) AS op, e.es,
         CAST(p.pos AS INTEGER) AS pos, json_extract(e.data, '$[' || p.pos || ']') AS row,
         CASE WHEN json_type(e.old) = 'ARRAY' THEN json_extract(e.old, '$[' || p.pos || ']') END AS old_row
  FROM envelopes e, LATERAL (SELECT unnest(range(CAST(json_array_length(e.data) AS BIGINT))) AS pos) p
  WHERE e.ok AND NOT e.is_ddl AND upper(e.type) IN ('INSERT', 'UPDATE', 'DELETE')
    AND json_type(e.data) = 'ARRAY')
"""

CDC_SPLIT_DDL_DML_SQL = DECODED_LOG_SQL + """
SELECT topic, "partition", "offset", CASE WHEN is_ddl THEN 'ddl' ELSE 'dml' END AS kind, database, "table", type
FROM envelopes WHERE ok
"""

ACTIVE_RULES_SQL = """
, rules AS (
  SELECT id AS rule_id, db_name, table_name, sync_target_table AS target,
         list_filter(list_transform(string_split(sync_primary_key, ','), lambda x: trim(x)), lambda x: x <> '') AS key_cols,
         CASE WHEN sync_column IS NOT NULL AND trim(sync_column) <> ''
              THEN list_filter(list_transform(string_split(sync_column, ','), lambda x: trim(x)), lambda x: x <> '')
         END AS columns
  FROM sync_rules WHERE valid = 1 AND sync_data_status = 1)
"""

CDC_ROUTE_SQL = DECODED_LOG_SQL + ACTIVE_RULES_SQL + """
SELECT c.topic, c."partition", c."offset", c.pos, r.rule_id, r.target, r.key_cols, r.columns, c.op
FROM changes c JOIN rules r ON c.database = r.db_name AND c."table" = r.table_name
"""

CDC_GATE_BY_STATUS_SQL = DECODED_LOG_SQL + """
SELECT c.topic, c."partition", c."offset", c.pos, f.flowId, f.hbaseTable
FROM changes c JOIN cell_flows f ON c.database = f.databaseName AND c."table" = f.tableName AND f.status = 2
"""

CDC_TABLE_BATCHES_SQL = DECODED_LOG_SQL + ACTIVE_RULES_SQL + """
SELECT database, "table", time_bucket(INTERVAL 5 SECOND, "timestamp"::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 5 SECOND, "timestamp"::TIMESTAMP) + INTERVAL 5 SECOND AS window_end,
       count(*) AS changes
FROM (SELECT c.topic, c."partition", c."offset", c.pos, c.database, c."table", c."timestamp"
      FROM changes c JOIN rules r ON c.database = r.db_name AND c."table" = r.table_name)
GROUP BY 1, 2, 3, 4
"""


def _int_sql(col: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS {dtype}) END"


def _decimal_sql(col: str, scale: int, dtype: str) -> str:
    frac = f"length(regexp_extract({col}, '\\.([0-9]*)', 1))"
    exp = f"coalesce(TRY_CAST(nullif(regexp_extract({col}, '[eE]([+-]?[0-9]+)$', 1), '') AS INTEGER), 0)"
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND {frac} - {exp} <= {scale} THEN TRY_CAST({col} AS {dtype}) END"
    )


def _timestamp_sql(col: str) -> str:
    cut = f"substr({col}, 1, 19)"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE coalesce(CASE WHEN regexp_full_match({cut}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_STRPTIME({cut}, '%Y-%m-%d %H:%M:%S') END, TIMESTAMP '2099-11-11 11:11:11') END"
    )


def _text(name: str) -> str:
    return f"nullif(json_extract_string(row, '$.{name}'), '')"


# Reference SQL (DuckDB) for typing trade.order_info changes.
CDC_COERCE_TYPES_SQL = DECODED_LOG_SQL + f"""
SELECT topic, "partition", "offset", pos, op,
       {_int_sql(_text("order_id"), "BIGINT")} AS order_id,
       {_int_sql(_text("user_id"), "BIGINT")} AS user_id,
       {_text("order_no")} AS order_no,
       {_decimal_sql(_text("amount"), 2, "DECIMAL(12,2)")} AS amount,
       {_int_sql(_text("status"), "TINYINT")} AS status,
       {_text("pay_channel")} AS pay_channel,
       CASE lower({_text("is_paid")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_paid,
       {_timestamp_sql(_text("created_at"))} AS created_at,
       {_timestamp_sql(_text("updated_at"))} AS updated_at,
       {_text("remark")} AS remark
FROM changes WHERE database = 'trade' AND "table" = 'order_info'
"""


CDC_DDL_AUDIT_SQL = DECODED_LOG_SQL + """
SELECT binlog_id, table_name, db_name, type, sql, es, ts FROM (
  SELECT id AS binlog_id, "table" AS table_name, database AS db_name, type, sql, es, ts,
         row_number() OVER (PARTITION BY database, "table", id, es, sql ORDER BY "partition", "offset") AS k
  FROM envelopes WHERE ok AND is_ddl)
WHERE k = 1
"""


def _typed_sql(image: str, name: str, kind: str) -> str:
    text = f"nullif(json_extract_string({image}, '$.{name}'), '')"
    if kind.startswith("decimal"):
        scale = int(kind.split(",")[1].rstrip(")"))
        return _decimal_sql(text, scale, kind.upper())
    if kind in ("bigint", "int", "tinyint", "smallint"):
        return _int_sql(text, kind.upper())
    if kind == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if kind == "timestamp":
        return _timestamp_sql(text)
    return text


def applied_table_sql(target: str, key: str, columns: list[tuple[str, str]], snapshot: str | None = None) -> str:
    """Reference SQL (DuckDB) for a keyed target after its routed changes.

    Changes are ranked per key in log order, after the snapshot's rows when
    there is one; rows after the key's last delete remain; the first of
    them creates the row, later inserts are ignored, and each column takes
    its last value set.
    """
    names = [n for n, _ in columns]
    others = [n for n in names if n != key]
    typed_new = ", ".join(f"{_typed_sql('row', n, k)} AS {n}" for n, k in columns)
    typed_key = _typed_sql("old_row", key, dict(columns)[key])
    nulls = ", ".join(f"NULL AS {n}" for n in others)
    seed = (
        f"UNION ALL SELECT -1, -1, 0, 0, 'INSERT', {', '.join(names)} FROM {snapshot}" if snapshot else ""
    )
    firsts = ", ".join(f"first({n} ORDER BY r) AS f_{n}" for n in others)
    lasts = ", ".join(
        f"arg_max({n}, r) FILTER (WHERE op = 'UPDATE' AND {n} IS NOT NULL) AS u_{n}" for n in others
    )
    outs = ", ".join(f"coalesce(u_{n}, CASE WHEN first_op = 'INSERT' THEN f_{n} END) AS {n}" for n in others)
    return DECODED_LOG_SQL + ACTIVE_RULES_SQL + f"""
, w AS (SELECT c.* FROM changes c JOIN rules r ON c.database = r.db_name AND c."table" = r.table_name
        WHERE r.target = '{target}'),
steps AS (
  SELECT "partition", "offset", 1 AS phase, pos, op, {typed_new} FROM w
  UNION ALL
  SELECT "partition", "offset", 0 AS phase, pos, 'DELETE' AS op, {typed_key} AS {key}, {nulls}
  FROM w WHERE op = 'UPDATE' AND old_row IS NOT NULL AND json_exists(old_row, '$.{key}')
  {seed}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY "partition", "offset", phase, pos) AS r
  FROM steps WHERE {key} IS NOT NULL),
last_delete AS (SELECT {key}, max(r) AS d FROM ranked WHERE op = 'DELETE' GROUP BY {key}),
remaining AS (
  SELECT k.* FROM ranked k LEFT JOIN last_delete l ON k.{key} = l.{key} WHERE l.d IS NULL OR k.r > l.d),
folded AS (SELECT {key}, first(op ORDER BY r) AS first_op, {firsts}, {lasts} FROM remaining GROUP BY {key})
SELECT {key}, {outs} FROM folded
"""


# Reference SQL (DuckDB) for the wallet table replicated from an empty target.
CDC_APPLY_TYPED_SQL = applied_table_sql(
    "ods_account_wallet",
    "wallet_id",
    [
        ("wallet_id", "bigint"),
        ("user_id", "bigint"),
        ("balance", "decimal(16,2)"),
        ("frozen", "tinyint"),
        ("currency", "string"),
        ("updated_at", "timestamp"),
    ],
)

# Reference SQL (DuckDB) for ods_trade_order_info: the order_info snapshot,
# then every routed change of trade.order_info.
BINLOG_TO_TYPED_TABLES_SQL = applied_table_sql(
    "ods_trade_order_info",
    "order_id",
    [
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("order_no", "string"),
        ("amount", "decimal(12,2)"),
        ("status", "tinyint"),
        ("pay_channel", "string"),
        ("is_paid", "boolean"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
        ("remark", "string"),
    ],
    snapshot="order_info",
)
