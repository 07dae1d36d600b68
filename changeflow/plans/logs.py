"""Reports over decoded replication-log entries and signed change rows.

``log_entries`` holds one row per fetched log entry: transaction markers and
row-data entries with before and after column images.  The signed-row jobs
read a change log as a table in which an insert adds a row, a delete retracts
it and an update retracts the old row and adds the new one, so counts, sums
and averages stay right under updates and deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.casting import typed_value
from changeflow.functions.text import latin1_bytes_as_utf8
from changeflow.operators.ordering import Runs
from changeflow.plans.stores import changes_of
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

ENTRY_POSITION = ["log_file", "log_offset"]


def entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_entries")


def row_images(log: DataFrame) -> DataFrame:
    """Column values of every row change: the before-image of deletes, the
    after-image otherwise; blob and binary values re-read as UTF-8."""
    rows = log.where((F.col("entry_type") == "ROWDATA") & (F.col("is_ddl") == F.lit(False)))
    changes = rows.select(
        *ENTRY_POSITION, "event_type", "database", "table", F.posexplode("row_changes").alias("k", "rc")
    )
    image = F.when(F.col("event_type") == "DELETE", F.col("rc.before")).otherwise(F.col("rc.after"))
    cols = changes.select(
        *ENTRY_POSITION, "k", "event_type", "database", "table", F.posexplode(image).alias("j", "c")
    )
    binary = F.lower(F.col("c.source_type")).rlike("blob|binary")
    value = F.when(binary, latin1_bytes_as_utf8(F.col("c.value"))).otherwise(F.col("c.value"))
    return cols.select(
        *ENTRY_POSITION,
        "k",
        "j",
        "event_type",
        "database",
        "table",
        F.col("c.name").alias("name"),
        value.alias("value"),
        F.col("c.source_type").alias("source_type"),
        F.col("c.updated").alias("updated"),
    )


def log_row_images(spark: SparkSession, root: str) -> DataFrame:
    return row_images(entries(spark, root))


def batch_summary(log: DataFrame) -> DataFrame:
    """Per fetched batch: entries, bytes, and first and last log position."""
    pos = F.struct("log_file", "log_offset", "execute_ms")
    return log.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("event_length").alias("bytes"),
        F.min(pos).alias("f"),
        F.max(pos).alias("l"),
    ).select(
        "batch_id",
        "entries",
        "bytes",
        F.col("f.log_file").alias("first_file"),
        F.col("f.log_offset").alias("first_offset"),
        F.col("l.log_file").alias("last_file"),
        F.col("l.log_offset").alias("last_offset"),
        F.col("f.execute_ms").alias("first_execute_ms"),
        F.col("l.execute_ms").alias("last_execute_ms"),
    )


def log_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return batch_summary(entries(spark, root))


LOG_BATCH_SUMMARY_SQL = """
SELECT batch_id, entries, bytes, lo.f AS first_file, lo.o AS first_offset, hi.f AS last_file,
       hi.o AS last_offset, lo.e AS first_execute_ms, hi.e AS last_execute_ms
FROM (SELECT batch_id, count(*) AS entries, sum(event_length) AS bytes,
             min(struct_pack(f := log_file, o := log_offset, e := execute_ms)) AS lo,
             max(struct_pack(f := log_file, o := log_offset, e := execute_ms)) AS hi
      FROM log_entries GROUP BY batch_id)
"""


def prop(props: str, key: str):
    return F.get(F.filter(props, lambda p: p["key"] == key), 0)["value"]


def transactions(log: DataFrame) -> DataFrame:
    """Transaction begin and end markers with their identifying properties."""
    kind = F.col("entry_type")
    marked = log.where(kind.isin("TRANSACTIONBEGIN", "TRANSACTIONEND"))
    return marked.select(
        *ENTRY_POSITION,
        F.when(kind == "TRANSACTIONBEGIN", "begin").otherwise("end").alias("marker"),
        "execute_ms",
        F.when(kind == "TRANSACTIONBEGIN", F.col("thread_id")).alias("thread_id"),
        F.when(kind == "TRANSACTIONEND", F.col("transaction_id")).alias("transaction_id"),
        F.nullif(F.col("gtid"), F.lit("")).alias("gtid"),
        prop("props", "XA_TYPE").alias("xa_type"),
        prop("props", "XA_XID").alias("xa_xid"),
    )


def log_transactions(spark: SparkSession, root: str) -> DataFrame:
    return transactions(entries(spark, root))


LOG_TRANSACTIONS_SQL = """
SELECT log_file, log_offset, CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN 'begin' ELSE 'end' END AS marker,
       execute_ms, CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN thread_id END AS thread_id,
       CASE WHEN entry_type = 'TRANSACTIONEND' THEN transaction_id END AS transaction_id,
       nullif(gtid, '') AS gtid,
       list_filter(props, lambda p: p.key = 'XA_TYPE')[1].value AS xa_type,
       list_filter(props, lambda p: p.key = 'XA_XID')[1].value AS xa_xid
FROM log_entries WHERE entry_type IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
"""


def assembled_transactions(log: DataFrame) -> DataFrame:
    """One row for each transaction begun in the log, with what belongs to it.

    Entries of a log file are taken by offset.  A transaction holds the row
    entries from its begin marker to the next marker; it is complete when that
    marker is an end.  Row entries outside of transactions and ends without a
    begin are left out.  Fetched batches may cut a transaction anywhere.

    The latest marker before each entry is carried along the log in ranges, so
    neither a large log file nor a large transaction is the work of one task.
    """
    kind = F.col("entry_type")
    is_row = kind == "ROWDATA"
    small = log.select(
        *ENTRY_POSITION,
        "batch_id",
        "entry_type",
        "thread_id",
        "transaction_id",
        F.nullif("gtid", F.lit("")).alias("gtid"),
        F.when(is_row, F.concat("database", F.lit("."), "table")).alias("name"),
        F.when(is_row & F.col("row_changes").isNotNull(), F.size("row_changes")).otherwise(0).alias("changes"),
    ).where(kind.isin("TRANSACTIONBEGIN", "ROWDATA", "TRANSACTIONEND"))
    runs = Runs(small, ["log_file"], ["log_offset"])
    marker = F.when(~is_row, F.struct((kind == "TRANSACTIONBEGIN").alias("begins"), F.col("log_offset").alias("offset")))
    placed = runs.running(runs.latest("marker", marker, before=True)).rows
    begin = F.when(kind == "TRANSACTIONBEGIN", F.col("log_offset")).when(F.col("marker.begins"), F.col("marker.offset"))
    placed = placed.withColumn("begin_offset", begin).where("begin_offset IS NOT NULL")

    def of(entry: str, column: str) -> Column:
        return F.max(F.when(kind == entry, F.col(column))).alias(column if column != "log_offset" else "end_offset")

    grouped = placed.groupBy("log_file", "begin_offset").agg(
        of("TRANSACTIONEND", "log_offset"),
        of("TRANSACTIONBEGIN", "thread_id"),
        of("TRANSACTIONEND", "transaction_id"),
        of("TRANSACTIONBEGIN", "gtid"),
        F.count_if(is_row).alias("entries"),
        F.sum("changes").cast("bigint").alias("row_changes"),
        F.array_sort(F.collect_set("name")).alias("tables"),
        F.count_distinct("batch_id").alias("batches"),
    )
    return grouped.select(
        "log_file",
        "begin_offset",
        "end_offset",
        F.col("end_offset").isNotNull().alias("complete"),
        "thread_id",
        "transaction_id",
        "gtid",
        "entries",
        "row_changes",
        "tables",
        "batches",
    )


def log_transaction_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Transactions put back together from the fetched batches, whole or torn."""
    return assembled_transactions(entries(spark, root))


LOG_TRANSACTION_ASSEMBLY_SQL = """
WITH marked AS (
  SELECT *, last_value(CASE WHEN entry_type <> 'ROWDATA' THEN struct_pack(k := entry_type, o := log_offset) END IGNORE NULLS)
              OVER (PARTITION BY log_file ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM log_entries WHERE entry_type IN ('TRANSACTIONBEGIN', 'ROWDATA', 'TRANSACTIONEND')),
owned AS (
  SELECT *, CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN log_offset WHEN m.k = 'TRANSACTIONBEGIN' THEN m.o END AS begin_offset
  FROM marked)
SELECT log_file, begin_offset, max(log_offset) FILTER (WHERE entry_type = 'TRANSACTIONEND') AS end_offset,
       bool_or(entry_type = 'TRANSACTIONEND') AS complete,
       max(thread_id) FILTER (WHERE entry_type = 'TRANSACTIONBEGIN') AS thread_id,
       max(transaction_id) FILTER (WHERE entry_type = 'TRANSACTIONEND') AS transaction_id,
       max(nullif(gtid, '')) FILTER (WHERE entry_type = 'TRANSACTIONBEGIN') AS gtid,
       count(*) FILTER (WHERE entry_type = 'ROWDATA') AS entries,
       CAST(sum(CASE WHEN entry_type = 'ROWDATA' THEN coalesce(len(row_changes), 0) ELSE 0 END) AS BIGINT) AS row_changes,
       list_sort(coalesce(list(DISTINCT database || '.' || "table") FILTER (WHERE entry_type = 'ROWDATA'), [])) AS tables,
       count(DISTINCT batch_id) AS batches
FROM owned WHERE begin_offset IS NOT NULL GROUP BY log_file, begin_offset
"""


def lag_throughput(log: DataFrame, size: str = "1 minute", seconds: float = 60.0) -> DataFrame:
    """Row-data entries per table and receipt window, with rate and worst delay."""
    rows = log.where(F.col("entry_type") == "ROWDATA")
    window = F.window(F.timestamp_millis("received_ms"), size)
    changes = F.when(F.col("row_changes").isNotNull(), F.size("row_changes")).otherwise(0)
    return (
        rows.groupBy("database", "table", window.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.max(F.col("received_ms") - F.col("execute_ms")).alias("max_delay_ms"),
            F.sum(changes).cast("bigint").alias("changes"),
        )
        .select(
            "database",
            "table",
            F.col("w.start").alias("window_start"),
            "entries",
            (F.col("entries") / F.lit(seconds)).alias("per_second"),
            "max_delay_ms",
            "changes",
        )
    )


def log_lag_throughput(spark: SparkSession, root: str) -> DataFrame:
    return lag_throughput(entries(spark, root))


LOG_LAG_THROUGHPUT_SQL = """
SELECT database, "table", make_timestamp(CAST(floor(received_ms / 60000) * 60000 AS BIGINT) * 1000) AS window_start,
       count(*) AS entries, count(*) / 60.0 AS per_second, max(received_ms - execute_ms) AS max_delay_ms,
       CAST(sum(coalesce(len(row_changes), 0)) AS BIGINT) AS changes
FROM log_entries WHERE entry_type = 'ROWDATA'
GROUP BY database, "table", floor(received_ms / 60000)
"""


def log_consumer_report(spark: SparkSession, root: str) -> DataFrame:
    """What a log consumer reports per fetched batch: entries, bytes and
    positions, transaction markers, row images and the worst delay from
    execution to receipt.  A batch is acknowledged, up to its last position,
    once its report is stored."""
    log = entries(spark, root)
    summary = batch_summary(log)
    per_batch = log.groupBy("batch_id").agg(
        F.sum(F.when(F.col("entry_type") == "TRANSACTIONBEGIN", 1).otherwise(0)).alias("begins"),
        F.sum(F.when(F.col("entry_type") == "TRANSACTIONEND", 1).otherwise(0)).alias("ends"),
        F.sum(F.when(F.col("entry_type") == "ROWDATA", 1).otherwise(0)).alias("row_entries"),
        F.sum(F.when(F.col("row_changes").isNotNull(), F.size("row_changes")).otherwise(0)).alias("row_changes"),
        F.max(F.col("received_ms") - F.col("execute_ms")).alias("max_delay_ms"),
    )
    images = row_images(log)
    image_counts = images.join(log.select(*ENTRY_POSITION, "batch_id"), ENTRY_POSITION).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("column_values")
    )
    report = summary.join(per_batch, "batch_id").join(image_counts, "batch_id", "left")
    report = report.withColumn("image_values", F.coalesce("column_values", F.lit(0))).drop("column_values")
    folder = run_dir(spark, "log-consumer")
    report.write.parquet(f"{folder}/reports")
    stored = spark.read.parquet(f"{folder}/reports")
    stored.select("batch_id", "last_file", "last_offset").write.parquet(f"{folder}/acknowledged")
    done = spark.read.parquet(f"{folder}/acknowledged").select("batch_id", F.lit(True).alias("done"))
    return stored.join(done, "batch_id", "left").withColumn("acknowledged", F.coalesce("done", F.lit(False))).drop("done")


# --- signed rows -----------------------------------------------------------------

WALLET_SIGNED = T.StructType([T.StructField("wallet_id", T.LongType()), T.StructField("balance", T.DecimalType(16, 2))])


def retractions(changes: DataFrame, schema: T.StructType) -> DataFrame:
    """Signed rows of a change log: +1 for inserts and new images, -1 for
    deletes and the previous images of updates."""

    def typed(image) -> list:
        return [typed_value(image[f.name], f.dataType).alias(f.name) for f in schema.fields]

    before = F.map_from_arrays(
        F.array(*[F.lit(f.name) for f in schema.fields]),
        F.array(
            *[
                F.when(F.map_contains_key("old_row", f.name), F.col("old_row")[f.name]).otherwise(F.col("row")[f.name])
                for f in schema.fields
            ]
        ),
    )
    op = F.col("op")
    image_t = "array<struct<sign:int,image:map<string,string>>>"
    signed = (
        F.when(op == "INSERT", F.array(F.struct(F.lit(1).alias("sign"), F.col("row").alias("image"))))
        .when(op == "DELETE", F.array(F.struct(F.lit(-1).alias("sign"), F.col("row").alias("image"))))
        .when(
            op == "UPDATE",
            F.array(
                F.struct(F.lit(-1).alias("sign"), before.alias("image")),
                F.struct(F.lit(1).alias("sign"), F.col("row").alias("image")),
            ),
        )
        .otherwise(F.array().cast(image_t))
    )
    rows = changes.select("partition", "offset", "pos", "es", F.inline(signed.cast(image_t)))
    return rows.select("partition", "offset", "pos", "sign", *typed(F.col("image")), "es")


def wallet_signed(spark: SparkSession, root: str) -> DataFrame:
    return retractions(changes_of(spark, root, "account", "wallet"), WALLET_SIGNED)


def changelog_to_retractions(spark: SparkSession, root: str) -> DataFrame:
    return wallet_signed(spark, root).drop("es")


def signed_average(signed: DataFrame, key: str, col: str) -> DataFrame:
    """Live rows, counted values and their average per key from signed rows."""
    counted = F.sum(F.when(F.col(col).isNotNull(), F.col("sign")).otherwise(0))
    total = F.sum(F.col("sign") * F.col(col))
    out = signed.groupBy(key).agg(
        F.sum("sign").cast("bigint").alias("live"),
        counted.cast("bigint").alias(f"{col}_count"),
        total.alias("_total"),
    )
    avg = F.when(F.col(f"{col}_count") != 0, (F.col("_total") / F.col(f"{col}_count")).cast("decimal(38,6)"))
    return out.where(F.col("live") != 0).select(key, "live", f"{col}_count", avg.alias(f"avg_{col}"))


def changelog_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return signed_average(wallet_signed(spark, root), "wallet_id", "balance")


def changelog_window_count(spark: SparkSession, root: str, size: str = "30 seconds") -> DataFrame:
    """Net live rows per execution-time window; no row is dropped as late."""
    signed = wallet_signed(spark, root).where(F.col("es").isNotNull())
    per = signed.groupBy(F.window(F.timestamp_millis("es"), size).alias("w")).agg(
        F.sum("sign").cast("bigint").alias("live")
    )
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "live")


def _wallet_value(image: str, name: str, dtype: str, rule: str) -> str:
    text = f"nullif({image}, '')"
    return f"CASE WHEN {rule.format(v=text)} THEN TRY_CAST({text} AS {dtype}) END"


_INT_RULE = "regexp_full_match({v}, '[+-]?[0-9]+')"
_DEC_RULE = (
    "regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND "
    "length(regexp_extract({v}, '\\.([0-9]*)', 1)) - "
    "coalesce(TRY_CAST(nullif(regexp_extract({v}, '[eE]([+-]?[0-9]+)$', 1), '') AS INTEGER), 0) <= 2"
)


def _image(side: str, name: str) -> str:
    if side == "new":
        return f"json_extract_string(row, '$.{name}')"
    return (
        f"CASE WHEN old_row IS NOT NULL AND json_exists(old_row, '$.{name}') "
        f"THEN json_extract_string(old_row, '$.{name}') ELSE json_extract_string(row, '$.{name}') END"
    )


def _signed(sign: int, side: str) -> str:
    wid = _wallet_value(_image(side, "wallet_id"), "wallet_id", "BIGINT", _INT_RULE)
    bal = _wallet_value(_image(side, "balance"), "balance", "DECIMAL(16,2)", _DEC_RULE)
    return f'SELECT "partition", "offset", pos, {sign} AS sign, {wid} AS wallet_id, {bal} AS balance, es FROM w'


# Reference SQL (DuckDB) for the wallet log as signed rows, on top of the
# decoded-log CTE in ``changeflow.plans.cdc_jobs``.
SIGNED_WALLET_SQL = f"""
, w AS (SELECT * FROM changes WHERE database = 'account' AND "table" = 'wallet'),
signed AS (
  {_signed(1, "new")} WHERE op IN ('INSERT', 'UPDATE')
  UNION ALL
  {_signed(-1, "new")} WHERE op = 'DELETE'
  UNION ALL
  {_signed(-1, "old")} WHERE op = 'UPDATE')
"""

CHANGELOG_TO_RETRACTIONS_SQL = SIGNED_WALLET_SQL + """
SELECT "partition", "offset", pos, sign, wallet_id, balance FROM signed
"""

CHANGELOG_WINDOW_COUNT_SQL = SIGNED_WALLET_SQL + """
SELECT time_bucket(INTERVAL 30 SECOND, make_timestamp(es * 1000)) AS window_start,
       time_bucket(INTERVAL 30 SECOND, make_timestamp(es * 1000)) + INTERVAL 30 SECOND AS window_end,
       CAST(sum(sign) AS BIGINT) AS live
FROM signed WHERE es IS NOT NULL GROUP BY 1, 2
"""

# Average in exact integer arithmetic: cents scaled by 10^4, divided with
# rounding half away from zero, as decimal division to scale 6 rounds.
CHANGELOG_AGGREGATE_SQL = SIGNED_WALLET_SQL + """
, agg AS (
  SELECT wallet_id, CAST(sum(sign) AS BIGINT) AS live,
         CAST(sum(CASE WHEN balance IS NOT NULL THEN sign ELSE 0 END) AS BIGINT) AS n,
         CAST(sum(sign * balance) * 100 AS HUGEINT) AS c
  FROM signed GROUP BY wallet_id)
SELECT wallet_id, live, n AS balance_count,
       CASE WHEN n <> 0 THEN
            CAST(sign(c) * sign(n) * ((2 * abs(c) * 10000 + abs(n)) // (2 * abs(n))) AS DECIMAL(38,0))
            * CAST(0.000001 AS DECIMAL(7,6)) END AS avg_balance
FROM agg WHERE live <> 0
"""
