"""Jobs on keyed and wide-column tables, snapshot loads and reconciliation.

Keyed-table writes (insert, upsert, delete) are joins on the key; wide-column
work runs over the cell table; loading and verification run over catalog
relations that cover every table at once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.casting import spark_type_of_mysql, strict_integer
from changeflow.operators import cdc, wide
from changeflow.plans.basics import ORDER_COLUMNS, orders_of, write_and_read
from changeflow.operators.ordering import Runs, greatest
from changeflow.plans.cdc_jobs import write_applied
from changeflow.plans.feeds import replay_from
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

# --- keyed tables --------------------------------------------------------------


def keyed_insert_rows(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows plus incoming rows whose key is absent; existing rows win.

    Incoming rows are reduced to one per key (the smallest row by value, so
    the choice is repeatable) before the anti join.
    """
    cols = target.columns
    first = incoming.groupBy(*keys).agg(F.min(F.struct(*[c for c in cols if c not in keys])).alias("r"))
    first = first.select(*keys, "r.*").select(*cols)
    return target.unionByName(first.join(target.select(*keys), keys, "left_anti"))


def keyed_upsert_rows(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """New keys are inserted; for existing keys each non-null incoming value wins."""
    t, i = target.alias("t"), incoming.alias("i")
    joined = t.join(i, keys, "full_outer")
    values = [c for c in target.columns if c not in keys]
    return joined.select(*keys, *[F.coalesce(F.col(f"i.{c}"), F.col(f"t.{c}")).alias(c) for c in values])


def keyed_delete_rows(target: DataFrame, key_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not among ``key_rows``; absent keys change nothing."""
    return target.join(key_rows.select(*keys).dropna().distinct(), keys, "left_anti")


def keyed_insert(spark: SparkSession, root: str) -> DataFrame:
    merged = keyed_insert_rows(orders_of(spark, root), read_table(spark, root, "order_info_replica"), ["order_id"])
    return write_and_read(spark, merged.select(*ORDER_COLUMNS), "keyed_insert")


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    merged = keyed_upsert_rows(orders_of(spark, root), read_table(spark, root, "order_info_replica"), ["order_id"])
    return write_and_read(spark, merged.select(*ORDER_COLUMNS), "keyed_upsert")


def changes_of(spark: SparkSession, root: str, database: str, table: str) -> DataFrame:
    """Row changes of one source table, one per log position."""
    changes = cdc.explode_rows(cdc.decode_envelopes(read_table(spark, root, "binlog_messages")))
    return changes.where((F.col("database") == database) & (F.col("table") == table))


def keyed_delete(spark: SparkSession, root: str) -> DataFrame:
    deletes = changes_of(spark, root, "trade", "order_info").where(F.col("op") == "DELETE")
    keys = deletes.select(strict_integer(F.col("row")["order_id"], T.LongType()).alias("order_id"))
    reduced = keyed_delete_rows(orders_of(spark, root), keys, ["order_id"])
    return write_and_read(spark, reduced.select(*ORDER_COLUMNS), "keyed_delete")


KEYED_INSERT_SQL = """
SELECT * FROM order_info
UNION ALL
SELECT * FROM order_info_replica r WHERE NOT EXISTS (SELECT 1 FROM order_info s WHERE s.order_id = r.order_id)
"""

KEYED_UPSERT_SQL = """
SELECT coalesce(i.order_id, t.order_id) AS order_id,
       coalesce(i.user_id, t.user_id) AS user_id, coalesce(i.order_no, t.order_no) AS order_no,
       coalesce(i.amount, t.amount) AS amount, coalesce(i.status, t.status) AS status,
       coalesce(i.pay_channel, t.pay_channel) AS pay_channel, coalesce(i.is_paid, t.is_paid) AS is_paid,
       coalesce(i.created_at, t.created_at) AS created_at, coalesce(i.updated_at, t.updated_at) AS updated_at,
       coalesce(i.remark, t.remark) AS remark
FROM order_info t FULL OUTER JOIN order_info_replica i ON t.order_id = i.order_id
"""


# --- wide-column tables ----------------------------------------------------------


def flow_settings(spark: SparkSession, root: str, flow_id: int) -> dict:
    """One flow's settings; the flow table is a small configuration table."""
    row = read_table(spark, root, "cell_flows").where(F.col("flowId") == flow_id).first()
    if row is None:
        raise ValueError(f"no flow {flow_id}")
    return row.asDict()


def names_of(text: str | None) -> list[str]:
    return [p.strip() for p in (text or "").split(",") if p.strip()]


def wide_row_key(spark: SparkSession, root: str) -> DataFrame:
    """Row keys 'order_id|line_no' of trade.order_item changes."""
    changes = changes_of(spark, root, "trade", "order_item")
    key = wide.row_key([F.col("row")["order_id"], F.col("row")["line_no"]])
    return changes.select(*cdc.POSITION, "pos", key.alias("row_key"))


def wide_from_rows(spark: SparkSession, root: str, flow_id: int = 5) -> DataFrame:
    """order_info rows as cells under a flow's family, key and exclusions."""
    flow = flow_settings(spark, root, flow_id)
    return wide.cells_from_rows(
        orders_of(spark, root),
        names_of(flow["rowKey"]),
        flow["family"],
        bool(flow["uppercaseQualifier"]),
        names_of(flow["excludeColumns"]),
    )


def cells_before(spark: SparkSession, root: str, version_ms: int) -> tuple[DataFrame, DataFrame]:
    cells = read_table(spark, root, "wide_cells")
    return cells.where(F.col("version") < version_ms), cells.where(F.col("version") >= version_ms)


def wide_put(spark: SparkSession, root: str, split_ms: int = 1794787200000) -> DataFrame:
    """Cells written before ``split_ms`` as the store; later versions as puts."""
    store, puts = cells_before(spark, root, split_ms)
    return wide.put(store, puts)


WIDE_PUT_SQL = """
SELECT table_name, row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM wide_cells GROUP BY table_name, row_key, family, qualifier
"""


def member_keys(spark: SparkSession, root: str, op: str | None = None) -> DataFrame:
    changes = changes_of(spark, root, "member", "member_info")
    if op is not None:
        changes = changes.where(F.col("op") == op)
    return changes.select(F.col("row")["member_id"].alias("row_key")).where(F.col("row_key").isNotNull())


def wide_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    cells = read_table(spark, root, "wide_cells")
    return wide.delete_rows(cells, member_keys(spark, root, "DELETE"), "ns:member_info")


def member_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wide_cells").where(F.col("table_name") == "ns:member_info")


def wide_get(spark: SparkSession, root: str) -> DataFrame:
    current = wide.get_rows(member_cells(spark, root), member_keys(spark, root))
    return current.select("row_key", "family", "qualifier", "value")


def wide_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Member rows decoded from their newest cells."""
    cells = member_cells(spark, root).where(F.col("family") == "info")
    q = F.col("qualifier")

    def newest_of(name: str):
        return F.max_by(F.when(q == name, F.col("value")), F.when(q == name, F.col("version")))

    rows = cells.groupBy("row_key").agg(
        *[newest_of(n).alias(n) for n in ("NICK_NAME", "PROVINCE", "VIP", "LEVEL", "LOGIN_COUNT")]
    )

    def text(c: str):
        return F.make_valid_utf8(F.col(c).cast("string"))

    return rows.select(
        "row_key",
        text("NICK_NAME").alias("nick_name"),
        text("PROVINCE").alias("province"),
        text("VIP").alias("vip"),
        strict_integer(text("LEVEL"), T.IntegerType()).alias("level"),
        wide.int32_big_endian(F.col("LOGIN_COUNT")).alias("login_count"),
    )


def wide_scan_range(
    spark: SparkSession, root: str, start: str = "1000000300000", stop: str = "1000000600000", limit: int = 1000
) -> DataFrame:
    cells = read_table(spark, root, "wide_cells").where(F.col("table_name") == "ns:order_item")
    return wide.scan_range(cells, start, stop, limit).select("row_key", "family", "qualifier", "value")


def wide_scan_prefix(spark: SparkSession, root: str, prefix: str = "200000000001", limit: int = 5) -> DataFrame:
    return wide.scan_prefix(member_cells(spark, root), prefix, limit).select("row_key", "family", "qualifier", "value")


def wide_filter_value(spark: SparkSession, root: str, bound: str = "Hubei") -> DataFrame:
    """Rows whose info:PROVINCE is above ``bound`` in byte order, or missing."""
    current = wide.newest(member_cells(spark, root))
    passes = F.col("value") > F.encode(F.lit(bound), "UTF-8")
    kept = wide.filter_rows_by_cell(current, "info", "PROVINCE", passes)
    return kept.select("row_key", "family", "qualifier", "value")


def cdc_apply_wide(spark: SparkSession, root: str, flow_id: int = 1) -> DataFrame:
    """Cells of a flow's target after applying its table's changes."""
    flow = flow_settings(spark, root, flow_id)
    changes = changes_of(spark, root, flow["databaseName"], flow["tableName"]).persist()
    cells = wide.apply_row_changes(
        changes,
        flow["hbaseTable"],
        flow["family"],
        names_of(flow["rowKey"]),
        bool(flow["uppercaseQualifier"]),
        names_of(flow["excludeColumns"]),
    )
    target = run_dir(spark, "wide_target")
    cells.sortWithinPartitions("row_key").write.mode("overwrite").parquet(target)
    changes.unpersist()
    return spark.read.parquet(target)


# --- snapshot load and verification --------------------------------------------


def snapshot_load_table(source: DataFrame, keys: list[str], buckets: int, table: str) -> DataFrame:
    """Copy ``source`` into catalog table ``table``, key columns first, bucketed
    by key; an existing table is left untouched and returned as it is.

    The number of tasks is the session's number of shuffle partitions, rounded
    up to a multiple of ``buckets``: then each task's rows belong to one bucket,
    and each bucket is written by several tasks.
    """
    spark = source.sparkSession
    if not spark.catalog.tableExists(table):
        key_names = {k.lower() for k in keys}
        ordered = source.select(*keys, *[c for c in source.columns if c.lower() not in key_names])
        tasks = buckets * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
        (
            ordered.repartition(tasks, *keys)
            .write.bucketBy(buckets, *keys)
            .option("path", run_dir(spark, table))
            .mode("ignore")
            .saveAsTable(table)
        )
    return spark.table(table)


def snapshot_table_name(base: str, root: str) -> str:
    """Catalog name of a snapshot target, distinct for each source folder."""
    return f"{base}_{hashlib.sha1(root.encode()).hexdigest()[:10]}"


def snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """order_info copied into a bucketed keyed table, once per source folder."""
    name = snapshot_table_name("ods_trade_order_info_snapshot", root)
    return snapshot_load_table(orders_of(spark, root), ["order_id"], 8, name)


def reconcile(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Row counts and greatest keys of both sides up to the source's greatest key."""
    return source.sparkSession.sql(
        f"""
        WITH b AS (SELECT max({key}) AS bound FROM {{src}})
        SELECT (SELECT bound FROM b) AS bound,
               (SELECT count(*) FROM {{src}} WHERE {key} <= (SELECT bound FROM b)) AS source_rows,
               (SELECT count(*) FROM {{rep}} WHERE {key} <= (SELECT bound FROM b)) AS replica_rows,
               (SELECT max({key}) FROM {{src}} WHERE {key} <= (SELECT bound FROM b)) AS source_max,
               (SELECT max({key}) FROM {{rep}} WHERE {key} <= (SELECT bound FROM b)) AS replica_max
        """,
        src=source,
        rep=replica,
    ).select(
        "*",
        ((F.col("source_rows") == F.col("replica_rows")) & F.col("source_max").eqNullSafe(F.col("replica_max"))).alias(
            "equal"
        ),
    )


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(orders_of(spark, root), read_table(spark, root, "order_info_replica"), "order_id")


RECONCILE_COUNTS_SQL = """
WITH b AS (SELECT max(order_id) AS bound FROM order_info),
s AS (SELECT count(*) AS n, max(order_id) AS m FROM order_info WHERE order_id <= (SELECT bound FROM b)),
r AS (SELECT count(*) AS n, max(order_id) AS m FROM order_info_replica WHERE order_id <= (SELECT bound FROM b))
SELECT (SELECT bound FROM b) AS bound, s.n AS source_rows, r.n AS replica_rows, s.m AS source_max,
       r.m AS replica_max, s.n = r.n AND s.m IS NOT DISTINCT FROM r.m AS equal
FROM s, r
"""

# MySQL column types whose columns the warehouse does not copy.
LARGE_TEXT_TYPES = ["text", "tinytext", "mediumtext", "longtext", "blob", "tinyblob", "mediumblob", "longblob"]


def drift(catalog: DataFrame) -> DataFrame:
    """Column-name comparison per warehouse table against its source table."""
    name = F.lower(F.trim("column"))
    src = catalog.where(F.col("system") == "source")
    wh = catalog.where(F.col("system") == "warehouse")
    src_sets = src.groupBy("database", "table").agg(
        F.collect_set(F.when(~F.lower(F.trim("data_type")).isin(*LARGE_TEXT_TYPES), name)).alias("s")
    )
    wh_sets = wh.groupBy("database", "table").agg(F.collect_set(name).alias("w"))
    joined = wh_sets.join(src_sets, ["database", "table"], "left")
    only_s = F.sort_array(F.array_except("s", "w"))
    only_w = F.sort_array(F.array_except("w", "s"))
    status = (
        F.when(F.col("s").isNull(), "absent_at_source")
        .when((F.size(only_s) == 0) & (F.size(only_w) == 0), "equal")
        .otherwise("different")
    )
    return joined.select(
        "database",
        "table",
        status.alias("status"),
        only_s.alias("only_source"),
        F.when(F.col("s").isNotNull(), only_w).alias("only_warehouse"),
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return drift(read_table(spark, root, "catalog_columns"))


def coverage(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Per source table: registered, present in the warehouse, keyed, key columns."""
    src = catalog.where(F.col("system") == "source")
    keys = F.sort_array(F.collect_list(F.when(F.col("is_key"), F.struct("ordinal", F.lower("column").alias("c")))))
    per_table = src.groupBy("database", "table").agg(keys.alias("k"))
    key_text = F.when(F.size("k") > 0, F.array_join(F.transform("k", lambda s: s["c"]), ","))
    reg = registry.select("database", "table").distinct().withColumn("registered", F.lit(True))
    wh = (
        catalog.where(F.col("system") == "warehouse")
        .select("database", "table")
        .distinct()
        .withColumn("in_warehouse", F.lit(True))
    )
    out = per_table.join(reg, ["database", "table"], "left").join(wh, ["database", "table"], "left")
    return out.select(
        "database",
        "table",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("in_warehouse", F.lit(False)).alias("in_warehouse"),
        key_text.isNotNull().alias("has_key"),
        key_text.alias("key_columns"),
    )


def replication_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(read_table(spark, root, "catalog_columns"), read_table(spark, root, "load_registry"))


REPLICATION_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT database, "table" FROM catalog_columns WHERE system = 'source'),
k AS (SELECT database, "table", string_agg(lower("column"), ',' ORDER BY ordinal, lower("column")) AS key_columns
      FROM catalog_columns WHERE system = 'source' AND is_key GROUP BY database, "table")
SELECT s.database, s."table",
       EXISTS (SELECT 1 FROM load_registry r WHERE r.database = s.database AND r."table" = s."table") AS registered,
       EXISTS (SELECT 1 FROM catalog_columns w WHERE w.system = 'warehouse' AND w.database = s.database
               AND w."table" = s."table") AS in_warehouse,
       k.key_columns IS NOT NULL AS has_key, k.key_columns
FROM s LEFT JOIN k ON s.database = k.database AND s."table" = k."table"
"""


def pending_outcomes(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Registry after loading every enabled, unloaded table.

    A pending table loads when the source catalog has it with a key column;
    it is then marked 1.  Otherwise it is marked 2 with the reason.
    """
    src = catalog.where(F.col("system") == "source").groupBy("database", "table").agg(
        F.bool_or("is_key").alias("keyed")
    )
    joined = registry.join(src, ["database", "table"], "left")
    pending = F.col("transmission_flag") & (F.col("has_transmission") == 0)
    outcome = F.when(F.col("keyed").isNull(), F.lit("source table not found")).when(
        ~F.col("keyed"), F.lit("no primary key")
    )
    return joined.select(
        "database",
        "table",
        "transmission_flag",
        F.when(pending, F.when(outcome.isNull(), 1).otherwise(2)).otherwise(F.col("has_transmission")).alias(
            "has_transmission"
        ),
        F.when(pending, outcome).otherwise(F.col("structural_differences")).alias("structural_differences"),
    )


def source_rows(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """Rows of the source tables that the data folder supplies."""
    return {
        ("trade", "order_info"): orders_of(spark, root),
        ("account", "wallet"): read_table(spark, root, "wallet"),
        ("member", "member_info"): read_table(spark, root, "member_info"),
    }


def catalogued(catalog: DataFrame) -> DataFrame:
    """Per source table, its columns as (ordinal, name, type, is_key) in catalog order."""
    column = F.struct("ordinal", F.col("column").alias("name"), F.col("data_type").alias("type"), "is_key")
    source = catalog.where((F.col("system") == "source") & F.col("column").isNotNull())
    return source.groupBy("database", "table").agg(F.array_sort(F.collect_set(column)).alias("columns"))


MAPPING = "database string, table string, key_columns string, column_mapping string, target_table string, rows_loaded bigint"


def load_pending(
    registry: DataFrame, catalog: DataFrame, sources: dict[tuple[str, str], DataFrame], place: str, buckets: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Load every pending table into a target of its own.

    Returns the updated registry and one row per loaded table with its key, its
    column mapping, its target and the target's rows.  A target has the
    catalogued columns, key first, in ``buckets`` by key; it stays empty when
    ``sources`` has no rows for the table.  ``place`` tells targets of different
    source systems apart.  A target that exists is not loaded again.

    The driver sees names and types of the pending tables only.
    """
    spark = registry.sparkSession
    updated = write_and_read(spark, pending_outcomes(registry, catalog), "load_registry")
    waiting = registry.where(F.col("transmission_flag") & (F.col("has_transmission") == 0)).select("database", "table")
    loaded = updated.where(F.col("has_transmission") == 1).join(waiting, ["database", "table"], "left_semi")
    tables = loaded.select("database", "table").distinct().join(catalogued(catalog), ["database", "table"]).collect()

    def load(found) -> tuple:
        name = (found["database"], found["table"])
        distinct = {}
        for c in found["columns"]:
            distinct.setdefault(c["name"].lower(), c)
        columns = list(distinct.values())
        keys = [c["name"] for c in columns if c["is_key"]]
        fields = [T.StructField(c["name"], spark_type_of_mysql(c["type"] or "")) for c in columns]
        rows = sources.get(name)
        if rows is None:
            rows = spark.createDataFrame([], T.StructType(fields))
        else:
            present = {c.lower() for c in rows.columns}
            missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in fields if f.name.lower() not in present]
            rows = rows.select("*", *missing).select(*[f.name for f in fields])
        readable = re.sub(r"[^a-z0-9]+", "_", "_".join(name).lower())
        target = snapshot_table_name(f"load_{readable}", json.dumps([place, *name]))
        count = snapshot_load_table(rows, keys, buckets, target).count()
        names = [c["name"] for c in columns]
        return (*name, ",".join(keys), ",".join(f"{n}:{n}" for n in names), target, count)

    with ThreadPoolExecutor(max_workers=4) as pool:
        mappings = list(pool.map(load, tables))
    return updated, write_and_read(spark, spark.createDataFrame(mappings, MAPPING), "load_mappings")


def load_pending_of(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    registry, catalog = read_table(spark, root, "load_registry"), read_table(spark, root, "catalog_columns")
    return load_pending(registry, catalog, source_rows(spark, root), root)


def snapshot_load_pending(spark: SparkSession, root: str) -> DataFrame:
    """The registry after loading all pending tables, with a reason for each that failed."""
    return load_pending_of(spark, root)[0]


def pending_load_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Key, column mapping, target and row count of each pending table that was loaded."""
    return load_pending_of(spark, root)[1]


SNAPSHOT_TIME = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def load_catchup_verify(spark: SparkSession, root: str, snapshot_time: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Check, load, catch up and verify the source tables; one row for each.

    Coverage and schema drift come from the catalogs, and pending tables are
    loaded.  For trade.order_info, which has a replica, the change log is also
    replayed from ``snapshot_time`` onto its snapshot, and the result compared
    with the replica by row count and greatest key.
    """
    registry, mappings = load_pending_of(spark, root)
    catalog = read_table(spark, root, "catalog_columns")
    checks = coverage(catalog, registry).join(
        drift(catalog).select("database", "table", F.col("status").alias("drift")), ["database", "table"], "left"
    )
    source = orders_of(spark, root)
    name = snapshot_table_name("ods_trade_order_info_catchup", root)
    snapshot = snapshot_load_table(source, ["order_id"], 8, name).select(*ORDER_COLUMNS)
    log = replay_from(read_table(spark, root, "binlog_messages"), snapshot_time)
    changes = cdc.route(cdc.explode_rows(cdc.decode_envelopes(log)), read_table(spark, root, "sync_rules"))
    changes = changes.where(F.col("target") == "ods_trade_order_info")
    path = run_dir(spark, "caught_up")
    write_applied(changes, source.schema, ["order_id"], lambda rows: rows.write.parquet(path), state=snapshot)
    caught_up = spark.read.parquet(path)
    verdict = reconcile(caught_up, read_table(spark, root, "order_info_replica"), "order_id")
    counts = verdict.select(
        F.lit("trade").alias("database"),
        F.lit("order_info").alias("table"),
        F.lit(snapshot.count()).alias("snapshot_rows"),
        F.col("source_rows").alias("caught_up_rows"),
        "replica_rows",
        "source_max",
        "replica_max",
        "equal",
    )
    loads = mappings.select("database", "table", F.col("rows_loaded").alias("newly_loaded_rows"))
    return checks.join(loads, ["database", "table"], "left").join(counts, ["database", "table"], "left")


def row_differences(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Per key present on either side: whether it is missing from one side,
    and which columns differ (null-safe) when it is on both."""
    cols = [c for c in source.columns if c != key]
    s, r = source.alias("s"), replica.alias("r")
    joined = s.join(r, F.col(f"s.{key}") == F.col(f"r.{key}"), "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in cols]),
        lambda c: c.isNotNull(),
    )
    status = (
        F.when(F.col(f"r.{key}").isNull(), "missing_in_replica")
        .when(F.col(f"s.{key}").isNull(), "extra_in_replica")
        .when(F.size(differing) > 0, "differs")
    )
    out = joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"r.{key}")).alias(key),
        status.alias("status"),
        F.when(F.col(f"s.{key}").isNotNull() & F.col(f"r.{key}").isNotNull(), differing).alias("columns"),
    )
    return out.where(F.col("status").isNotNull())


def replica_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Orders that are missing, extra or different in the replica, with the differing columns."""
    return row_differences(orders_of(spark, root), read_table(spark, root, "order_info_replica"), "order_id")


REPLICA_ROW_DIFF_SQL = """
SELECT coalesce(s.order_id, r.order_id) AS order_id,
       CASE WHEN r.order_id IS NULL THEN 'missing_in_replica' WHEN s.order_id IS NULL THEN 'extra_in_replica'
            ELSE 'differs' END AS status,
       CASE WHEN s.order_id IS NOT NULL AND r.order_id IS NOT NULL THEN list_filter([
            CASE WHEN s.user_id IS DISTINCT FROM r.user_id THEN 'user_id' END,
            CASE WHEN s.order_no IS DISTINCT FROM r.order_no THEN 'order_no' END,
            CASE WHEN s.amount IS DISTINCT FROM r.amount THEN 'amount' END,
            CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
            CASE WHEN s.pay_channel IS DISTINCT FROM r.pay_channel THEN 'pay_channel' END,
            CASE WHEN s.is_paid IS DISTINCT FROM r.is_paid THEN 'is_paid' END,
            CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END,
            CASE WHEN s.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END,
            CASE WHEN s.remark IS DISTINCT FROM r.remark THEN 'remark' END], lambda x: x IS NOT NULL) END AS columns
FROM order_info s FULL OUTER JOIN order_info_replica r ON s.order_id = r.order_id
WHERE r.order_id IS NULL OR s.order_id IS NULL
   OR s.user_id IS DISTINCT FROM r.user_id OR s.order_no IS DISTINCT FROM r.order_no
   OR s.amount IS DISTINCT FROM r.amount OR s.status IS DISTINCT FROM r.status
   OR s.pay_channel IS DISTINCT FROM r.pay_channel OR s.is_paid IS DISTINCT FROM r.is_paid
   OR s.created_at IS DISTINCT FROM r.created_at OR s.updated_at IS DISTINCT FROM r.updated_at
   OR s.remark IS DISTINCT FROM r.remark
"""


WIDE_ROW_KEY_SQL = """
SELECT topic, "partition", "offset", pos,
       coalesce(json_extract_string(row, '$.order_id'), '') || '|' || coalesce(json_extract_string(row, '$.line_no'), '') AS row_key
FROM changes WHERE database = 'trade' AND "table" = 'order_item'
"""

KEYED_DELETE_SQL = """
SELECT * FROM order_info WHERE order_id NOT IN (
  SELECT CAST(k AS BIGINT) FROM (SELECT json_extract_string(row, '$.order_id') AS k FROM changes
                                 WHERE database = 'trade' AND "table" = 'order_info' AND op = 'DELETE')
  WHERE regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL)
"""

JOIN_SEMI_SQL = """
SELECT * FROM order_info WHERE order_id IN (
  SELECT TRY_CAST(k AS BIGINT) FROM (SELECT json_extract_string(row, '$.order_id') AS k FROM changes
                                     WHERE database = 'trade' AND "table" = 'order_info')
  WHERE regexp_full_match(k, '[+-]?[0-9]+'))
"""


GAP_PIECE = 100_000


def gap_ranges(table: DataFrame, key: str) -> DataFrame:
    """Ranges of keys missing between neighbouring keys: ``first_missing`` and ``last_missing``.

    The keys are compared with their neighbours in sorted ranges, so time and
    memory follow the number of rows, whatever the span of the keys.
    """
    runs = Runs(table.select(F.col(key).cast("long").alias(key)).dropna().distinct(), [], [key])
    known = runs.running(greatest("previous", F.col(key), before=True)).rows
    return known.where(F.col(key) - F.col("previous") > 1).select(
        (F.col("previous") + 1).alias("first_missing"), (F.col(key) - 1).alias("last_missing")
    )


def key_gaps(table: DataFrame, key: str) -> DataFrame:
    """Keys missing between a table's smallest and greatest key, listed from their ranges.

    Wide ranges are cut into pieces first, and several tasks share them.
    """
    start = F.explode(F.sequence("first_missing", "last_missing", F.lit(GAP_PIECE).cast("long")))
    pieces = gap_ranges(table, key).select("last_missing", start.alias("start")).repartition("start")
    end = F.least("last_missing", F.col("start") + GAP_PIECE - 1)
    return pieces.select(F.explode(F.sequence("start", end)).alias(key))


def order_id_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Order ids missing from order_info between its smallest and greatest id."""
    return key_gaps(orders_of(spark, root), "order_id")


ORDER_ID_GAPS_SQL = """
SELECT r.range AS order_id
FROM range((SELECT min(order_id) FROM order_info), (SELECT max(order_id) FROM order_info) + 1) r
WHERE r.range NOT IN (SELECT order_id FROM order_info)
"""


SNAPSHOT_LOAD_SQL = "SELECT * FROM order_info"


NEWEST_MEMBER_CELLS_SQL = """
WITH cur AS (
  SELECT table_name, row_key, family, qualifier, arg_max(value, version) AS value
  FROM wide_cells WHERE table_name = 'ns:member_info' GROUP BY ALL)
"""

WIDE_GET_SQL = """
, keys AS (SELECT DISTINCT json_extract_string(row, '$.member_id') AS row_key FROM changes
           WHERE database = 'member' AND "table" = 'member_info')
SELECT row_key, family, qualifier, value FROM (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value
  FROM wide_cells WHERE table_name = 'ns:member_info' AND row_key IN (SELECT row_key FROM keys) GROUP BY ALL)
"""

WIDE_DELETE_ROWS_SQL = """
, keys AS (SELECT DISTINCT json_extract_string(row, '$.member_id') AS row_key FROM changes
           WHERE database = 'member' AND "table" = 'member_info' AND op = 'DELETE')
SELECT * FROM wide_cells
WHERE table_name IS DISTINCT FROM 'ns:member_info'
   OR row_key NOT IN (SELECT row_key FROM keys WHERE row_key IS NOT NULL)
"""

WIDE_SCAN_RANGE_SQL = """
WITH keys AS (SELECT DISTINCT row_key FROM wide_cells
              WHERE table_name = 'ns:order_item' AND row_key >= '1000000300000' AND row_key < '1000000600000'
              ORDER BY row_key LIMIT 1000)
SELECT row_key, family, qualifier, arg_max(value, version) AS value
FROM wide_cells WHERE table_name = 'ns:order_item' AND row_key IN (SELECT row_key FROM keys) GROUP BY ALL
"""

WIDE_SCAN_PREFIX_SQL = NEWEST_MEMBER_CELLS_SQL + """
, keys AS (SELECT DISTINCT row_key FROM cur WHERE starts_with(row_key, '200000000001') ORDER BY row_key LIMIT 5)
SELECT row_key, family, qualifier, value FROM cur WHERE row_key IN (SELECT row_key FROM keys)
"""

WIDE_FILTER_VALUE_SQL = NEWEST_MEMBER_CELLS_SQL + """
, failing AS (SELECT row_key FROM cur WHERE family = 'info' AND qualifier = 'PROVINCE' AND NOT (value > 'Hubei'::BLOB))
SELECT row_key, family, qualifier, value FROM cur WHERE row_key NOT IN (SELECT row_key FROM failing)
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM binlog_messages"


WIDE_TO_ROWS_SQL = """
WITH cur AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM wide_cells WHERE table_name = 'ns:member_info' AND family = 'info' GROUP BY ALL),
piv AS (
  SELECT row_key,
         max(value) FILTER (WHERE qualifier = 'NICK_NAME') AS nick,
         max(value) FILTER (WHERE qualifier = 'PROVINCE') AS prov,
         max(value) FILTER (WHERE qualifier = 'VIP') AS vip,
         max(value) FILTER (WHERE qualifier = 'LEVEL') AS lvl,
         max(value) FILTER (WHERE qualifier = 'LOGIN_COUNT') AS logins
  FROM cur GROUP BY row_key)
SELECT row_key, decode(nick) AS nick_name, decode(prov) AS province, decode(vip) AS vip,
       CASE WHEN regexp_full_match(decode(lvl), '[+-]?[0-9]+') THEN TRY_CAST(decode(lvl) AS INTEGER) END AS level,
       CASE WHEN octet_length(logins) = 4 THEN
            CAST(CASE WHEN CAST(('0x' || hex(logins)) AS BIGINT) >= 2147483648
                      THEN CAST(('0x' || hex(logins)) AS BIGINT) - 4294967296
                      ELSE CAST(('0x' || hex(logins)) AS BIGINT) END AS INTEGER) END AS login_count
FROM piv
"""
