"""Everyday batch jobs over the shop tables: aggregates, joins, sorts, filters
and column transforms.

Each job takes a Spark session and the folder holding the tables.  Where SQL
can state what a job returns, the statement sits beside it as a constant
named ``*_SQL``; the tests run it in DuckDB over the same Parquet tables and
compare the rows.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import text as tx
from changeflow.functions.casting import strict_integer
from changeflow.operators import cdc
from changeflow.operators.ordering import number_rows
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "order_no",
    "amount",
    "status",
    "pay_channel",
    "is_paid",
    "created_at",
    "updated_at",
    "remark",
]


def orders_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_info")


# --- aggregates --------------------------------------------------------------


def agg_global(spark: SparkSession, root: str, initial: Decimal = Decimal("1000.00")) -> DataFrame:
    """Row count, amount total starting from ``initial``, and greatest amount."""
    total = F.lit(initial).cast("decimal(22,2)") + F.coalesce(F.sum("amount"), F.lit(0))
    return orders_of(spark, root).agg(
        F.count(F.lit(1)).alias("orders"),
        total.cast("decimal(22,2)").alias("amount_sum"),
        F.max("amount").alias("amount_max"),
    )


AGG_GLOBAL_SQL = """
SELECT count(*) AS orders,
       CAST(1000.00 + coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount_sum,
       max(amount) AS amount_max
FROM order_info
"""


def agg_group_count(spark: SparkSession, root: str) -> DataFrame:
    """Orders per exact pay_channel text; null is one group."""
    return orders_of(spark, root).groupBy("pay_channel").agg(F.count(F.lit(1)).alias("orders"))


AGG_GROUP_COUNT_SQL = "SELECT pay_channel, count(*) AS orders FROM order_info GROUP BY pay_channel"


def agg_sum_having(spark: SparkSession, root: str, bound: Decimal = Decimal("10000.00")) -> DataFrame:
    """Users whose order amounts add up to more than ``bound``."""
    sums = orders_of(spark, root).groupBy("user_id").agg(F.sum("amount").alias("total"))
    return sums.where(F.col("total") > F.lit(bound))


AGG_SUM_HAVING_SQL = """
SELECT user_id, sum(amount) AS total FROM order_info
GROUP BY user_id HAVING sum(amount) > 10000.00
"""


def agg_integer_average(spark: SparkSession, root: str) -> DataFrame:
    """Integer average of status (truncated toward zero) and the row count."""
    n = F.count("status")
    avg = F.when(n > 0, (F.sum("status") / n).cast("long").cast("int"))
    return orders_of(spark, root).agg(avg.alias("avg_status"), F.count(F.lit(1)).alias("total"))


AGG_INTEGER_AVERAGE_SQL = """
SELECT CASE WHEN count(status) > 0 THEN CAST(trunc(sum(status) / count(status)) AS INTEGER) END AS avg_status,
       count(*) AS total
FROM order_info
"""


def agg_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, exact total, minimum, mean and maximum of amount in one pass."""
    n = F.count("amount")
    total = F.sum("amount")
    return orders_of(spark, root).agg(
        n.alias("n"),
        total.alias("total"),
        F.min("amount").alias("min"),
        F.when(n > 0, (total / n).cast("double")).alias("mean"),
        F.max("amount").alias("max"),
    )


AGG_SUMMARY_SQL = """
SELECT count(amount) AS n, sum(amount) AS total, min(amount) AS "min",
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean, max(amount) AS "max"
FROM order_info
"""


def agg_collect(spark: SparkSession, root: str) -> DataFrame:
    """Each user's order ids, ascending."""
    return orders_of(spark, root).groupBy("user_id").agg(
        F.sort_array(F.collect_list("order_id")).alias("order_ids")
    )


AGG_COLLECT_SQL = """
SELECT user_id, list_sort(list(order_id)) AS order_ids FROM order_info GROUP BY user_id
"""


def agg_join_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each user's order numbers by creation time, as ``[a;b;c]``."""
    ordered = F.sort_array(F.collect_list(F.struct("created_at", "order_id", "order_no")))
    joined = F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda s: s["order_no"]), ";"), F.lit("]"))
    return orders_of(spark, root).groupBy("user_id").agg(joined.alias("joined"))


AGG_JOIN_STRINGS_SQL = """
SELECT user_id, '[' || string_agg(order_no, ';' ORDER BY created_at, order_id) || ']' AS joined
FROM order_info GROUP BY user_id
"""


def agg_to_map(spark: SparkSession, root: str) -> DataFrame:
    """Per user, a map from status to its order numbers joined by ';'.

    Values of one key are merged before the map is built, so colliding keys
    concatenate; rows with a null status stay out of the map.
    """
    orders = orders_of(spark, root)
    per_status = orders.groupBy("user_id", "status").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("order_id", "order_no"))), lambda s: s["order_no"]),
            ";",
        ).alias("nos")
    )
    entry = F.when(F.col("status").isNotNull(), F.struct("status", "nos"))
    return per_status.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(entry)).cast("map<tinyint,string>").alias("by_status")
    )


def agg_arg_max(spark: SparkSession, root: str) -> DataFrame:
    """The order with the greatest amount; the greater order_id wins a tie."""
    best = F.max_by(F.struct("order_id", "user_id", "amount"), F.struct("amount", "order_id"))
    return orders_of(spark, root).agg(best.alias("b")).select("b.*")


AGG_ARG_MAX_SQL = """
SELECT order_id, user_id, amount FROM order_info ORDER BY amount DESC, order_id DESC LIMIT 1
"""


def agg_any_all_none(spark: SparkSession, root: str, status: int = 5) -> DataFrame:
    """Whether any, all or no orders have the given status (null never matches)."""
    match = F.coalesce(F.col("status") == status, F.lit(False))
    return orders_of(spark, root).agg(
        F.coalesce(F.bool_or(match), F.lit(False)).alias("any_match"),
        F.coalesce(F.bool_and(match), F.lit(True)).alias("all_match"),
        (~F.coalesce(F.bool_or(match), F.lit(False))).alias("none_match"),
    )


AGG_ANY_ALL_NONE_SQL = """
SELECT coalesce(bool_or(coalesce(status = 5, false)), false) AS any_match,
       coalesce(bool_and(coalesce(status = 5, false)), true) AS all_match,
       NOT coalesce(bool_or(coalesce(status = 5, false)), false) AS none_match
FROM order_info
"""


def udaf_average(spark: SparkSession, root: str) -> DataFrame:
    """Average status per pay_channel as a double; NaN for a group with no status.

    The built-in average merges partial sums and counts across tasks.  The
    same function is also registered for SQL as ``long_average``.
    """
    register_long_average(spark)
    avg = F.coalesce(F.avg(F.col("status").cast("long")), F.lit(float("nan")))
    return orders_of(spark, root).groupBy("pay_channel").agg(avg.alias("avg_status"))


def register_long_average(spark: SparkSession) -> None:
    """Register ``long_average(x)`` for SQL: mean of non-null longs, NaN for none.

    It runs as a grouped pandas aggregate, which sees each group whole, so
    jobs use the built-in form above and the name serves SQL callers.
    """
    from changeflow.functions.aggregates import long_average

    spark.udf.register("long_average", long_average)


UDAF_AVERAGE_SQL = """
SELECT pay_channel, coalesce(avg(CAST(status AS BIGINT)), 'NaN'::DOUBLE) AS avg_status
FROM order_info GROUP BY pay_channel
"""


# --- sorts, limits and set operations ----------------------------------------


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Orders by amount descending, status ascending with nulls last, order_id;
    numbered from 1.

    The sort is range-partitioned; positions come from each partition's row
    count, so no single task sees every row.
    """
    rows = orders_of(spark, root).select("order_id", "amount", "status")
    order = [F.col("amount").desc(), F.col("status").asc_nulls_last(), F.col("order_id").asc()]
    return number_rows(rows, order).select("pos", "order_id", "amount", "status")


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC, status ASC NULLS LAST, order_id ASC) AS pos,
       order_id, amount, status
FROM order_info
"""


def limit_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` orders with the smallest order_id, the first one flagged."""
    top = orders_of(spark, root).select("order_id", "order_no").orderBy("order_id").limit(n)
    rank = F.row_number().over(Window.orderBy("order_id"))
    return top.select("order_id", "order_no", (rank == 1).alias("first"))


LIMIT_ROWS_SQL = """
SELECT order_id, order_no, row_number() OVER (ORDER BY order_id) = 1 AS first
FROM (SELECT order_id, order_no FROM order_info ORDER BY order_id LIMIT 10)
"""


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Source and replica rows together, tagged by side; duplicates kept."""
    cols = ["order_id", "amount", "status"]
    src = orders_of(spark, root).select(F.lit("source").alias("side"), *cols)
    rep = read_table(spark, root, "order_info_replica").select(F.lit("replica").alias("side"), *cols)
    return src.unionByName(rep)


UNION_ALL_SQL = """
SELECT 'source' AS side, order_id, amount, status FROM order_info
UNION ALL
SELECT 'replica' AS side, order_id, amount, status FROM order_info_replica
"""


# --- projections and filters -------------------------------------------------


def project_computed(spark: SparkSession, root: str, run_tag: str = "nightly") -> DataFrame:
    """Renamed key, next status, exact squared amount, a pair and a job tag."""
    return orders_of(spark, root).select(
        F.col("order_id").alias("id"),
        (F.col("status").cast("int") + 1).alias("next_status"),
        (F.col("amount") * F.col("amount")).alias("amount_sq"),
        F.struct("order_id", "user_id").alias("pair"),
        F.lit(run_tag).alias("run_tag"),
    )


def filter_predicates(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Orders passing comparisons, a range, patterns and a run-time threshold."""
    keep = (
        (F.col("amount") > F.lit(limit))
        & F.col("amount").between(100, 5000)
        & (F.col("status") == 1)
        & (F.col("order_id") % 2 == 0)
        & F.col("order_no").startswith("SO2026")
        & F.col("pay_channel").like("wechat%")
        & (F.col("remark") != "")
        & F.col("remark").contains("door")
    )
    return orders_of(spark, root).where(keep)


FILTER_PREDICATES_SQL = """
SELECT * FROM order_info
WHERE amount > 100 AND amount BETWEEN 100 AND 5000 AND status = 1 AND order_id % 2 = 0
  AND starts_with(order_no, 'SO2026') AND pay_channel LIKE 'wechat%'
  AND remark IS NOT NULL AND remark <> '' AND contains(remark, 'door')
"""


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """Per pay_channel: source orders whose replica differs, and those missing."""
    query = """
        SELECT s.pay_channel,
               count_if(r.order_id IS NOT NULL
                        AND (NOT (s.amount <=> r.amount) OR NOT (s.status <=> r.status))) AS differing,
               count_if(r.order_id IS NULL) AS missing
        FROM {src} s LEFT JOIN {rep} r ON s.order_id = r.order_id
        GROUP BY s.pay_channel
    """
    return spark.sql(query, src=orders_of(spark, root), rep=read_table(spark, root, "order_info_replica"))


SQL_OVER_VIEWS_SQL = """
SELECT s.pay_channel,
       count_if(r.order_id IS NOT NULL AND (s.amount IS DISTINCT FROM r.amount
                OR s.status IS DISTINCT FROM r.status)) AS differing,
       count_if(r.order_id IS NULL) AS missing
FROM order_info s LEFT JOIN order_info_replica r ON s.order_id = r.order_id
GROUP BY s.pay_channel
"""


# --- joins ------------------------------------------------------------------


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    src = orders_of(spark, root).select("order_id", "amount", "status")
    rep = read_table(spark, root, "order_info_replica").select(
        "order_id", F.col("amount").alias("replica_amount"), F.col("status").alias("replica_status")
    )
    return src.join(rep, "order_id").select("order_id", "amount", "replica_amount", "status", "replica_status")


JOIN_INNER_SQL = """
SELECT s.order_id, s.amount, r.amount AS replica_amount, s.status, r.status AS replica_status
FROM order_info s JOIN order_info_replica r ON s.order_id = r.order_id
"""


def join_left_outer(spark: SparkSession, root: str) -> DataFrame:
    rep = read_table(spark, root, "order_info_replica").select(
        "order_id", F.col("amount").alias("replica_amount")
    )
    src = orders_of(spark, root).select(
        "order_id", F.col("amount").alias("source_amount"), F.col("updated_at").alias("source_updated_at")
    )
    return rep.join(src, "order_id", "left")


JOIN_LEFT_OUTER_SQL = """
SELECT r.order_id, r.amount AS replica_amount, s.amount AS source_amount, s.updated_at AS source_updated_at
FROM order_info_replica r LEFT JOIN order_info s ON r.order_id = s.order_id
"""


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """Source orders that the replica lacks."""
    rep = read_table(spark, root, "order_info_replica").select("order_id")
    return orders_of(spark, root).join(rep, "order_id", "left_anti")


JOIN_ANTI_SQL = """
SELECT * FROM order_info s WHERE NOT EXISTS (SELECT 1 FROM order_info_replica r WHERE r.order_id = s.order_id)
"""


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose id appears in any change of trade.order_info."""
    changes = cdc.explode_rows(cdc.decode_envelopes(read_table(spark, root, "binlog_messages")))
    watch = changes.where((F.col("database") == "trade") & (F.col("table") == "order_info")).select(
        strict_integer(cdc.lower_keys(F.col("row"))["order_id"], T.LongType()).alias("order_id")
    )
    return orders_of(spark, root).join(watch, "order_id", "left_semi")


def with_nation_names(suppliers: DataFrame, names: DataFrame) -> DataFrame:
    """Suppliers with the value that a lookup (key, value) has for their nation; a miss gives null."""
    joined = suppliers.join(names, F.col("s_nationkey") == F.col("key"), "left")
    return joined.select("s_suppkey", F.col("value").alias("nation_name"))


def join_broadcast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Customers with their nation's name; a miss gives null.

    The lookup is reduced to one value per key first.  Spark broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a shuffled join otherwise.
    """
    nation = read_table(spark, root, "nation").groupBy("n_nationkey").agg(F.min("n_name").alias("n_name"))
    cust = read_table(spark, root, "customer").select("c_custkey", "c_name", "c_nationkey")
    joined = cust.join(nation, cust["c_nationkey"] == nation["n_nationkey"], "left")
    return joined.select("c_custkey", "c_name", "n_name")


JOIN_BROADCAST_LOOKUP_SQL = """
SELECT c.c_custkey, c.c_name, n.n_name
FROM customer c LEFT JOIN (SELECT n_nationkey, min(n_name) AS n_name FROM nation GROUP BY n_nationkey) n
  ON c.c_nationkey = n.n_nationkey
"""


def join_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Orders with customer, nation and region names, written as a comma join."""
    views = {t: read_table(spark, root, t) for t in ("orders", "customer", "nation", "region")}
    return spark.sql(
        """
        SELECT o.o_orderkey, c.c_name, n.n_name, r.r_name
        FROM {orders} o, {customer} c, {nation} n, {region} r
        WHERE o.o_custkey = c.c_custkey AND c.c_nationkey = n.n_nationkey
          AND n.n_regionkey = r.r_regionkey
        """,
        **views,
    )


JOIN_MULTIWAY_SQL = """
SELECT o.o_orderkey, c.c_name, n.n_name, r.r_name
FROM orders o, customer c, nation n, region r
WHERE o.o_custkey = c.c_custkey AND c.c_nationkey = n.n_nationkey AND n.n_regionkey = r.r_regionkey
"""


def join_then_count(spark: SparkSession, root: str) -> DataFrame:
    """Orders per customer; customers without orders are absent.

    Orders are counted per customer key before the join, so the join sees one
    row per customer instead of every order.
    """
    counts = read_table(spark, root, "orders").groupBy("o_custkey").agg(F.count(F.lit(1)).alias("total"))
    cust = read_table(spark, root, "customer").select("c_custkey", "c_name")
    return cust.join(counts, cust["c_custkey"] == counts["o_custkey"]).select("c_custkey", "c_name", "total")


JOIN_THEN_COUNT_SQL = """
SELECT c.c_custkey, c.c_name, count(*) AS total
FROM customer c JOIN orders o ON c.c_custkey = o.o_custkey GROUP BY c.c_custkey, c.c_name
"""


# --- column transforms -------------------------------------------------------


def string_columns(spark: SparkSession, root: str) -> DataFrame:
    return orders_of(spark, root).select(
        "order_id",
        F.upper(F.trim("pay_channel")).alias("channel"),
        F.substring("order_no", 3, 8).alias("order_day"),
        F.concat(F.col("order_no"), F.lit("#"), F.col("user_id").cast("string")).alias("label"),
        F.substring("remark", 1, 20).alias("remark_head"),
    )


STRING_COLUMNS_SQL = """
SELECT order_id, upper(trim(pay_channel, ' ')) AS channel, substring(order_no, 3, 8) AS order_day,
       order_no || '#' || CAST(user_id AS VARCHAR) AS label, substring(remark, 1, 20) AS remark_head
FROM order_info
"""


def json_export(spark: SparkSession, root: str) -> DataFrame:
    """Each order as a JSON object with all ten columns, nulls kept."""
    doc = F.to_json(F.struct(*ORDER_COLUMNS), {"ignoreNullFields": "false"})
    return orders_of(spark, root).select("order_id", doc.alias("json"))


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Strict integer parse of order numbers (fails the job on bad text), then
    event values truncated to integers and ids rendered as text."""
    suffix = F.substring("order_no", -10, 10)
    strict = F.when(suffix.rlike(r"^[+-]?[0-9]+\z"), suffix.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("not an integer: "), F.coalesce(suffix, F.lit("null"))))
    )
    orders_of(spark, root).select(strict.alias("seq")).write.format("noop").mode("overwrite").save()
    events = read_table(spark, root, "events")
    return events.select(
        "event_id",
        F.col("value").try_cast("bigint").alias("value_int"),
        F.col("event_id").cast("string").alias("id_text"),
    )


CAST_COLUMNS_SQL = """
SELECT event_id,
       CASE WHEN isfinite(value) AND trunc(value) BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(trunc(value) AS BIGINT) END AS value_int,
       CAST(event_id AS VARCHAR) AS id_text
FROM events
"""


def math_columns(spark: SparkSession, root: str) -> DataFrame:
    q, price, disc, tax = (F.col(c) for c in ("l_quantity", "l_extendedprice", "l_discount", "l_tax"))
    return read_table(spark, root, "lineitem").select(
        "l_orderkey",
        "l_linenumber",
        F.ln(q).alias("ln_qty"),
        F.log10(price).alias("log10_price"),
        F.log1p(disc).alias("log1p_disc"),
        F.exp(tax).alias("exp_tax"),
        F.sqrt(q).alias("sqrt_qty"),
        F.cbrt(q).alias("cbrt_qty"),
        F.pow(q, 2).alias("sq_qty"),
        F.sin(F.radians(q)).alias("sin_qty"),
        F.abs(disc - tax).alias("abs_neg"),
        F.greatest(disc, tax).alias("max_rate"),
        F.col("l_linenumber").bitwiseXOR(5).alias("xor_line"),
        F.expr("l_orderkey div 7").alias("div_key"),
        (F.col("l_orderkey") + F.col("l_partkey")).alias("sum_keys"),
    )


MATH_COLUMNS_SQL = """
SELECT l_orderkey, l_linenumber,
       CASE WHEN l_quantity > 0 THEN ln(l_quantity) END AS ln_qty,
       CASE WHEN l_extendedprice > 0 THEN log10(l_extendedprice) END AS log10_price,
       CASE WHEN l_discount > -1 THEN ln(1 + l_discount) END AS log1p_disc,
       exp(l_tax) AS exp_tax, sqrt(l_quantity) AS sqrt_qty, cbrt(l_quantity) AS cbrt_qty,
       pow(l_quantity, 2) AS sq_qty, sin(radians(l_quantity)) AS sin_qty,
       abs(l_discount - l_tax) AS abs_neg, greatest(l_discount, l_tax) AS max_rate,
       xor(l_linenumber, 5) AS xor_line, CAST(trunc(l_orderkey / 7) AS BIGINT) AS div_key,
       l_orderkey + l_partkey AS sum_keys
FROM lineitem
"""


def flat_map(spark: SparkSession, root: str) -> DataFrame:
    """For a part of size n, the first 1..n characters of its name."""
    parts = read_table(spark, root, "part").where((F.col("p_size") >= 1) & F.col("p_name").isNotNull())
    k = F.explode(F.sequence(F.lit(1), F.col("p_size"))).alias("k")
    return parts.select("p_partkey", "p_name", k).select(
        "p_partkey", "k", F.substring("p_name", 1, F.col("k")).alias("prefix")
    )


FLAT_MAP_SQL = """
SELECT p_partkey, k, substring(p_name, 1, k) AS prefix
FROM part, LATERAL (SELECT unnest(generate_series(1, p_size)) AS k)
WHERE p_size >= 1 AND p_name IS NOT NULL
"""


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of documents split on single spaces, case kept."""
    docs = read_table(spark, root, "documents").where(F.col("text").isNotNull())
    words = docs.select(F.explode(tx.space_tokens(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(text, ' '), ' ') END) AS word
  FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""


def text_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document in three modes, numbered within (doc, mode)."""
    docs = read_table(spark, root, "documents").where(F.col("text").isNotNull())
    text = F.col("text")
    modes = F.array(
        F.struct(F.lit("word").alias("mode"), tx.word_tokens(text).alias("tokens")),
        F.struct(F.lit("nonword").alias("mode"), tx.nonword_tokens(text).alias("tokens")),
        F.struct(F.lit("space").alias("mode"), tx.space_tokens(text).alias("tokens")),
    )
    per_mode = docs.select("doc_id", F.inline(modes))
    return per_mode.select("doc_id", "mode", F.posexplode("tokens").alias("pos", "token"))


def udf_string_length(spark: SparkSession, root: str) -> DataFrame:
    """UTF-16 length of each document text, through the SQL function ``utf16_length``."""
    register_text_functions(spark)
    return spark.sql(
        "SELECT doc_id, utf16_length(text) AS len FROM {docs}", docs=read_table(spark, root, "documents")
    )


def register_text_functions(spark: SparkSession) -> None:
    """Register ``utf16_length(s STRING)`` for SQL: UTF-16 code units, 0 for null."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING) RETURNS INT RETURN "
        "CAST(coalesce(length(s) + length(regexp_replace(s, '[^\\\\x{10000}-\\\\x{10FFFF}]', '')), 0) AS INT)"
    )


UDF_STRING_LENGTH_SQL = """
SELECT doc_id,
       CAST(coalesce(length(text) + length(regexp_replace(text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')), 0) AS INTEGER) AS len
FROM documents
"""


def text_length(df: DataFrame, column: str):
    """UTF-16 length of the text form of a primitive column; null gives 0.

    Arrays, maps and structs have no primitive text form and are rejected.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        raise TypeError(f"text_length takes a primitive column, not {dtype.simpleString()}")
    return tx.utf16_length(F.col(column).cast("string"))


def udf_any_length(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders")
    return orders.select(
        "o_orderkey",
        text_length(orders, "o_orderkey").alias("key_len"),
        text_length(orders, "o_orderpriority").alias("prio_len"),
    )


UDF_ANY_LENGTH_SQL = """
SELECT o_orderkey, CAST(length(CAST(o_orderkey AS VARCHAR)) AS INTEGER) AS key_len,
       CAST(coalesce(length(o_orderpriority) + length(regexp_replace(o_orderpriority, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')), 0) AS INTEGER) AS prio_len
FROM orders
"""


def udtf_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of at least three characters, emitted by a user table function.

    The function runs in Python on Arrow batches; ``pos`` counts all word
    tokens of the text, including the short ones it skips.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="pos: int, token: string", useArrow=True)
    class LongTokens:
        def eval(self, text):
            if text is None:
                return
            import re

            tokens = [t for t in re.split("[^A-Za-z0-9_]+", text.lower()) if t]
            for i, tok in enumerate(tokens):
                if len(tok) >= 3:
                    yield i, tok

    spark.udtf.register("long_tokens", LongTokens)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return spark.sql(
        "SELECT d.doc_id, t.pos, t.token FROM {docs} d, LATERAL long_tokens(d.text) t", docs=docs
    )


def count_partition_rows(df: DataFrame) -> DataFrame:
    """Rows seen per input partition, by a function over whole Arrow partitions."""

    def count(batches):
        from pyspark import TaskContext

        n = 0
        for batch in batches:
            n += batch.num_rows
        yield pa.RecordBatch.from_pydict(
            {"partition_id": [TaskContext.get().partitionId()], "rows": [n]},
            schema=pa.schema([("partition_id", pa.int32()), ("rows", pa.int64())]),
        )

    return df.mapInArrow(count, "partition_id int, rows bigint")


def map_partitions(spark: SparkSession, root: str) -> DataFrame:
    return count_partition_rows(read_table(spark, root, "lineitem").select("l_orderkey"))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "binlog_messages").distinct()


def distinct_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One record per message key: the one at the smallest log position."""
    feed = read_table(spark, root, "feed_messages")
    cols = feed.columns
    pick = F.min_by(F.struct(*cols), F.struct("topic", "partition", "offset"))
    return feed.groupBy("key").agg(pick.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _java_split_sql(text: str, sep: str) -> str:
    """DuckDB list of ``text`` split on regex ``sep`` like Java's String.split:
    trailing empty pieces removed, and a text of separators only gives none."""
    stripped = f"regexp_replace({text}, '({sep})+$', '')"
    return (
        f"CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{sep}') END"
    )


TEXT_TOKENIZE_SQL = f"""
WITH d AS (SELECT doc_id, text FROM documents WHERE text IS NOT NULL),
m AS (
  SELECT doc_id, 'word' AS mode,
         list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda t: t <> '') AS tokens FROM d
  UNION ALL
  SELECT doc_id, 'nonword', {_java_split_sql("text", "[^A-Za-z0-9_]+")} FROM d
  UNION ALL
  SELECT doc_id, 'space', {_java_split_sql("text", " ")} FROM d)
SELECT doc_id, mode, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS token
FROM m, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS i)
"""


UDTF_FLAT_MAP_SQL = """
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda w: w <> '') AS tokens
           FROM documents WHERE text IS NOT NULL)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS token
FROM t, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS i)
WHERE length(tokens[i]) >= 3
"""


AGG_TO_MAP_SQL = """
WITH per AS (SELECT user_id, status, string_agg(order_no, ';' ORDER BY order_id) AS nos
             FROM order_info GROUP BY user_id, status)
SELECT user_id,
       coalesce(map_from_entries(list({'k': status, 'v': nos}) FILTER (WHERE status IS NOT NULL)),
                MAP {}::MAP(TINYINT, VARCHAR)) AS by_status
FROM per GROUP BY user_id
"""
