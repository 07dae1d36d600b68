"""Jobs over the JSON event feeds and topic logs.

Feed records carry JSON values: order applications, credit applications and
app activity.  The jobs type them, filter and combine them, drop redelivered
messages, replay topics from a position, and report per event-time window
with the same lateness rule a streaming job with a watermark applies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.casting import TIMESTAMP_PATTERN
from changeflow.functions.json import json_object, with_parsed
from changeflow.functions.text import nonword_tokens, utf8_text
from changeflow.operators import cdc
from changeflow.operators.ordering import Runs, greatest, total
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

ORDER_FIELDS = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("user_id", "product", "amount", "ts")]
)
CREDIT_FIELDS = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("qryCreditId", "name", "idCard", "province", "ts")]
)
ACTIVITY_FIELDS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("begintime", T.FloatType()),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType([T.StructField("package", T.StringType()), T.StructField("activetime", T.LongType())])
            ),
        ),
    ]
)


def feed(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    records = read_table(spark, root, "feed_messages")
    return records if topic is None else records.where(F.col("topic") == topic)


def lenient_int(text: Column) -> Column:
    """A JSON number or quoted number read exactly, truncated toward zero to INT."""
    digits = F.regexp_replace(text, r"(\.[0-9]{10})[0-9]+\z", "$1")  # further ones would be rounded
    return digits.try_cast("decimal(38,10)").try_cast("int")


def orders_lenient(records: DataFrame) -> DataFrame:
    """Order messages typed leniently; values that are not JSON objects give no row."""
    text = F.col("value").cast("string")
    parsed = with_parsed(records, json_object(text, ORDER_FIELDS), "j", ["topic", "partition", "offset", "timestamp"])
    parsed = parsed.where(F.col("j").isNotNull())
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        lenient_int(F.col("j.user_id")).alias("user_id"),
        F.col("j.product").alias("product"),
        lenient_int(F.col("j.amount")).alias("amount"),
        F.try_to_timestamp(F.col("j.ts"), F.lit(TIMESTAMP_PATTERN)).alias("ts"),
    )


def order_rows(spark: SparkSession, root: str) -> DataFrame:
    return orders_lenient(feed(spark, root, "order_apply"))


def json_ingest_lenient(spark: SparkSession, root: str) -> DataFrame:
    return order_rows(spark, root).select("partition", "offset", "user_id", "product", "amount", "ts")


def filter_project(orders: DataFrame) -> DataFrame:
    """Orders above 2 with a product, as a stateless projection."""
    return orders.where((F.col("amount") > 2) & F.col("product").isNotNull()).select(
        "partition", "offset", "user_id", "product", "amount"
    )


def union_filtered(orders: DataFrame) -> DataFrame:
    cols = ["partition", "offset", "user_id", "product", "amount"]
    a = orders.where(F.col("partition").isin(0, 1) & (F.col("amount") > 2)).select(*cols)
    b = orders.where(F.col("partition").isin(2, 3) & (F.col("amount") < 2)).select(*cols)
    return a.unionByName(b)


def null_safe_access(spark: SparkSession, root: str) -> DataFrame:
    """Null tests, defaults and nested access over app-activity messages."""
    text = F.col("value").cast("string")
    acts = feed(spark, root, "app_activity")
    parsed = with_parsed(acts, json_object(text, ACTIVITY_FIELDS), "j", ["partition", "offset"]).where(F.col("j").isNotNull())
    return parsed.select(
        "partition",
        "offset",
        F.coalesce(F.get(F.col("j.data"), 0)["package"], F.lit("none")).alias("first_package"),
        F.col("j.userId").isNotNull().alias("has_user"),
        F.coalesce(F.col("j.day"), F.lit("1970-01-01")).alias("day_or_default"),
    )


def decoded_topics(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the given topics, one per log position, with text key and value."""
    chosen = records.where(F.col("topic").isin(*topics)).dropDuplicates(["topic", "partition", "offset"])
    return chosen.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def source_topics(spark: SparkSession, root: str) -> DataFrame:
    topics = ["binlog.trade", "binlog.account", "order_apply"]
    both = read_table(spark, root, "binlog_messages").unionByName(feed(spark, root))
    return decoded_topics(both, topics)


def replay_from(records: DataFrame, start: dt.datetime) -> DataFrame:
    """Each partition from its first record at or after ``start`` onward.

    The start offsets are one row per topic partition, so they are broadcast.
    """
    first = (
        records.where(F.col("timestamp") >= F.lit(start))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
    )
    kept = records.join(F.broadcast(first), ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
    return kept.dropDuplicates(["topic", "partition", "offset"])


def start_offsets(records: DataFrame, mode: str, begin: dt.datetime | None = None) -> DataFrame:
    """Where reading starts in each topic partition: ``topic``, ``partition``, ``start_offset``.

    ``earliest`` starts at the smallest offset and ``latest`` behind the
    greatest, so that only new records are read.  ``day`` starts at the first
    record stamped at or after the start of ``begin``'s day in UTC; where there
    is none yet, the offset is null and nothing is read.
    """
    if mode == "earliest":
        start = F.min("offset")
    elif mode == "latest":
        start = F.max("offset") + 1
    elif mode == "day":
        day = begin.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
        start = F.min(F.when(F.col("timestamp") >= F.lit(day), F.col("offset")))
    else:
        raise ValueError(f"unknown start mode {mode}")
    return records.groupBy("topic", "partition").agg(start.alias("start_offset"))


def from_offsets(records: DataFrame, starts: DataFrame) -> DataFrame:
    """The records at or behind their partition's start; all records of partitions without an entry."""
    starts = starts.select("topic", "partition", F.coalesce("start_offset", F.lit(2**63 - 1)).alias("start_offset"))
    known = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    return known.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop("start_offset")


def source_start_modes(spark: SparkSession, root: str) -> DataFrame:
    """Start and backlog of every change-log partition in each start mode."""
    records = read_table(spark, root, "binlog_messages").select("topic", "partition", "offset", "timestamp")
    begin = dt.datetime(2026, 11, 15, 10, 30, tzinfo=dt.timezone.utc)
    modes = [start_offsets(records, mode, begin).withColumn("mode", F.lit(mode)) for mode in ("earliest", "latest", "day")]
    starts = modes[0].unionByName(modes[1]).unionByName(modes[2])
    behind = F.when(F.col("offset") >= F.col("start_offset"), F.col("offset"))
    backlog = records.join(F.broadcast(starts), ["topic", "partition"]).groupBy("mode", "topic", "partition")
    return backlog.agg(F.first("start_offset").alias("start_offset"), F.count_distinct(behind).alias("backlog"))


SOURCE_START_MODES_SQL = """
WITH starts AS (
  SELECT topic, "partition", unnest([
    struct_pack(mode := 'earliest', s := min("offset")), struct_pack(mode := 'latest', s := max("offset") + 1),
    struct_pack(mode := 'day', s := min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-11-15 00:00:00+00'))]) AS m
  FROM binlog_messages GROUP BY topic, "partition")
SELECT m.mode AS mode, b.topic, b."partition", m.s AS start_offset, count(DISTINCT "offset") FILTER (WHERE "offset" >= m.s) AS backlog
FROM binlog_messages b JOIN starts s ON b.topic = s.topic AND b."partition" = s."partition" GROUP BY ALL
"""


def source_replay_from(spark: SparkSession, root: str) -> DataFrame:
    start = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
    replayed = replay_from(read_table(spark, root, "binlog_messages"), start)
    return replayed.select("topic", "partition", "offset", "timestamp")


SOURCE_REPLAY_FROM_SQL = """
WITH f AS (SELECT topic, "partition", min("offset") AS s FROM binlog_messages
           WHERE "timestamp" >= TIMESTAMPTZ '2026-11-15 00:00:00+00' GROUP BY topic, "partition")
SELECT DISTINCT b.topic, b."partition", b."offset", b."timestamp"::TIMESTAMP AS "timestamp"
FROM binlog_messages b JOIN f ON b.topic = f.topic AND b."partition" = f."partition" AND b."offset" >= f.s
"""


def dedupe_by_id(records: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Drop records whose key was kept at most ``delay_seconds`` earlier.

    Records are taken in (timestamp, partition, offset, topic) order; a record
    is kept when no earlier kept record has its key within the delay.  Records
    without a key or a time are kept.

    Of records with one key and time only the first can be kept, so the others
    go before the shuffle.  The rest is sorted by key and time and read once;
    a task remembers only the last kept time of the key it is at.
    """
    columns = ["topic", "partition", "offset", "key"]
    judged = F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    firsts = (
        records.where(judged)
        .groupBy("key", F.unix_micros("timestamp").alias("micros"))
        .agg(F.min(F.struct("partition", "offset", "topic")).alias("first"))
        .select("first.topic", "first.partition", "first.offset", "key", "micros")
    )
    in_order = firsts.repartition("key").sortWithinPartitions("key", "micros")
    kept = in_order.mapInPandas(spaced_apart(delay_seconds * 1_000_000), in_order.schema)
    return kept.select(*columns).unionByName(records.where(~judged).select(*columns))


def spaced_apart(delay: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keeps, of rows sorted by ``key`` and ``micros``, each key's first row and
    then always the next one more than ``delay`` after the last kept."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last_kept = None, 0
        for batch in batches:
            if batch.empty:
                continue
            keys, times = batch["key"].to_numpy(), batch["micros"].to_numpy()
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            rows = []
            for start, end in zip(starts, starts[1:]):
                own = times[start:end]
                at = int(np.searchsorted(own, last_kept + delay, "right")) if keys[start] == last_key else 0
                while at < len(own):
                    rows.append(start + at)
                    last_kept = own[at]
                    at = int(np.searchsorted(own, last_kept + delay, "right"))
                last_key = keys[start]
            yield batch.iloc[rows]

    return keep


def mirror_tokens(records: DataFrame) -> DataFrame:
    """Each record's value split on non-word runs, one row per token."""
    tokens = nonword_tokens(utf8_text(F.col("value")))
    return records.select("topic", "partition", "offset", "key", F.posexplode(tokens).alias("pos", "token"))


def feed_topic_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Copy every feed record to an outbox unchanged, then split order values."""
    records = feed(spark, root)
    records.write.mode("overwrite").parquet(run_dir(spark, "outbox"))
    return mirror_tokens(records)


def accepted_activity(records: DataFrame) -> DataFrame:
    """App-activity messages typed strictly, one row for each, as ``j``.

    A value that is not a JSON object, lacks one of the four fields, or holds
    a field that does not read as its type fails the job with an error naming
    the record's partition and offset.
    """
    text = F.col("value").cast("string")
    plain = T.MapType(T.StringType(), T.StringType())
    parsed = records.select(
        "partition", "offset", json_object(text, plain).alias("sent"), json_object(text, ACTIVITY_FIELDS).alias("j")
    )
    valid = F.col("sent").isNotNull()
    for name in ACTIVITY_FIELDS.names:
        typed = F.col(f"j.{name}").isNotNull() | F.col("sent")[name].isNull()
        valid = valid & F.map_contains_key("sent", F.lit(name)) & typed
    failure = F.raise_error(
        F.concat(
            F.lit("app activity record lacks a field: partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
        )
    )
    return parsed.where(F.when(F.coalesce(valid, F.lit(False)), F.lit(True)).otherwise(failure.cast("boolean")))


def running_count(messages: DataFrame) -> DataFrame:
    """How many messages were accepted up to each one, by partition and offset."""
    places = Runs(messages.select("partition", "offset"), [], ["partition", "offset"])
    return places.running(total("accepted", F.lit(1).cast("long"))).rows.drop("run")


def strict_activity(records: DataFrame) -> DataFrame:
    """App-activity messages typed strictly and flattened to one row per package."""
    return accepted_activity(records).select(
        F.col("j.userId").alias("userId"),
        F.col("j.day").alias("day"),
        F.col("j.begintime").alias("begintime"),
        F.posexplode("j.data").alias("pos", "item"),
    ).select("userId", "day", "begintime", "item.package", "item.activetime", "pos")


def app_activity_strict_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Packages of all app-activity messages; the running count of messages goes to a table beside them."""
    records = feed(spark, root, "app_activity")
    running_count(accepted_activity(records)).write.parquet(run_dir(spark, "accepted_activity"))
    return strict_activity(records)


def signed_window_start(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSS")


def on_time(
    rows: DataFrame,
    event: str,
    arrival: list[str],
    delay_s: int,
    size_s: int,
    seen_before: dt.datetime | None = None,
) -> DataFrame:
    """Rows that a watermark of ``delay_s`` would not drop as late.

    A row's watermark is the greatest event time among rows that arrived
    strictly earlier (by ``arrival`` order) minus the delay; the row is late
    when its ``size_s`` window ends at or before it.  Ranges of the arrival
    order are worked on side by side, however many rows arrive at one time.
    ``seen_before`` is the greatest event time of rows before all of these.
    """
    seen = Runs(rows, [], arrival).running(greatest("seen", F.col(event), before=True)).rows
    mark = F.greatest("seen", F.lit(seen_before).cast("timestamp")) - F.expr(f"INTERVAL {delay_s} SECONDS")
    window_end = F.timestamp_seconds((F.floor(F.unix_seconds(F.col(event)) / size_s) + 1) * size_s)
    return seen.where(mark.isNull() | (window_end > mark)).drop("run", "seen")


def window_report(rows: DataFrame, size: str) -> DataFrame:
    """Order count, amount total and distinct products per event-time window."""
    per = rows.groupBy(F.window("ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("order_num"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.count_distinct("product").alias("unique_products"),
    )
    return per.select(signed_window_start(F.col("w.start")).alias("window_start"), "order_num", "total_amount", "unique_products")


ARRIVAL = ["timestamp", "partition", "offset"]


def window_over_filtered_view(spark: SparkSession, root: str, product: str = "beer") -> DataFrame:
    """60-second windows of one product; lateness is judged against all orders."""
    orders = order_rows(spark, root).where(F.col("ts").isNotNull())
    kept = on_time(orders, "ts", ARRIVAL, 3, 60).where(F.col("product") == product)
    return window_report(kept, "60 seconds")


def credit_rows(records: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    parsed = with_parsed(records, json_object(text, CREDIT_FIELDS), "j", ARRIVAL).where(F.col("j").isNotNull())
    return parsed.select(
        *ARRIVAL,
        F.col("j.province").alias("province"),
        F.try_to_timestamp(F.col("j.ts"), F.lit(TIMESTAMP_PATTERN)).alias("ts"),
    ).where(F.col("ts").isNotNull())


def credit_apply_per_province(spark: SparkSession, root: str) -> DataFrame:
    rows = credit_rows(feed(spark, root, "credit_apply"))
    kept = on_time(rows, "ts", ARRIVAL, 60, 60)
    per = kept.groupBy(F.window("ts", "1 minute").alias("w"), "province").agg(F.count(F.lit(1)).alias("apps"))
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "province", "apps")


def window_keyed_count(spark: SparkSession, root: str) -> DataFrame:
    """Events per type in 5-second tumbling windows (slide equal to size)."""
    events = read_table(spark, root, "events").where(F.col("ts").isNotNull())
    per = events.groupBy(F.window("ts", "5 seconds", "5 seconds").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "count")


WINDOW_KEYED_COUNT_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
       event_type, count(*) AS count
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def envelopes_with_times(spark: SparkSession, root: str) -> DataFrame:
    return cdc.decode_envelopes(read_table(spark, root, "binlog_messages")).where("ok")


def time_format_parse(spark: SparkSession, root: str, zone: str = "Asia/Shanghai") -> DataFrame:
    env = envelopes_with_times(spark, root).where(F.col("es").isNotNull())
    instant = F.timestamp_millis("es")
    utc_text = F.date_format(instant, TIMESTAMP_PATTERN)
    return env.select(
        *cdc.POSITION,
        "es",
        utc_text.alias("es_utc"),
        F.date_format(F.from_utc_timestamp(instant, zone), TIMESTAMP_PATTERN).alias("es_shanghai"),
        F.unix_millis(F.to_timestamp(utc_text, TIMESTAMP_PATTERN)).alias("back_ms"),
    )


def day_start_ms(ms: Column, zone: str, days: int) -> Column:
    """Epoch ms of local midnight in ``zone`` of the instant ``ms``, shifted by ``days``."""
    local_day = F.to_date(F.from_utc_timestamp(F.timestamp_millis(ms), zone))
    midnight = F.to_utc_timestamp(F.date_add(local_day, days).cast("timestamp"), zone)
    return F.unix_millis(midnight)


def time_day_start(spark: SparkSession, root: str, zone: str = "GMT+08:00", days: int = -1) -> DataFrame:
    env = envelopes_with_times(spark, root).where(F.col("ts").isNotNull())
    return env.select(*cdc.POSITION, "ts", day_start_ms(F.col("ts"), zone, days).alias("day_start_ms"))


TIME_FORMAT_PARSE_SQL = """
SELECT topic, "partition", "offset", es,
       strftime(make_timestamp(es * 1000), '%Y-%m-%d %H:%M:%S') AS es_utc,
       strftime(make_timestamp(es * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS es_shanghai,
       (es // 1000) * 1000 AS back_ms
FROM envelopes WHERE ok AND es IS NOT NULL
"""

TIME_DAY_START_SQL = """
SELECT topic, "partition", "offset", ts,
       ((ts + 28800000) // 86400000) * 86400000 - 28800000 - 86400000 AS day_start_ms
FROM envelopes WHERE ok AND ts IS NOT NULL
"""


ORDER_ROWS_SQL = """
WITH src AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS t FROM feed_messages
             WHERE topic = 'order_apply'),
obj AS (SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(t) THEN t END AS v FROM src),
orders_all AS (
  SELECT "partition", "offset", "timestamp",
         TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.user_id') AS DECIMAL(38,10))) AS INTEGER) AS user_id,
         json_extract_string(j, '$.product') AS product,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,10))) AS INTEGER) AS amount,
         TRY_STRPTIME(json_extract_string(j, '$.ts'), '%Y-%m-%d %H:%M:%S') AS ts
  FROM (SELECT "partition", "offset", "timestamp", v AS j FROM obj WHERE json_type(v) = 'OBJECT')),
orders AS (SELECT "partition", "offset", user_id, product, amount, ts FROM orders_all)
"""

JSON_INGEST_LENIENT_SQL = ORDER_ROWS_SQL + "SELECT * FROM orders"

STREAM_FILTER_PROJECT_SQL = ORDER_ROWS_SQL + """
SELECT "partition", "offset", user_id, product, amount FROM orders WHERE amount > 2 AND product IS NOT NULL
"""

STREAM_UNION_ALL_SQL = ORDER_ROWS_SQL + """
SELECT "partition", "offset", user_id, product, amount FROM orders WHERE "partition" IN (0, 1) AND amount > 2
UNION ALL
SELECT "partition", "offset", user_id, product, amount FROM orders WHERE "partition" IN (2, 3) AND amount < 2
"""


def _late_sql(source: str, delay_s: int, size_s: int) -> str:
    """Rows of ``source`` not late under the per-record watermark, with their window start."""
    return f"""
, marked AS (
  SELECT *, max(ts) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {delay_s} SECOND AS mark,
         time_bucket(INTERVAL {size_s} SECOND, ts) AS ws
  FROM {source}),
kept AS (SELECT * FROM marked WHERE mark IS NULL OR ws + INTERVAL {size_s} SECOND > mark)
"""


_REPORT_SQL = """
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') || '.000' AS window_start, count(*) AS order_num,
       CAST(sum(amount) AS BIGINT) AS total_amount, count(DISTINCT product) AS unique_products
FROM kept {where} GROUP BY ws
"""

ORDER_WINDOW_REPORT_SQL = (
    ORDER_ROWS_SQL
    + ", timed AS (SELECT * FROM orders_all WHERE ts IS NOT NULL)"
    + _late_sql("timed", 3, 5)
    + _REPORT_SQL.format(where="")
)

WINDOW_OVER_FILTERED_VIEW_SQL = (
    ORDER_ROWS_SQL
    + ", timed AS (SELECT * FROM orders_all WHERE ts IS NOT NULL)"
    + _late_sql("timed", 3, 60)
    + _REPORT_SQL.format(where="WHERE product = 'beer'")
)

CREDIT_APPLY_PER_PROVINCE_SQL = """
WITH src AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS t FROM feed_messages
             WHERE topic = 'credit_apply'),
obj AS (SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(t) THEN t END AS v FROM src),
timed AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(v, '$.province') AS province,
         TRY_STRPTIME(json_extract_string(v, '$.ts'), '%Y-%m-%d %H:%M:%S') AS ts
  FROM obj WHERE json_type(v) = 'OBJECT' AND TRY_STRPTIME(json_extract_string(v, '$.ts'), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
""" + _late_sql("timed", 60, 60) + """
SELECT ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, province, count(*) AS apps
FROM kept GROUP BY ws, province
"""


NULL_SAFE_ACCESS_SQL = """
WITH src AS (SELECT "partition", "offset", try(decode(value)) AS t FROM feed_messages WHERE topic = 'app_activity'),
obj AS (SELECT "partition", "offset", CASE WHEN json_valid(t) THEN t END AS v FROM src)
SELECT "partition", "offset",
       coalesce(json_extract_string(v, '$.data[0].package'), 'none') AS first_package,
       json_type(v, '$.userId') IN ('BIGINT', 'UBIGINT') AS has_user,
       coalesce(json_extract_string(v, '$.day'), '1970-01-01') AS day_or_default
FROM obj WHERE json_type(v) = 'OBJECT'
"""


FEED_TOPIC_MIRROR_SQL = """
WITH r AS (SELECT topic, "partition", "offset", key, decode(value) AS t FROM feed_messages WHERE value IS NOT NULL),
s AS (SELECT topic, "partition", "offset", key,
             CASE WHEN t = '' THEN ['']
                  WHEN regexp_replace(t, '([^A-Za-z0-9_]+)$', '') = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(t, '([^A-Za-z0-9_]+)$', ''), '[^A-Za-z0-9_]+') END AS tokens
      FROM r)
SELECT topic, "partition", "offset", key, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS token
FROM s, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS i)
"""

SOURCE_TOPICS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp",
       decode(key) AS key_text, decode(value) AS value_text
FROM (SELECT topic, "partition", "offset", "timestamp", key, value FROM binlog_messages
      UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value FROM feed_messages)
WHERE topic IN ('binlog.trade', 'binlog.account', 'order_apply')
"""
