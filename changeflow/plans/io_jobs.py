"""Output jobs: Avro round trips, delimited text and topic messages."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.basics import orders_of
from changeflow.plans.cdc_jobs import ddl_envelopes
from changeflow.functions.casting import TIMESTAMP_PATTERN
from changeflow.session import run_dir
from changeflow.sources import files

# Avro schema of the exported order fields: key and number required, the
# channel and status nullable.
ORDER_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "OrderRow",
        "fields": [
            {"name": "order_id", "type": "long"},
            {"name": "order_no", "type": "string"},
            {"name": "pay_channel", "type": ["null", "string"], "default": None},
            {"name": "status", "type": ["null", "int"], "default": None},
        ],
    }
)


def avro_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write order fields as Avro with nullable fields and read them back."""
    rows = orders_of(spark, root).select(
        "order_id", "order_no", "pay_channel", F.col("status").cast("int").alias("status")
    )
    path = run_dir(spark, "orders_avro")
    files.write_avro(rows, path, ORDER_AVRO_SCHEMA)
    return files.read_avro(spark, path, ORDER_AVRO_SCHEMA)


AVRO_ROUNDTRIP_SQL = "SELECT order_id, order_no, pay_channel, CAST(status AS INTEGER) AS status FROM order_info"


def sink_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Write space-delimited order lines and plain order numbers; read the lines back."""
    orders = orders_of(spark, root)
    lines = run_dir(spark, "orders_delimited")
    files.write_delimited(orders.select("order_id", "order_no", "pay_channel"), lines, " ")
    files.write_text(orders, "order_no", run_dir(spark, "order_numbers"))
    return spark.read.option("lineSep", "\n").text(lines).select(F.col("value").alias("line"))


SINK_DELIMITED_SQL = """
SELECT CAST(order_id AS VARCHAR) || ' ' || order_no || ' ' || coalesce(pay_channel, '') AS line FROM order_info
"""


def change_notices(ddl: DataFrame) -> DataFrame:
    """Topic messages announcing each schema change: key 'database.table', JSON value."""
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
    return ddl.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit("table_change_notice").alias("topic"),
        F.encode(F.concat_ws(".", "database", "table"), "UTF-8").alias("key"),
        F.encode(notice, "UTF-8").alias("value"),
    )


def sink_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish one notice per schema change to the outbox, twice for the same
    batch; the outbox keeps each message once."""
    outbox = run_dir(spark, "table_change_notice")
    messages = change_notices(ddl_envelopes(spark, root))
    files.publish(messages, outbox, 0)
    files.publish(messages, outbox, 0)
    return spark.read.parquet(outbox).select("source_partition", "source_offset", "topic", "key")
