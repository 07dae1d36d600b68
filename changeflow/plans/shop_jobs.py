"""Jobs over the consistent change log of the shop's products and order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.casting import typed_value
from changeflow.operators import cdc
from changeflow.plans.cdc_jobs import write_applied
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def shop_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.explode_rows(cdc.decode_envelopes(read_table(spark, root, "shop_messages")))


def cdc_apply_typed_composite(spark: SparkSession, root: str) -> DataFrame:
    """Order items after their changes, kept under order and line number."""
    target = run_dir(spark, "ods_trade_order_item")
    routed = cdc.route(shop_changes(spark, root), read_table(spark, root, "sync_rules"))
    items = routed.where("database = 'trade' AND table = 'order_item'")
    write_applied(items, ITEM_SCHEMA, ["order_id", "line_no"], lambda rows: rows.write.parquet(target))
    return spark.read.parquet(target)


def signed_images(changes: DataFrame) -> DataFrame:
    """Row images with ``sign``: 1 for those that a change adds, -1 for those that it takes away."""
    before = F.coalesce(F.map_concat("row", "old_row"), "row")
    op = F.col("op")
    taken = F.when(op == "DELETE", F.col("row")).when(op == "UPDATE", before)
    sides = [(1, F.when(op != "DELETE", F.col("row"))), (-1, taken)]
    images = [F.when(image.isNotNull(), F.struct(F.lit(sign).alias("sign"), image.alias("image"))) for sign, image in sides]
    return changes.select(F.inline(F.array_compact(F.array(*images))))


def weights_by_name(changes: DataFrame) -> DataFrame:
    """Live products and their average weight for each name, from inserts, updates and deletes.

    Names are compared exactly, and null is a name too.  The average is rounded
    half up to 6 decimals, once: whole cents and the rest are divided apart.
    """
    weight = typed_value(F.col("image")["weight"], T.DecimalType(10, 2))
    rows = signed_images(changes).select("sign", F.col("image")["name"].alias("name"), weight.alias("weight"))
    groups = rows.groupBy("name").agg(
        F.sum("sign").alias("live"),
        F.sum(F.when(F.col("weight").isNotNull(), F.col("sign")).otherwise(0)).alias("n"),
        F.coalesce(F.sum(F.col("sign") * F.col("weight")), F.lit(0)).alias("total"),
    )
    cents = groups.where("live <> 0").selectExpr("*", "CAST(abs(total) * 100 AS DECIMAL(38, 0)) AS cents", "nullif(abs(n), 0) AS size")
    parts = cents.selectExpr("*", "cents div size AS whole", "CAST(cents % size AS BIGINT) AS rest")
    millionths = "CAST(sign(total) * sign(n) AS INT) * (whole * 10000 + (rest * 20000 + size) div (2 * size))"
    return parts.selectExpr("name", "live", f"CAST({millionths} * 0.000001BD AS DECIMAL(38, 6)) AS avg_weight")


def changelog_consistent_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Live products and their average weight for each name."""
    return weights_by_name(shop_changes(spark, root).where("database = 'inventory' AND table = 'products'"))
