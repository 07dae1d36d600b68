"""Merging a change log into a keyed table batch by batch, and reporting what every batch changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators import cdc
from changeflow.operators.ordering import number_rows
from changeflow.plans.cdc_jobs import decoded, typed_changes
from changeflow.session import prepare, run_dir
from changeflow.sources.tables import read_table
from changeflow.streaming.targets import TargetStore, path_exists

MESSAGE = ["partition", "offset"]


def batch_ends(messages: DataFrame, count: int) -> list[tuple[int, int]]:
    """The last (partition, offset) of each of ``count`` batches, or of one for each message if there are fewer.

    Sizes differ by at most one, and the larger batches come first.
    """
    numbered = number_rows(messages.select(*MESSAGE).distinct(), [F.col(c) for c in MESSAGE], "n")
    rows = numbered.agg(F.max("n")).first()[0] or 0
    size, larger = divmod(rows, min(count, rows) or 1)
    ends = [(i + 1) * size + min(i + 1, larger) for i in range(min(count, rows))]
    found = numbered.where(F.col("n").isin(ends)).orderBy("n").collect()  # one row for each batch
    return [(r["partition"], r["offset"]) for r in found]


class BatchedMerge:
    """Merges the changes of one table in ordered batches into its key buckets.

    ``changes`` are exploded row changes.  They are typed and stored by batch
    once; each batch then rewrites only the buckets that it touches and is
    recorded, with what it did, when it is done.  Only rows with a changed key
    are merged and compared; the others are copied.  Calling ``run`` again on the same folder goes on
    after the last finished batch.
    """

    TARGET = "rows"

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], buckets: int = 8):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.store = TargetStore(spark, f"{self.folder}/targets", buckets)

    def prepare(self, snapshot: DataFrame, changes: DataFrame, messages: DataFrame, count: int) -> None:
        """Load the snapshot as batch 0, and store the typed changes by batch.

        ``messages`` holds the log position of every change that counts towards
        the batches, also of those that are not applied.
        """
        if path_exists(self.spark, f"{self.folder}/messages/_SUCCESS"):
            return
        ends = batch_ends(messages, count)

        def batch(partition: str, offset: str):
            place = F.struct(F.col(partition).cast("long"), F.col(offset).cast("long"))
            number = F.lit(1)
            for end in ends[:-1]:
                number = number + (place > F.struct(*[F.lit(x).cast("long") for x in end])).cast("int")
            return number.alias("batch")

        typed = typed_changes(changes, self.schema, self.keys)
        typed = typed.select("*", batch("seq.partition", "seq.offset")).repartition("batch", F.col("seq.offset") % 16)
        typed.write.mode("overwrite").partitionBy("batch").parquet(f"{self.folder}/changes")
        table = self.store.write(self.TARGET, snapshot.select(*self.schema.names), self.keys, 0)
        self.record(0, snapshot.limit(0), snapshot.limit(0))
        self.store.commit(0, {self.TARGET: table})
        sizes = messages.groupBy(batch(*MESSAGE)).agg(
            F.count_distinct(*MESSAGE).alias("envelopes"), F.count(F.lit(1)).alias("changes")
        )
        sizes.write.mode("overwrite").parquet(f"{self.folder}/messages")

    def batches(self) -> DataFrame:
        return self.spark.read.schema("batch int, envelopes long, changes long").parquet(f"{self.folder}/messages")

    def run(self, stop_after: int | None = None) -> None:
        """Merge all batches that are not finished yet, or those up to ``stop_after``."""
        count = self.batches().count()
        schema = typed_schema(self.schema)
        for number in range(self.store.last_batch() + 1, min(count, stop_after or count) + 1):
            table = self.store.tables()[self.TARGET]
            path = f"{self.folder}/changes/batch={number}"
            if path_exists(self.spark, path):  # no change of a batch may be one that applies
                changes = self.spark.read.schema(schema).parquet(path)
                touched = self.store.touched(changes, self.keys, table)
                state = self.store.read(table, touched)
                changed = changes.select(*self.keys).dropna().distinct()
                old = state.join(changed, self.keys, "left_semi")
                new = cdc.apply_changes(changes, self.keys, self.schema.names, state=old).select(*self.schema.names).persist()
                kept = state.join(changed, self.keys, "left_anti").select(*self.schema.names)
                table = self.store.write(self.TARGET, kept.unionByName(new), self.keys, number, table, touched)
                self.record(number, old, new)
                new.unpersist()
            self.store.commit(number, {self.TARGET: table})

    def record(self, number: int, old: DataFrame, new: DataFrame) -> None:
        """Store how many keys a batch inserted, updated and deleted, from the rows of its keys before and after it."""
        sides = [rows.select(*self.keys, F.struct(*self.schema.names).alias(side)) for side, rows in (("old", old), ("new", new))]
        both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*self.keys).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
        counts = both.agg(
            F.count_if(~before).alias("inserted"),
            F.count_if(before & after & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
            F.count_if(~after).alias("deleted"),
        )
        counts.write.mode("overwrite").parquet(f"{self.folder}/effects/batch={number}")

    def report(self) -> DataFrame:
        """What each finished batch inserted, updated and deleted."""
        last = self.store.last_batch()
        effects = "inserted long, updated long, deleted long, batch int"
        counts = self.spark.read.schema(effects).parquet(f"{self.folder}/effects")
        first = self.store.read(self.store.tables(0)[self.TARGET]).count()
        known = self.batches().where(F.col("batch") <= last).join(counts, "batch", "left").na.fill(0)
        grown = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("batch"))
        return known.select("*", (grown + first).alias("rows_after"))

    def rows(self) -> DataFrame:
        return self.store.read(self.store.tables()[self.TARGET])


def typed_schema(schema: T.StructType) -> T.StructType:
    """The columns of typed changes, as ``typed_changes`` gives them."""
    seq = "rank int, partition long, offset long, phase int, pos int"
    return T.StructType([T.StructField("op", T.StringType()), T.StructField("seq", T.StructType.fromDDL(seq)), *schema.fields])


def merge_orders(spark: SparkSession, root: str, folder: str, count: int = 24, stop_after: int | None = None) -> BatchedMerge:
    """Merge the order changes of the log into the order snapshot under ``folder``."""
    prepare(spark)
    snapshot = read_table(spark, root, "order_info")
    work = BatchedMerge(spark, folder, snapshot.schema, ["order_id"])
    changes = cdc.explode_rows(decoded(spark, root)).where("database = 'trade' AND table = 'order_info'")
    routed = cdc.route(changes, read_table(spark, root, "sync_rules")).where("target = 'ods_trade_order_info'")
    work.prepare(snapshot, routed, changes.select(*MESSAGE), count)
    work.run(stop_after)
    return work


def order_merge_batches(spark: SparkSession, root: str) -> DataFrame:
    """What each of 24 ordered batches of the change log did to the order table."""
    return merge_orders(spark, root, run_dir(spark, "order_merges")).report()
