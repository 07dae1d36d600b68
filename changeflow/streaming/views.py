"""A join of two replicated tables that is kept up to date with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.cdc_jobs import WALLET_SCHEMA, typed_changes
from changeflow.session import prepare, run_dir
from changeflow.sources.tables import read_table, table_stream
from changeflow.streaming.replicate import LOG_SCHEMA, TypedReplication, run_available
from changeflow.streaming.targets import Table

WALLETS, MEMBERS, OWNERS = "wallets", "members", "wallet_owners"
RULES = [(1, "account", "wallet", 1, 1, WALLETS, "wallet_id", None), (2, "member", "member_info", 1, 1, MEMBERS, "member_id", None)]
RULE_COLUMNS = (
    "id long, db_name string, table_name string, valid int, sync_data_status int, "
    "sync_target_table string, sync_primary_key string, sync_column string"
)


class WalletOwners(TypedReplication):
    """Replicates wallets and members, and keeps each wallet joined with its owner.

    A batch looks up anew only the wallets that it changes and those of the
    members that it changes, and rewrites only their buckets of the view.  The
    view is committed together with both tables, so it never falls behind.
    """

    def __init__(self, spark: SparkSession, folder: str, wallets: DataFrame, members: DataFrame, **options):
        rules = spark.createDataFrame(RULES, RULE_COLUMNS)
        schemas = {WALLETS: WALLET_SCHEMA, MEMBERS: members.schema}
        super().__init__(spark, folder, lambda: rules, schemas, **options)
        if self.store.last_batch() is None:
            tables = {
                WALLETS: self.store.write(WALLETS, wallets.select(*WALLET_SCHEMA.names), ["wallet_id"], -1),
                MEMBERS: self.store.write(MEMBERS, members, ["member_id"], -1),
            }
            owned = self.owned(self.store.read(tables[WALLETS]), self.store.read(tables[MEMBERS]))
            self.store.commit(-1, tables | {OWNERS: self.store.write(OWNERS, owned, ["wallet_id"], -1)})

    @staticmethod
    def owned(wallets: DataFrame, members: DataFrame) -> DataFrame:
        """Wallets with their owner's columns, null where there is no owner."""
        owners = members.select(F.col("member_id").alias("user_id"), "nick_name", "province", "level")
        joined = wallets.select("wallet_id", "user_id", "balance", "currency").join(owners, "user_id", "left")
        return joined.select("wallet_id", "user_id", "balance", "currency", "nick_name", "province", "level")

    def derive(self, routed: DataFrame, before: dict[str, Table], after: dict[str, Table], batch_id: int) -> dict[str, Table]:
        def changed(target: str, key: str) -> DataFrame:
            changes = typed_changes(routed.where(F.col("target") == target), self.schemas[target], [key], [key])
            return changes.select(key).dropna().distinct()

        links = self.store.read(after[WALLETS]).select("wallet_id", "user_id")
        members = changed(MEMBERS, "member_id").withColumnRenamed("member_id", "user_id")
        stale = changed(WALLETS, "wallet_id").union(links.join(members, "user_id", "left_semi").select("wallet_id")).distinct().persist()
        try:
            view = before[OWNERS]
            touched = self.store.touched(stale, ["wallet_id"], view)
            wallets = self.store.read(after[WALLETS], touched).join(stale, "wallet_id", "left_semi")
            owners = wallets.select(F.col("user_id").alias("member_id"))
            members = self.store.read(after[MEMBERS], self.store.touched(owners, ["member_id"], after[MEMBERS]))
            rest = self.store.read(view, touched).join(stale, "wallet_id", "left_anti")
            rows = rest.unionByName(self.owned(wallets, members))
            return {OWNERS: self.store.write(OWNERS, rows, ["wallet_id"], batch_id, view, touched)}
        finally:
            stale.unpersist()


def wallet_owner_view(spark: SparkSession, root: str) -> DataFrame:
    """Every current wallet with its owner's name, province and level."""
    prepare(spark)
    folder = run_dir(spark, "wallet_owners")
    work = WalletOwners(spark, folder, read_table(spark, root, "wallet"), read_table(spark, root, "member_info"))
    run_available(table_stream(spark, root, "binlog_messages", LOG_SCHEMA), work, f"{folder}/checkpoint")
    return work.targets()[OWNERS]
