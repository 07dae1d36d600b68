"""Products and order items against the changes applied one at a time."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from changeflow.plans import shop_jobs


def logged(spark, root, table):
    changes = shop_jobs.shop_changes(spark, root).where(F.col("table") == table)
    return changes.orderBy("partition", "offset", "pos").select("partition", "offset", "op", "row", "old_row").collect()


def test_average_equals_grouping_the_final_products(spark, small):
    products = {}
    for change in logged(spark, small, "products"):
        if change.op == "DELETE":
            products.pop(change.row["id"], None)
        else:
            products[change.row["id"]] = change.row
    groups = {}
    for row in products.values():
        groups.setdefault(row.get("name"), []).append(row.get("weight"))
    want = {}
    for name, weights in groups.items():
        known = [Decimal(w) for w in weights if w]
        mean = (sum(known) / len(known)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if known else None
        want[name] = (len(weights), mean)
    rows = shop_jobs.changelog_consistent_aggregate(spark, small).collect()
    assert {r.name: (r.live, r.avg_weight) for r in rows} == want and len(rows) == len(want)


def test_average_is_rounded_once(spark):
    """Made-up weights whose mean has a long run of digits just below a half."""
    rows = [("INSERT", {"name": "a", "weight": w}, None) for w in ["0.01", *["0.00"] * 6]]
    rows += [("UPDATE", {"name": "b", "weight": "5"}, {"name": "a", "weight": None}), ("INSERT", {"name": "a"}, None)]
    changes = spark.createDataFrame(rows, "op string, row map<string,string>, old_row map<string,string>")
    found = {r.name: (r.live, r.avg_weight) for r in shop_jobs.weights_by_name(changes).collect()}
    assert found == {"a": (7, Decimal("0.001429")), "b": (1, Decimal("5.000000"))}


def test_items_keep_up_with_changed_keys(spark, small):
    """The log is consistent, so the keys left are those of the changes applied in order."""
    items, envelope, writes = {}, None, []

    def flush():
        for key, row in writes:
            items[key] = row
        writes.clear()

    def key_of(row):
        return int(row["order_id"]), int(row["line_no"])

    for change in logged(spark, small, "order_item"):
        if (change.partition, change.offset) != envelope:
            flush()
            envelope = (change.partition, change.offset)
        if change.op != "INSERT":
            items.pop(key_of(change.row | (change.old_row or {})), None)
        if change.op != "DELETE":
            writes.append((key_of(change.row), change.row))
    flush()
    found = shop_jobs.cdc_apply_typed_composite(spark, small).collect()
    assert {(r.order_id, r.line_no): r.sku_id for r in found} == {key: int(row["sku_id"]) for key, row in items.items()}
    assert len(found) == len(items)
