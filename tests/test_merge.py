"""The set-based merge equals applying changes one at a time."""

import random

from pyspark.sql import functions as F

from changeflow.operators import cdc

COLS = ["a", "b"]


def model(changes, seed=()):
    table = {k: dict(v) for k, v in seed}
    for key, op, _seq, vals in sorted(changes, key=lambda c: c[2]):
        if op == "DELETE":
            table.pop(key, None)
        elif op == "INSERT":
            if key not in table:
                table[key] = dict(vals)
        else:
            row = table.setdefault(key, {c: None for c in COLS})
            for c, v in vals.items():
                if v is not None:
                    row[c] = v
    return {(k, v["a"], v["b"]) for k, v in table.items()}


def random_changes(rng, n, keys=4, start=0):
    out = []
    for i in range(n):
        key = rng.choice([*range(1, keys + 1), 1, 1, 1])  # key 1 is hot
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        vals = {c: rng.choice([None, "x", "y", "z", ""]) for c in COLS}
        out.append((key, op, (start + i // 3, i % 3), vals))
    return out


def to_df(spark, changes):
    rows = [(k, op, s[0], s[1], v["a"], v["b"]) for k, op, s, v in changes]
    df = spark.createDataFrame(rows, "k bigint, op string, offset bigint, pos int, a string, b string")
    seq = F.struct(
        F.lit(1).alias("rank"),
        F.lit(0).cast("bigint").alias("partition"),
        F.col("offset"),
        F.lit(1).alias("phase"),
        F.col("pos"),
    )
    return df.select("k", "op", seq.alias("seq"), "a", "b")


def result(df):
    return {(r["k"], r["a"], r["b"]) for r in df.collect()}


def test_merge_matches_row_by_row_model(spark):
    rng = random.Random(7)
    for trial in range(4):
        changes = random_changes(rng, 60)
        got = result(cdc.apply_changes(to_df(spark, changes), ["k"], COLS))
        assert got == model(changes), trial


def test_merge_with_seed_rows_and_batch_cuts(spark):
    rng = random.Random(11)
    first = random_changes(rng, 40)
    second = random_changes(rng, 40, start=1000)
    seed = [(1, {"a": "s", "b": None}), (9, {"a": "t", "b": "u"})]
    state = spark.createDataFrame([(k, v["a"], v["b"]) for k, v in seed], "k bigint, a string, b string")
    whole = cdc.apply_changes(to_df(spark, first + second), ["k"], COLS, state=state)
    step = cdc.apply_changes(to_df(spark, first), ["k"], COLS, state=state)
    step = cdc.apply_changes(to_df(spark, second), ["k"], COLS, state=step)
    assert result(whole) == result(step) == model(first + second, seed)


def test_null_keys_are_dropped(spark):
    changes = [(None, "INSERT", (0, 0), {"a": "x", "b": "y"}), (2, "INSERT", (0, 1), {"a": "p", "b": None})]
    assert result(cdc.apply_changes(to_df(spark, changes), ["k"], COLS)) == {(2, "p", None)}


def test_rekey_deletes_old_key_before_write(spark):
    rows = [("t", 0, 5, 0, "UPDATE", {"id": "2", "v": "b"}, {"id": "1"})]
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, pos int, op string, row map<string,string>, old_row map<string,string>"
    )
    steps = cdc.rekey(df, ["id"]).orderBy("phase").collect()
    assert [(s["phase"], s["op"], s["row"]["id"]) for s in steps] == [(0, "DELETE", "1"), (1, "UPDATE", "2")]
    assert steps[0]["row"] == {"id": "1"}
