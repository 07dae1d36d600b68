"""Feed jobs against sequential brute-force versions."""

import datetime as dt
import random
import re
import time

from pyspark.sql import functions as F

from changeflow.functions import text as tx
from changeflow.plans import feeds, stores

T0 = dt.datetime(2026, 11, 1)


def late_model(rows, delay, size):
    kept, seen_max = [], None
    for arrival, part, off, ts in sorted(rows):
        mark = None if seen_max is None else seen_max - dt.timedelta(seconds=delay)
        start = T0 + dt.timedelta(seconds=((ts - T0).total_seconds() // size) * size)
        if mark is None or start + dt.timedelta(seconds=size) > mark:
            kept.append((part, off))
        seen_max = ts if seen_max is None else max(seen_max, ts)
    return set(kept)


def test_on_time_matches_sequential_watermark(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        arrival = T0 + dt.timedelta(seconds=i * 7)
        ts = arrival - dt.timedelta(seconds=rng.choice([0, 1, 2, 4, 9, 30, 200]))
        rows.append((arrival, i % 3, i, ts))
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset bigint, ts timestamp")
    got = {(r["partition"], r["offset"]) for r in feeds.on_time(df, "ts", feeds.ARRIVAL, 3, 5).collect()}
    assert got == late_model(rows, 3, 5)


def dedupe_model(rows, delay):
    kept, last = [], {}
    for ts, part, off, topic, key in sorted(rows, key=lambda r: r[:4]):
        if key in last and ts - last[key] <= dt.timedelta(seconds=delay):
            continue
        last[key] = ts
        kept.append((topic, part, off))
    return sorted(kept)


def test_dedupe_matches_sequential_model(spark):
    """Two topics share keys, positions and times; small batches cut through the keys."""
    rng = random.Random(9)
    rows = []
    for i in range(400):
        key = rng.choice([None, b"a", b"a", b"a", b"b", b"c"])
        rows.append((T0 + dt.timedelta(minutes=rng.randrange(0, 900)), i % 2, i // 2, "ts"[i % 3 == 0], key))
    df = spark.createDataFrame(
        [(topic, p, o, ts, bytearray(k) if k else None) for ts, p, o, topic, k in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary",
    )
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = sorted((r["topic"], r["partition"], r["offset"]) for r in feeds.dedupe_by_id(df, 3600).collect())
    finally:
        spark.conf.set(size, before)
    assert got == sorted(
        dedupe_model([r for r in rows if r[4]], 3600) + [(t, p, o) for _, p, o, t, k in rows if k is None]
    )


def java_split(text, pattern):
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizers_follow_java_split(spark):
    # Made-up sample texts with separators at the edges, accents and emoji.
    texts = ["", "   ", "a b  c ", " lead", "Café au lait!", "x,,y,,", "!!", "😀 ok", "tab\there"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        tx.nonword_tokens(F.col("t")).alias("n"), tx.space_tokens(F.col("t")).alias("s"), tx.word_tokens(F.col("t")).alias("w")
    ).collect()
    for t, r in zip(texts, out):
        assert r["n"] == java_split(t, "[^A-Za-z0-9_]+"), t
        assert r["s"] == java_split(t, " "), t
        assert r["w"] == [p for p in re.split("[^a-z0-9_]+", t.lower()) if p], t


def test_word_split_of_a_long_run_of_separators_is_linear(spark):
    # A made-up text: 300,000 letters outside ASCII are one separator.  Trying every start in it takes minutes.
    df = spark.range(1).select(F.concat(F.repeat(F.lit("é"), 300_000), F.lit("a")).alias("t"))
    begin = time.monotonic()
    assert df.select(tx.nonword_tokens(F.col("t"))).first()[0] == ["", "a"]
    assert time.monotonic() - begin < 20


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a😀b",), ("é",), ("é",), (None,)], "t string")
    assert [r[0] for r in df.select(tx.utf16_length(F.col("t"))).collect()] == [4, 1, 2, 0]


def test_lenient_orders_accept_quoted_and_float_numbers(spark):
    # Made-up order messages, one half-written.
    values = [
        '{"user_id":"6","product":"mug","amount":3.9,"ts":"2026-11-26 18:32:00"}',
        '{"user_id":7,"product":null,"amount":"-2.5"}',
        '{"user_id":"x","amount":1e20}',
        '{"user_id":"6","product":"mug"',
    ]
    df = spark.createDataFrame(
        [("order_apply", 0, i, T0, None, bytearray(v.encode())) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    rows = {r["offset"]: r for r in feeds.orders_lenient(df).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert (rows[0]["user_id"], rows[0]["amount"], rows[0]["ts"]) == (6, 3, dt.datetime(2026, 11, 26, 18, 32))
    assert (rows[1]["user_id"], rows[1]["amount"], rows[1]["ts"]) == (7, -2, None)
    assert (rows[2]["user_id"], rows[2]["amount"]) == (None, None)


def test_messages_are_counted_as_they_are_accepted(spark):
    """Made-up activity messages of two partitions."""
    value = bytearray(b'{"userId":1,"day":"2026-11-01","begintime":1.5,"data":[]}')
    rows = [("app_activity", p, o, T0, None, value) for p, o in [(1, 4), (0, 9), (0, 2), (1, 3)]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    counts = feeds.running_count(feeds.accepted_activity(df)).collect()
    assert sorted((r["accepted"], r["partition"], r["offset"]) for r in counts) == [(1, 0, 2), (2, 0, 9), (3, 1, 3), (4, 1, 4)]


def test_gaps_are_found_from_neighbours(spark):
    keys = [5, None, 7, 7, 8, 250_010, 1 << 40]
    ranges = stores.gap_ranges(spark.createDataFrame([(k,) for k in keys], "k long"), "k")
    assert sorted(map(tuple, ranges.collect())) == [(6, 6), (9, 250_009), (250_011, (1 << 40) - 1)]
    gaps = stores.key_gaps(spark.createDataFrame([(k,) for k in keys[:-1]], "k long"), "k")
    assert sorted(r["k"] for r in gaps.collect()) == [6, *range(9, 250_010)]
    assert stores.key_gaps(spark.createDataFrame([], "k long"), "k").collect() == []
