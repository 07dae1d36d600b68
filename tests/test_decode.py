"""Decoding change envelopes from topic records."""

import datetime as dt

from changeflow.operators import cdc

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def records(spark, values):
    now = dt.datetime(2026, 11, 1)
    rows = [("t", 0, i, now, None, bytearray(v.encode()) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_numbers_keep_their_text_and_bad_records_are_flagged(spark):
    values = [
        '{"id":5,"isDdl":false,"type":"insert","data":[{"a":12.50,"b":"x:1,","c":null,"d":1e3}],"old":null}',
        '{"id":6,"isDdl":false,"data":[{"a":"1"',
        '{"id":7,"type":"INSERT"}',
        "not json",
        '{"id":8,"isDdl":false,"type":"INSERT","data":[{"a":"1"}],"mysqlType":{"a":"int',
    ]
    env = {r["offset"]: r for r in cdc.decode_envelopes(records(spark, values)).collect()}
    assert env[0]["ok"] and env[0]["id"] == 5 and env[0]["is_ddl"] is False
    assert env[0]["data"] == [{"a": "12.50", "b": "x:1,", "c": None, "d": "1e3"}]
    assert [env[i]["ok"] for i in (1, 2, 3, 4)] == [False, False, False, False]


def test_redelivered_copies_collapse(spark):
    value = '{"id":1,"isDdl":true,"type":"ALTER","sql":"ALTER TABLE t"}'
    df = records(spark, [value])
    assert cdc.decode_envelopes(df.unionAll(df)).count() == 1


def test_explode_pairs_rows_with_old_values(spark):
    value = '{"id":1,"isDdl":false,"type":"update","data":[{"k":"1"},{"k":"2"}],"old":[{"k":"0"}]}'
    rows = cdc.explode_rows(cdc.decode_envelopes(records(spark, [value]))).orderBy("pos").collect()
    assert [(r["pos"], r["op"], r["old_row"]) for r in rows] == [(0, "UPDATE", {"k": "0"}), (1, "UPDATE", None)]


def test_exactly_one_object_with_a_ddl_flag_is_accepted(spark):
    long = "y" * 680_000
    good = [
        '{"id":5,"isDdl":false,"data":[{"a":":5, thanks","b":7.10}]}',
        '{"id":5,"isDdl":false,"pkNames":"id","data":[{"a":"1"}]}',
        '{"id":1,"isDdl":true,"id":5}',
        f'{{"id":5,"isDdl":false,"data":[{{"a":"{long}"}}]}}',
        ' {"isDdl":false,"id":"5"} ',
    ]
    bad = ['{"id":5,"isDdl":false} trailing', '{"id":5,"isDdl":null}', '{"isDdl":false},{"id":5}', '{"isDdl":false}] [{}', "[]", "", None]
    env = {r["offset"]: r for r in cdc.decode_envelopes(records(spark, good + bad)).collect()}
    assert [env[i]["ok"] for i in range(len(env))] == [True] * len(good) + [False] * len(bad)
    assert [env[i]["id"] for i in range(len(good))] == [5] * len(good)
    assert env[0]["data"] == [{"a": ":5, thanks", "b": "7.10"}] and len(env[3]["data"][0]["a"]) == 680_000
