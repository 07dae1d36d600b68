"""Typing of change-log text: unusable values stay unset."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.casting import strict_integer, typed_value


def typed(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(typed_value(F.col("v"), dtype)).collect()]


def test_integers_are_strict(spark):
    values = ["7", "-3", "+4", " 7", "12x", "NaN", "1e3", "", None, "128", "127"]
    assert typed(spark, values, T.ByteType()) == [7, -3, 4, None, None, None, None, None, None, None, 127]


def test_decimals_follow_java_rules(spark):
    values = ["12.50", "1e3", "1.234", "12.5e-1", "NaN", " 1.00", "99999999999.00", "-0.5", ".5"]
    expect = [Decimal("12.50"), Decimal("1000.00"), None, Decimal("1.25"), None, None, None, Decimal("-0.50"), Decimal("0.50")]
    assert typed(spark, values, T.DecimalType(12, 2)) == expect


def test_booleans_accept_only_true_and_false(spark):
    assert typed(spark, ["true", "TRUE", "False", "1", "0", "yes"], T.BooleanType()) == [True, True, False, None, None, None]


def test_timestamps_cut_to_seconds_with_sentinel(spark):
    sentinel = dt.datetime(2099, 11, 11, 11, 11, 11)
    values = ["2026-11-07 11:07:05.923", "0", "0000-00-00 00:00:00", "soon", "2026-02-30 10:00:00", None, ""]
    got = typed(spark, values, T.TimestampType())
    assert got == [dt.datetime(2026, 11, 7, 11, 7, 5), sentinel, sentinel, sentinel, sentinel, None, None]


def test_blob_text_becomes_bytes(spark):
    assert typed(spark, ["éa"], T.BinaryType()) == [bytearray(b"\xe9a")]


def test_a_trailing_line_feed_is_no_digit(spark):
    row = spark.sql("select '12\n' t").select(strict_integer(F.col("t"), T.LongType()).alias("n")).first()
    assert row.n is None
