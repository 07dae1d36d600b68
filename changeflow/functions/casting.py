"""Typing of change-log text values.

Change logs carry every column value as text.  A target column takes a value
only when the text is usable for its type; anything else leaves the column
unset (null), so a bad value never overwrites a good one.  All rules are
built-in column expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp written for a datetime text that is "0" or cannot be read.
SENTINEL_TIMESTAMP = "2099-11-11 11:11:11"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number as Java's BigDecimal reads it: sign, digits with an
# optional point, optional exponent.  No spaces, no NaN or infinity.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def present(text: Column) -> Column:
    """The text, or null when it is null or empty."""
    return F.when(text != F.lit(""), text)


def strict_integer(text: Column, dtype: T.DataType) -> Column:
    """Optionally signed ASCII digits within the range of ``dtype``."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))


def java_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """A decimal number whose scale fits ``dtype`` without rounding.

    The number's own scale (fraction digits minus exponent) must not exceed
    the column's scale, and its integer digits must fit the precision.
    """
    fraction = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int"),
        F.when(~text.rlike("[eE]"), F.lit(0)),
    )
    scale_ok = (fraction - exponent) <= F.lit(dtype.scale)
    return F.when(text.rlike(_DECIMAL_TEXT) & scale_ok, text.try_cast(dtype))


def text_boolean(text: Column) -> Column:
    """``true`` or ``false`` in any case; everything else is unset."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def cut_timestamp(text: Column) -> Column:
    """The first 19 characters read as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Text that does not read as a real instant, including ``0`` and dates such
    as February 30th, becomes the sentinel timestamp.
    """
    parsed = F.try_to_timestamp(F.substring(text, 1, 19), F.lit(TIMESTAMP_PATTERN))
    sentinel = F.to_timestamp(F.lit(SENTINEL_TIMESTAMP), TIMESTAMP_PATTERN)
    return F.coalesce(parsed, sentinel)


def strict_date(text: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date, else unset."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def byte_text(text: Column) -> Column:
    """Bytes of a text that shows one byte per character (code points < 256).

    Text holding a character above U+00FF is not such a byte string and is
    left unset.
    """
    return F.when(text.rlike("^[\\x00-\\xff]*$"), F.encode(text, "ISO-8859-1"))


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Type one change-log text for a target column of type ``dtype``."""
    value = present(text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return strict_integer(value, dtype)
    if isinstance(dtype, T.DecimalType):
        return java_decimal(value, dtype)
    if isinstance(dtype, T.BooleanType):
        return text_boolean(value)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.when(value.isNotNull(), cut_timestamp(value)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return strict_date(value)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(value.rlike(_DECIMAL_TEXT), value.try_cast(dtype))
    if isinstance(dtype, T.BinaryType):
        return F.when(value.isNotNull(), byte_text(value))
    return value.cast(dtype)


def canonical_text(value: Column, dtype: T.DataType) -> Column:
    """Stable text of a typed value: decimals keep their scale, timestamps
    print as ``yyyy-MM-dd HH:mm:ss``, booleans as true/false, bytes as hex."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, TIMESTAMP_PATTERN)
    if isinstance(dtype, T.BinaryType):
        return F.hex(value)
    return value.cast("string")


_MYSQL_TYPES = {
    # MySQL column type names and the Spark type each is replicated as.
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "mediumint": T.IntegerType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "char": T.StringType(),
    "varchar": T.StringType(),
    "text": T.StringType(),
    "tinytext": T.StringType(),
    "mediumtext": T.StringType(),
    "longtext": T.StringType(),
    "datetime": T.TimestampType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "blob": T.BinaryType(),
    "tinyblob": T.BinaryType(),
    "mediumblob": T.BinaryType(),
    "longblob": T.BinaryType(),
    "binary": T.BinaryType(),
    "varbinary": T.BinaryType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
}


def spark_type_of_mysql(mysql_type: str) -> T.DataType:
    """Spark type for a MySQL column type such as ``decimal(16,2)``."""
    text = mysql_type.strip().lower()
    base = text.split("(")[0].split(" ")[0]
    args = text[len(base):].strip()
    if base in ("decimal", "numeric"):
        inner = args[args.find("(") + 1: args.find(")")] if "(" in args else "10,0"
        parts = [p.strip() for p in inner.split(",")]
        precision = int(parts[0])
        scale = int(parts[1]) if len(parts) > 1 else 0
        return T.DecimalType(precision, scale)
    if base == "bit":
        return T.BooleanType() if args.startswith("(1)") or not args else T.LongType()
    return _MYSQL_TYPES.get(base, T.StringType())
