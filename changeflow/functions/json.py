"""Reading a text as exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_object(text: Column, schema: T.DataType) -> Column:
    """The text read as ``schema`` (a struct or map), or null unless it is one whole JSON object.

    The text is read as the first of two elements of an array.  An object cut
    short, or with anything behind it, then breaks the array or its length.
    Repeated names are allowed (the last one counts), and there is no limit on
    the length of a value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",{}]"))
    parsed = F.from_json(wrapped, T.ArrayType(schema), {"maxStringLen": str(2**31 - 1)})
    return F.transform(F.array(parsed), lambda pair: F.when(F.size(pair) == 2, F.get(pair, F.lit(0))))[0]


def with_parsed(rows: DataFrame, parsed: Column, name: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of the rows, and ``parsed``, read once for each row.

    Filters on the fields of a plain column are moved below it, and then parse
    the text again for every condition.  They stay above a generated column.
    """
    return rows.select(*keep, F.explode(F.array(parsed)).alias(name))
