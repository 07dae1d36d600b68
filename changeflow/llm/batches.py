"""Running a function over the text column of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_texts(
    frame: DataFrame,
    text: str,
    function: Callable[[pa.Array], list[pa.Array]],
    added: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Append the columns that ``function`` computes from a batch of texts.

    ``function`` gets the text column of one Arrow batch and returns one array
    for each column of the ``added`` schema.  The rows keep their order and
    number.  ``keep`` names the columns to carry along (default: all); one that
    has the name of an added column gives way to it.
    """
    fresh = _parse_datatype_string(added)
    names = {field.name for field in fresh}
    kept = [field for field in frame.schema if (keep is None or field.name in keep) and field.name not in names]
    schema = StructType([*kept, *fresh])
    carried = [field.name for field in kept]
    needed = list(dict.fromkeys([*carried, text]))
    types = list(to_arrow_schema(fresh).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                array if array.type == kind else array.cast(kind)
                for array, kind in zip(function(batch.column(text)), types, strict=True)
            ]
            arrays = [*(batch.column(name) for name in carried), *results]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return frame.select(*[f"`{name}`" for name in needed]).mapInArrow(run, schema)


def keeping_columns(frame: DataFrame, added: list[str], function: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a function that adds the ``added`` columns, and return the frame's own columns only.

    Own columns with these names are set aside meanwhile, so they keep their values.
    """
    aside = {name: f"_own_{name}" for name in frame.columns if name in added}
    result = function(frame.withColumnsRenamed(aside))
    return result.select(*[F.col(f"`{aside.get(name, name)}`").alias(name) for name in frame.columns])
