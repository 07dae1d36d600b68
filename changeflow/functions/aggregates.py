"""Aggregate functions registered for SQL callers."""

import pandas as pd
from pyspark.sql import functions as F


@F.pandas_udf("double")
def long_average(values: pd.Series) -> float:
    """Mean of the non-null values read as longs; NaN when there are none."""
    kept = values.dropna()
    return float(kept.astype("int64").mean()) if len(kept) else float("nan")
