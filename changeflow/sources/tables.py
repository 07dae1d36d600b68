"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.session import prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` as a stream; it may be one Parquet file or a folder of them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    reader = spark.readStream.schema(schema)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
