"""changeflow: change-data-capture replication and streaming analytics on Spark.

The library loads table snapshots, applies database change logs to keyed and
wide-column tables, audits schema changes, reconciles replicas with their
sources, and computes windowed and running aggregates.  Every job is a plain
function over DataFrames, so the same code serves batch runs and the
micro-batches of Structured Streaming.
"""

__version__ = "0.1.0"
