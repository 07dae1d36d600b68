"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node ``a`` of the edges (a, b): ``node`` and ``component``, its least reachable node.

    Each round points all neighbours of a node at the least of them, first the
    greater neighbours and then the smaller ones, until every component is a
    star around its least node.  The number of rounds grows with the logarithm
    of the number of nodes.  Null nodes and self-links are ignored.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    state = fingerprint(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.where("a > b").union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        before, state = state, fingerprint(links)
        if state == before:
            break
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def fingerprint(links: DataFrame) -> tuple:
    """One value for the whole set of links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
