"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.sources.sinks import written


def _state(links: DataFrame) -> tuple:
    sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    return tuple(sums.first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node reachable.

    Alternates two rewrites until nothing changes: larger neighbours move to
    a node's smallest neighbour, then smaller ones do.  Each keeps the
    components and leaves no more links than before, and long chains shrink
    in a logarithmic number of rounds.  A node's neighbours are only
    aggregated and joined, never collected.  Self-links add their node.
    """
    own = links.where("a = b").select("a", "b")
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.union(lowest).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("a"), "b").union(links).union(own)
    return roots.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
