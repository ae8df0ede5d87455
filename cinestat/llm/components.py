"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; the root is its component's smallest node.

    ``links`` has the columns ``a, b`` of one orderable type. Each round first
    links the larger neighbours of every node to its smallest neighbour, then
    does the same for the smaller ones, until every node hangs on its root. The
    number of rounds grows with the logarithm of the longest chain. Minima are
    combined before the shuffle, so a node with very many links is no burden.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            break
        state = mark
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
