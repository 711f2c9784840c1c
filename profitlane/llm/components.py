"""Connected components of a graph held as a table of links.

Alternates two steps until nothing changes: every node links its larger neighbours to
the smallest one it knows (large star), then its smaller ones (small star). Links stay
in tables, the number of rounds grows with the logarithm of the graph, and a node with
very many links is split by the skew handling of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), both integers.

    The component is its smallest node. Direction, repeats and loops don't matter; a node
    that only links to itself is left out, as are links with a missing end.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = stored(down.distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "large-star")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        large = stored(large.distinct(), "large-links")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "small-star")
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = stored(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = now
