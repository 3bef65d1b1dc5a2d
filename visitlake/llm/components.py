"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.scratch import Scratch


def connected_components(links: DataFrame, work: Scratch) -> DataFrame:
    """The smallest node reachable from each linked node: node, label.

    ``links`` has the columns a and b.  Every pass hangs each node's larger
    neighbours, then its smaller ones, onto the smallest neighbour it knows,
    until all links lead straight to the smallest node.  The number of passes
    grows with the logarithm of the longest chain.  Nodes are only aggregated
    by minimum, so a node with very many links is no burden to one task.
    """
    edges = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        after = work.save(small.distinct(), "edges")
        work.drop(edges)
        edges = after
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.unionAll(edges.select("b", "b")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
