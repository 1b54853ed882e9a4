"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import ensure_lineage_checkpoints


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node reachable, for each node that isn't its own root.

    links: `a`, `b`, in any order, repeats and loops included. Nodes are linked to
    the smallest neighbour of each of their neighbours, first among larger nodes and
    then among smaller ones, until only stars are left: a number of steps that grows
    with the logarithm of the longest path. Neighbours are never gathered in one place.
    """
    ensure_lineage_checkpoints(links.sparkSession)
    links, before = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*").where("a != b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
