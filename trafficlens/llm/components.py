"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.disk import scratch_tables


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that it is connected with.

    Alternates two steps until nothing changes: larger neighbours, then smaller
    ones, move to a node's smallest neighbour.  The number of rounds grows with
    the logarithm of the longest path.  The smallest neighbours are written
    before the join, so Spark can split a node with very many links.

    Every round ends in a stored table, whose size Spark reads from its files.  A
    checkpoint keeps the estimate of its plan, and a join multiplies those of its
    sides: over the rounds it would become a number of many megabytes in the driver.
    """
    with scratch_tables(links.sparkSession, "components") as store:
        links = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        before = None
        while (now := _fingerprint(links)) != before:
            before = now
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
            links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
            links = links.checkpoint()
            least = links.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
            moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            links = store(moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()).checkpoint()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
