"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import work_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``component``.

    ``links`` has two columns of nodes. Every round ties the neighbours of a
    node to the smallest of them, first the larger ones and then the others,
    until the links form stars. So a chain halves each round and a node with
    very many links costs one row for each. Rounds are written to the
    checkpoint folder. A node that is linked only to itself has no row.
    """
    work_root(links.sparkSession)
    edges = links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        stars = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Now a > b in every row: tie a's smaller neighbours and a itself to the smallest.
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        edges = stars.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                                                F.struct("a", F.col("least").alias("b")))).alias("e")) \
            .select("e.*").filter("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        state = now
