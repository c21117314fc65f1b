"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.session import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node with a link to another node.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each
    step links the neighbours of a node to the smallest of them, through a
    minimum per node and a join, so no neighbour list is ever gathered.  Each
    round is cut off by a checkpoint.
    """
    def marked(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = materialized(df.distinct())
        return df, df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # every link points from the larger node to the smaller one
    down, mark = marked(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b"))
        down, now = marked(small.where("a != b"))
        if now == mark:
            return down.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                down.select("b", "b").distinct())
        mark = now
