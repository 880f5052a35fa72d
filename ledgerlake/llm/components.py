"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the undirected ``a``-``b`` links.

    ``root`` is the smallest node of the component.  Links are rewired to
    smaller and smaller neighbours in turns until every component is a star; the
    number of turns grows with the logarithm of the component size.  Each turn is
    written to shared storage, so a lost executor repeats one turn at most.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        location = new_location(spark, "components")
        df.write.parquet(location)
        return spark.read.parquet(location)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # Every link points from its larger end a to its smaller end b.
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of each node move to the smallest node around it.
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours of each node, and the node itself, move to the smallest one.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        links = stored(small.filter("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
