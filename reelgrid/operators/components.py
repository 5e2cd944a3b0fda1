"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.sources.catalog import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it reaches. `links` holds (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones. Paths shrink by half and
    more per round, and all links of a node are never in one task at once. Each round is
    written to the shared checkpoint folder. The smallest node of a component may have no row.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("to")).withColumnRenamed("high", "node")
        larger = edges.join(least, edges["low"] == least["node"]).select("high", F.col("to").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("to"))
        smaller = larger.join(least, "high").where("low <> to").select(F.col("low").alias("high"), F.col("to").alias("low"))
        edges = smaller.union(least.select("high", "to")).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
