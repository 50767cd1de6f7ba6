"""Connected components of a graph of links, by stars.

Each round points the neighbours of every node at the smallest node among them,
first the larger neighbours and then the smaller ones, until every component is a
star around its smallest node. The number of rounds grows with the logarithm of the
longest chain, and no node's neighbours are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the component's
    smallest node. Repeated links and links of a node to itself are allowed."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        # Larger neighbours point at the smallest neighbour.
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct())
        # A node and its smaller neighbours point at the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(edges, "stars")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
