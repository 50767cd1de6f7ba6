"""The product co-purchase graph: connected components and a random-walk
centrality.

Nodes are products found in at least one basket. Two products are linked with
weight w(a, b) = receipts holding both. Both algorithms iterate with
DataFrames: each round is a join of the edge list with the current node
values and an aggregate per node, written to the shared working folder, so a
lost executor never recomputes earlier rounds and plans stay small.

The centrality stores its edges by the node they lead to. A round then sends the
nodes' values to the edges and moves one row per node, never the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.operators.baskets import materialized_items, pair_support
from varejo.session import ensure_checkpoint_dir, new_run_dir

COMPONENT_MIN_SHARED = 5
DAMPING = 0.85
TOLERANCE = 1e-11
MAX_ROUNDS = 300
CHECK_EVERY = 5
#: The most nodes whose values are broadcast to the edges: about half a GB.
BROADCAST_NODES = 8_000_000


def nodes(items: DataFrame) -> DataFrame:
    return items.select(F.col("item").alias("id")).distinct()


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair as an edge from a to b and one from b to a; ``pairs`` is computed once."""
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                   F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return pairs.select(F.inline(ends), "suporte")


def connected_components(node_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, componente): the smallest id reachable from each node, found by
    propagating the minimum label along edges until no label changes."""
    spark = node_ids.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select("src", "dst").checkpoint()
    labels = node_ids.select("id", F.col("id").alias("comp")).checkpoint()
    while True:
        offered = (links.join(labels, links["src"] == labels["id"])
                   .select(F.col("dst").alias("id"), F.col("comp").alias("offer")))
        best = offered.groupBy("id").agg(F.min("offer").alias("offer"))
        updated = (labels.join(best, "id", "left")
                   .select("id", F.least("comp", F.coalesce("offer", "comp")).alias("comp"),
                           F.coalesce(F.col("offer") < F.col("comp"), F.lit(False)).alias("moved"))
                   .checkpoint())
        labels = updated.select("id", "comp")
        if not updated.where(F.col("moved")).limit(1).count():
            break
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, "comp").select("id", F.col("comp").alias("componente"), "tamanho")


def copurchase_components(lines: DataFrame, min_shared: int = COMPONENT_MIN_SHARED) -> DataFrame:
    """Each product's component in the graph linking products that share at
    least ``min_shared`` receipts, and the component's size."""
    items = materialized_items(lines)
    comps = connected_components(nodes(items), both_directions(pair_support(items, min_shared)))
    return comps.select(F.col("id").alias("cod_id_produto"), "componente", "tamanho")


def weighted_pagerank(node_ids: DataFrame, edges: DataFrame, damping: float = DAMPING,
                      tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Scores s with s(b) = (1-d)/N + d * (sum_a s(a) w(a,b)/W(a) + D/N),
    where W(a) is the total weight at a and D the score held by nodes without
    edges; iterated until the L1 change between rounds falls below
    ``tolerance``.

    Nodes without edges receive no inflow, so each round their score is just
    the base term and D follows a scalar recurrence kept on the driver. The change
    between rounds is measured every ``CHECK_EVERY`` rounds.
    """
    spark = node_ids.sparkSession
    folder = new_run_dir(spark, "centralidade")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Sorted, the ends of the edges take little room, and a task adds up whole nodes.
    links = stored(edges.select("src", "dst", "suporte").repartition("dst").sortWithinPartitions("dst", "src"), "arestas")
    weights = links.groupBy("src").agg(F.sum("suporte").alias("W"))
    everyone = stored(node_ids.select("id").join(weights, F.col("id") == F.col("src"), "left").select("id", "W"), "nos")
    n, linked = everyone.agg(F.count(F.lit(1)), F.count("W")).first()
    if n == 0:
        return node_ids.select("id", F.lit(None).cast("double").alias("score"))
    isolated = n - linked
    scores = everyone.select("id", "W", F.lit(1.0 / n).alias("score"))
    dangling_mass = isolated / n
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        given = scores.where(F.col("W").isNotNull()).select(F.col("id").alias("src"), (F.col("score") / F.col("W")).alias("part"))
        inflow = (links.join(F.broadcast(given) if linked <= BROADCAST_NODES else given, "src")
                  .groupBy("dst").agg(F.sum(F.col("part") * F.col("suporte")).alias("inflow")))
        new = stored(everyone.join(inflow, everyone["id"] == inflow["dst"], "left")
                     .select("id", "W", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")),
                     f"rodada={round_no}")
        dangling_mass = isolated * base
        if round_no % CHECK_EVERY == 0 or round_no == max_rounds:
            delta = (new.join(scores.select("id", F.col("score").alias("old")), "id")
                     .agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0])
            if delta < tolerance:
                return new.select("id", "score")
        scores = new
    return scores.select("id", "score")


def product_copurchase_rank(lines: DataFrame) -> DataFrame:
    """Random-walk centrality of each product over the weighted co-purchase
    graph (all pairs that share a receipt)."""
    items = materialized_items(lines)
    ranks = weighted_pagerank(nodes(items), both_directions(pair_support(items, 1)))
    return ranks.select(F.col("id").alias("cod_id_produto"), "score")
