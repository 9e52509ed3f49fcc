"""Graph algorithms implemented as iterative joins, without collecting any node's adjacency list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.workspace import cached, checkpoint, materialize, scratch_folder

EDGES_PER_SALT_BUCKET = 50_000


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute PageRank over (source, target) edges and return (node, score, edges_out, edges_in).

    Duplicate edges add weight. Dangling nodes distribute their score evenly across all nodes.

    Edges are partitioned once and never reshuffled. The edges of a node with high out-degree are
    salted across several buckets (the `lane` column), and each iteration replicates the node's
    score to all of its buckets.
    """
    edge_counts = materialize(
        edges.groupBy(col("source").alias("node"), "target").count()
    )
    nodes = materialize(_compute_degrees(edge_counts, links_per_lane))
    num_nodes = max(nodes.count(), 1)

    # A score is `received` (incoming contributions) plus `base_score` (uniform teleport and dangling mass).
    scores = nodes.select("node", "lanes", lit(0.0).alias("received"))
    base_score = 1 / num_nodes
    salt_buckets = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    agg_exprs = [
        F.max("lanes").alias("lanes"),
        F.sum(col("score") * col("share")).alias("received"),
    ]
    with cached(
        _compute_transition_weights(edge_counts, nodes, damping).repartition(
            "node", "lane"
        )
    ) as weights:
        for _ in range(iterations):
            salted_scores = scores.select(
                "node", salt_buckets, (col("received") + base_score).alias("score")
            )
            contributions = weights.join(
                salted_scores.hint("shuffle_hash"), ["node", "lane"]
            )
            received = contributions.groupBy(col("target").alias("node")).agg(
                *agg_exprs
            )
            observation = Observation()
            scores = checkpoint(
                received.observe(observation, F.sum("received").alias("received"))
            )
            base_score = (1 - (observation.get["received"] or 0.0)) / num_nodes
    ranked = nodes.join(scores.hint("merge"), "node")
    return ranked.select(
        "node", (col("received") + base_score).alias("score"), "edges_out", "edges_in"
    )


def _compute_degrees(edge_counts: DataFrame, links_per_lane: int) -> DataFrame:
    endpoints = edge_counts.select(
        "count", posexplode(array("node", "target")).alias("side", "node")
    )
    is_outgoing = col("side") == 0
    return endpoints.groupBy("node").agg(
        F.sum(when(is_outgoing, col("count")).otherwise(0)).alias("edges_out"),
        F.sum(when(is_outgoing, 0).otherwise(col("count"))).alias("edges_in"),
        (floor(count_if(is_outgoing) / links_per_lane) + 1).alias("lanes"),
    )


def _compute_transition_weights(
    edge_counts: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return each edge with its salt bucket and damped transition weight.

    Each node also gets a zero-weight self-loop, which keeps nodes without incoming edges in the
    scores and carries their salt bucket count between iterations.
    """
    weighted_edges = skew_join(edge_counts, nodes, ["node"]).select(
        "node",
        pmod(xxhash64("target"), col("lanes")).alias("lane"),
        "target",
        (damping * col("count") / col("edges_out")).alias("share"),
        lit(None).alias("lanes"),
    )
    self_loops = nodes.withColumns(
        {"lane": lit(0), "target": col("node"), "share": lit(0.0)}
    )
    return weighted_edges.unionByName(self_loops.select(weighted_edges.columns))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (source, target) edges.

    Each component is identified by its minimum node. Self-loops and edges with a null endpoint are
    ignored. Large-star and small-star steps alternate until every component is a star, which takes
    O(log^2 n) steps regardless of graph diameter (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014).
    """
    oriented = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with scratch_folder(edges.sparkSession) as scratch:
        current_edges = materialize(oriented.distinct(), scratch)
        while not _is_star_forest(current_edges):
            current_edges = materialize(
                _small_star(_large_star(current_edges)), scratch
            )
        leaves = materialize(
            current_edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
        )
    roots = leaves.select(col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the `high` endpoint of every edge has degree 1.

    This check costs one shuffle, whereas another iteration costs several.
    """
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    is_inner = bool_or(col("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("high").alias(name)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if smaller."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), ["high"])
    high = when(col("low") != col("least"), col("low")).otherwise(col("high"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()
