"""Iterative algorithms on the product graph. Each iteration is materialized to truncate lineage."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastemap.functions.vectors import vector_mean
from tastemap.model import Model
from tastemap.operators.skew import KeySalter, skew_aware_join
from tastemap.sources.scratch import materialize

_EDGES_PER_TASK = 1_000_000


def find_mutual_links(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return one undirected edge (``a``, ``b``) per pair that occurs in both directions. ``pairs`` must be distinct."""
    edge_counts = pairs.groupBy(
        F.least(source_col, target_col).alias("a"),
        F.greatest(source_col, target_col).alias("b"),
    ).count()
    return edge_counts.where("count = 2").drop("count")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``nodes.id`` with its ``component`` (the smallest id reachable via edges ``a``, ``b``) and its ``size``.

    Uses randomized contraction: every node merges into a randomly ranked neighbour, shrinking the graph by a constant
    factor, so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    while not (edges := materialize(edges)).isEmpty():
        neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, near)")
        leaders = neighbours.groupBy("id").agg(
            F.min_by("near", F.xxhash64(F.lit(len(mappings)), "near")).alias("leader")
        )
        mappings.append(leaders)
        for endpoint in "ab":
            edges = skew_aware_join(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        contracted_edges = edges.selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        edges = contracted_edges.where("a != b").distinct()

    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    labels = nodes.selectExpr("id", "id AS leader")
    if mappings:
        labels = materialize(
            reduce(
                lambda acc, mapping: _compose_component_mappings(mapping, acc),
                [*reversed(mappings), labels],
            )
        )
    components = labels.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(labels, components, ["leader"]).drop("leader")


def _compose_component_mappings(
    mapping: DataFrame, next_mapping: DataFrame
) -> DataFrame:
    joined = skew_aware_join(
        mapping, next_mapping.toDF("leader", "next"), ["leader"], "left"
    )
    return joined.selectExpr("id", "coalesce(next, leader) AS leader")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``nodes.id`` over edges (source, target, weight).

    Runs a fixed number of iterations. Scores of dangling nodes are redistributed evenly, so scores always sum to 1.
    """
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.selectExpr("id AS source", "id AS target", "0 AS weight")
    edges = materialize(
        edges.toDF("source", "target", "weight").unionByName(self_loops)
    )
    edge_count, node_count = edges.agg(
        F.count("*"), F.count_if(F.col("weight") == 0)
    ).first()
    if not node_count:
        return nodes.select("id", F.lit(0.0).alias("score"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = skew_aware_join(edges, out_weights, ["source"]).selectExpr(
        "source", "target", "weight / greatest(total, 1) AS share"
    )
    # Partition the edges once so that each iteration shuffles only the scores.
    salter = KeySalter(edges, ["source"])
    transitions = (
        salter.spread(transitions)
        .repartition(math.ceil(edge_count / _EDGES_PER_TASK), *salter.keys)
        .persist()
    )

    scores = out_weights.select("source", F.lit(1 / node_count).alias("score"))
    for _ in range(iterations):
        observation = Observation()
        contributions = transitions.join(salter.copy(scores), salter.keys)
        incoming_scores = contributions.groupBy("target").agg(
            F.expr("sum(share * score) AS received")
        )
        incoming_scores = materialize(
            incoming_scores.observe(observation, F.sum("received").alias("total"))
        )
        base_score = (1 - damping * observation.get["total"]) / node_count
        scores = incoming_scores.select(
            F.col("target").alias("source"),
            (base_score + damping * F.col("received")).alias("score"),
        )
    transitions.unpersist()
    return scores.toDF("id", "score")


def propagate_vectors(cooccurrences: DataFrame, model: Model) -> DataFrame:
    """Propagate vectors breadth-first to products missing from the model, until no new products are reached.

    Each product gets the co-occurrence-weighted mean ``vector`` of its neighbours that have one, in the first iteration
    (``wave``) where any do. Those neighbours must come from the previous iteration, so only that frontier is joined.
    """
    frontier = model.vectors.select("product_id", "vector")
    levels = []
    while True:
        cooccurrences = materialize(
            skew_aware_join(
                cooccurrences,
                frontier.select("product_id"),
                ["product_id"],
                "left_anti",
            )
        )
        neighbours_by_product = skew_aware_join(
            cooccurrences, frontier.toDF("partner_id", "vector"), ["partner_id"]
        ).groupBy("product_id")
        frontier = materialize(
            neighbours_by_product.agg(
                vector_mean("vector", model.settings.size, "meetings").alias("vector")
            )
        )
        levels.append(frontier.withColumn("wave", F.lit(len(levels) + 1)))
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, levels)
