"""Iterative graph algorithms using joins and aggregations, materialized to truncate lineage."""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import fits_broadcast, skew_aware_join, measure_size_bytes
from botsieve.sinks.tables import SnapshotTable
from botsieve.workspace import cached, materialize, new_scratch_path

# Above this degree, a skew-aware join that avoids shuffling the node's edges is worth its cost.
_BUSY_DEGREE = 100_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component`` (minimum node ID).

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never grows, and the number of iterations is logarithmic in
    the path length.
    """
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    checkpoint = SnapshotTable(
        edges.sparkSession, new_scratch_path(edges.sparkSession, "components")
    )
    links = checkpoint.replace(links.distinct())
    while max_degree := _max_degree_until_converged(links):
        join_fn = _skewed_join if max_degree > _BUSY_DEGREE else DataFrame.join
        links = checkpoint.replace(_small_star(_large_star(links, join_fn), join_fn))
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.unionByName(leaves.withColumn("node", F.col("component")).distinct())


def bipartite_core(
    edges: DataFrame, left_col: str, right_col: str, min_degree: int
) -> DataFrame:
    """Return the k-core: the largest subset of distinct edges with all degrees >= ``min_degree``.

    Low-degree nodes are pruned from each side in turn. The first rounds remove the most nodes, so
    they rewrite the edge table. Later rounds only track the degrees of the remaining nodes,
    decrementing them as their neighbours are pruned.
    """
    for side in (left_col, right_col):
        eligible_nodes = (
            edges.groupBy(side).count().filter(F.col("count") >= min_degree)
        )
        filtered_edges = skew_aware_join(
            edges, materialize(eligible_nodes, "degrees"), [side], "left_semi", "count"
        )
        edges = materialize(filtered_edges, "core")

    spark, degree = edges.sparkSession, F.col("count")
    tables = {
        side: SnapshotTable(spark, new_scratch_path(spark, "core"))
        for side in (left_col, right_col)
    }
    degrees = {
        side: table.replace(edges.groupBy(side).count())
        for side, table in tables.items()
    }
    # Every right node now meets min_degree, and only pruning the left side can change that.
    for side, other_side in cycle([(left_col, right_col), (right_col, left_col)]):
        pruned_nodes = degrees[side].filter(degree < min_degree)
        if pruned_nodes.isEmpty():
            break
        degrees[side] = degrees[side].filter(degree >= min_degree)
        decrements = skew_aware_join(edges, pruned_nodes, [side], "left_semi").select(
            other_side, F.lit(-1)
        )
        new_degrees = (
            degrees[other_side]
            .union(decrements)
            .groupBy(other_side)
            .agg(F.sum(degree).alias("count"))
        )
        degrees[other_side] = tables[other_side].replace(new_degrees.filter(degree > 0))
    for side, core_nodes in degrees.items():
        edges = skew_aware_join(edges, core_nodes, [side], "left_semi", "count")
    return edges


def propagate_priors(
    edges: DataFrame, node: str, hub: str, iterations: int, prior_weight: float
) -> DataFrame:
    """Propagate each node's ``prior`` through shared hubs and return its ``score``.

    In each iteration, a hub's score is the mean of its nodes' scores, and a node's score is a
    weighted average of its prior and its hubs' mean score. ``edges`` must be distinct and cheap to
    rescan.
    """
    can_broadcast_hubs = fits_broadcast(
        measure_size_bytes(edges.select(hub).distinct())
    )
    if can_broadcast_hubs:
        # A node's degree is bounded by the number of hubs, so it is safe to partition by node once.
        # After that, only hub scores are sent over the network.
        edges = edges.repartition(node).sortWithinPartitions(node)
    weighted_score = prior_weight * F.col("prior") + (1 - prior_weight) * F.avg(
        "hub_score"
    )
    with cached(edges):
        scores = edges.select(node, "prior", F.col("prior").alias("score")).distinct()
        for _ in range(iterations):
            hub_scores = (
                edges.select(node, hub)
                .join(scores.hint("shuffle_hash"), node)
                .groupBy(hub)
                .agg(F.avg("score").alias("hub_score"), F.count("*").alias("degree"))
            )
            if can_broadcast_hubs:
                scored_edges = edges.join(F.broadcast(hub_scores), hub)
            else:
                scored_edges = skew_aware_join(
                    edges, materialize(hub_scores, "hubs"), [hub], busyness="degree"
                )
            scores = scored_edges.groupBy(node, "prior").agg(
                weighted_score.alias("score")
            )
        return materialize(scores, "propagation")


def _large_star(links: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    least = links.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_fn(links, least, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(links: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_fn(links, least, ["high"], "inner")
    return joined.select(high, "least").toDF("high", "low").distinct()


def _skewed_join(
    links: DataFrame, least: DataFrame, on: list[str], how: str
) -> DataFrame:
    return skew_aware_join(
        materialize(links, "links"), materialize(least, "least"), on, how
    )


def _max_degree_until_converged(links: DataFrame) -> int:
    """Return the maximum degree, or 0 once every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lower"), F.count("*").alias("degree")
    )
    not_converged = F.bool_or((F.col("lower") > 0) & (F.col("degree") > 1))
    return degrees.agg(F.when(not_converged, F.max("degree")).otherwise(0)).first()[0]
