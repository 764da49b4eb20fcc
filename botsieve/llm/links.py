"""Aggregate matching pairs (links) into counts and duplicate clusters without emitting the pairs.

Exact duplicates are collapsed beforehand into one *node*, identified by their minimum id.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.frames import get_sql_type
from botsieve.operators.graphs import connected_components
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize


def link_summary_schema(nodes: DataFrame) -> str:
    return f"node {get_sql_type(nodes, 'node')}, root {get_sql_type(nodes, 'node')}, links long"


def summarize_links(
    tile: pa.Table, link_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Reduce batches of links between rows ``left[i]`` and ``right[i]`` to one row per linked node.

    ``links`` is the total ``copies`` of the node's neighbours, and ``root`` is the union-find root
    of its connected component within the tile.
    """
    copies = tile["copies"].to_numpy()
    num_rows = len(tile)
    link_counts = np.zeros(num_rows)
    root = np.arange(num_rows, dtype=np.int32)
    for left, right in link_batches:
        link_counts += np.bincount(left, copies[right], num_rows) + np.bincount(
            right, copies[left], num_rows
        )
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": tile["node"].take(linked_rows),
            "root": tile["node"].take(root[linked_rows]),
            "links": link_counts[linked_rows].astype(np.int64),
        }
    )


def assign_duplicate_classes(
    members: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return ``id, n_links, class_id`` for each row of ``members``.

    ``members`` (``id, digest``) is joined to ``nodes`` (``digest, node, copies``) on the digest.
    Unmatched members have no links. For correct counts, each link must be in exactly one summary.
    """
    summaries = materialize(summaries, "link-summaries")
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        connected_components(summaries, "node", "root"), "node"
    )
    classes = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("class_id"),
    )
    classes = materialize(classes.filter(F.col("n_links") > 0), "classes")
    return skew_aware_join(
        members.select("id", "digest"), classes, ["digest"], "left", "copies"
    ).select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
