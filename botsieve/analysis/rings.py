"""Reports on coordinated activity across IPs. All reports take complete events.

A *slot* is a (category, second) pair. An IP's slot set contains the slots in which it clicked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import floor_step
from botsieve.functions.rules import is_click
from botsieve.operators.graphs import bipartite_core, propagate_priors
from botsieve.operators.joins import skew_aware_join
from botsieve.operators.similarity import (
    SimilarityThresholds,
    find_similar_groups,
    find_similar_pairs,
)
from botsieve.workspace import materialize

DEFAULT_SIMILARITY = SimilarityThresholds()


def find_synchronized_pairs(
    events: DataFrame, thresholds: SimilarityThresholds = DEFAULT_SIMILARITY
) -> DataFrame:
    """Find all pairs of IPs whose slot sets meet the similarity thresholds."""
    return find_similar_pairs(_build_address_slots(events), thresholds).select(
        F.least("small", "large").alias("ip_a"),
        F.greatest("small", "large").alias("ip_b"),
        F.col("shared").alias("shared_slots"),
        "similarity",
    )


def find_synchronized_groups(
    events: DataFrame, thresholds: SimilarityThresholds = DEFAULT_SIMILARITY
) -> DataFrame:
    """Find connected components of IPs with similar slot sets, each labelled by its smallest IP."""
    members = find_similar_groups(_build_address_slots(events), thresholds).toDF(
        "ip", "group_ip"
    )
    sizes = members.groupBy("group_ip").agg(F.count("*").alias("group_size"))
    members_with_size = skew_aware_join(
        members, materialize(sizes, "group-sizes"), ["group_ip"], busyness="group_size"
    )
    return members_with_size.select("ip", "group_ip", "group_size")


def find_k_core_addresses(events: DataFrame, min_degree: int = 3) -> DataFrame:
    """Find the IPs in the k-core of the bipartite IP-slot graph, where k is ``min_degree``."""
    edges = _build_address_slots(events)
    core = bipartite_core(edges, "item", "owner", min_degree)
    return (
        core.groupBy("owner")
        .agg(F.count("*").alias("core_slots"))
        .join(edges.groupBy("owner").agg(F.count("*").alias("all_slots")), "owner")
        .withColumnRenamed("owner", "ip")
    )


def propagate_bot_scores(
    events: DataFrame,
    labels: DataFrame,
    iterations: int = 10,
    prior_weight: float = 0.15,
) -> DataFrame:
    """Score each IP with clicks from 0 to 1 by propagating bot labels over the IP-category graph."""
    known_bots = labels.filter("is_bot").select("ip", F.lit(1.0).alias("prior"))
    clicked_categories = (
        events.filter(is_click()).select("ip", "category_id").distinct()
    )
    edges = materialize(
        clicked_categories.join(known_bots, "ip", "left").fillna(0.0, "prior"),
        "targets",
    )
    scores = propagate_priors(edges, "ip", "category_id", iterations, prior_weight)
    return scores.select("ip", (F.col("prior") == 1).alias("known_bot"), "score")


def _build_address_slots(events: DataFrame) -> DataFrame:
    second = floor_step("ts", 1).alias("second")
    ip_slots = events.filter(is_click()).select("ip", "category_id", second).distinct()
    slot_id = F.concat_ws(
        "@", F.col("second").cast("string"), F.col("category_id").cast("string")
    )
    return materialize(
        ip_slots.select(F.col("ip").alias("owner"), slot_id.alias("item")), "slots"
    )
