import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from botsieve.operators import graphs, joins, similarity
from botsieve.operators.graphs import (
    bipartite_core,
    connected_components,
    propagate_priors,
)
from botsieve.operators.similarity import (
    SimilarityThresholds,
    find_similar_groups,
    find_similar_pairs,
)
from botsieve.session import default_settings
from tests.support.rows import to_spark, collect_sorted_tuples
from tests.support.shuffles import measure_shuffled_rows


def expected_components(pairs):
    components = {}
    for src, dst in pairs:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(members)) for node, members in components.items())


def random_sets(rng):
    """Generate families of overlapping sets of widely varying sizes, with a few frequent items."""
    sets = []
    for family, universe_size in enumerate([4, 6, 12, 30, 80, 250, 900]):
        for _ in range(18):
            size = rng.randint(1, universe_size // rng.choice([1, 2, 4]))
            items = {
                family * 1000 + item for item in rng.sample(range(universe_size), size)
            }
            sets.append(items | set(rng.sample([-1, -2, -3, -4], rng.randint(0, 3))))
    return dict(enumerate(sets))


def make_owner_items_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return to_spark(spark, "owner INT, item INT", rows)


@pytest.mark.parametrize(
    "likeness", [SimilarityThresholds(), SimilarityThresholds(5, Fraction(2, 5))]
)
@pytest.mark.parametrize("crowd", [2, 64])
def test_similarity_join_matches_brute_force(spark, monkeypatch, likeness, crowd):
    monkeypatch.setattr(similarity, "_CROWD", crowd)
    monkeypatch.setattr(similarity, "_TILE", crowd)
    sets = random_sets(random.Random(crowd))
    expected = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(likeness.min_shared, likeness.min_similarity * len(sets[a] | sets[b]))
    }
    owner_items_df = make_owner_items_df(spark, sets)
    pairs = collect_sorted_tuples(
        find_similar_pairs(owner_items_df, likeness), "small", "large", "shared"
    )
    assert sorted(
        ((min(a, b), max(a, b)), overlap) for a, b, overlap in pairs
    ) == sorted(expected.items())
    assert collect_sorted_tuples(
        find_similar_groups(owner_items_df, likeness), "node", "component"
    ) == expected_components(expected)


def test_small_and_large_sets_produce_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_MOST_LISTED", 100)
    monkeypatch.setattr(similarity, "_CELL", 2)
    sets = random_sets(random.Random(7))
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= max(3, Fraction(len(sets[a] | sets[b]), 5))
    ]
    pairs_df = find_similar_pairs(
        make_owner_items_df(spark, sets), SimilarityThresholds()
    )
    actual = collect_sorted_tuples(pairs_df, "small", "large", "shared")
    assert (
        sorted((min(a, b), max(a, b), overlap) for a, b, overlap in actual) == expected
    )


def test_clique_shuffles_fewer_rows_than_output_pairs(spark):
    clique_df = spark.range(600 * 5).selectExpr("id div 5 AS owner", "id % 5 AS item")
    pair_count, shuffled_rows = measure_shuffled_rows(
        spark, lambda: find_similar_pairs(clique_df, SimilarityThresholds()).count()
    )
    assert pair_count == 600 * 599 // 2
    assert shuffled_rows < pair_count / 2


def test_grouping_small_cliques_shuffles_few_rows_per_edge(spark):
    cliques_df = spark.range(600 * 10).selectExpr(
        "id div 10 AS owner", "id div 600 * 10 + id % 10 item"
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups, shuffled_rows = measure_shuffled_rows(
            spark,
            lambda: collect_sorted_tuples(
                find_similar_groups(cliques_df, SimilarityThresholds()),
                "node",
                "component",
            ),
        )
    assert groups == [(owner, owner - owner % 60) for owner in range(600)]
    assert shuffled_rows < 8 * (600 * 59 // 2)


def test_items_common_to_all_sets_yield_no_signatures(spark):
    sets = {owner: {-1, -2, owner // 2} for owner in range(2000)}
    shared_items_df = similarity._filter_shared_items(
        make_owner_items_df(spark, sets), SimilarityThresholds()
    )
    assert set(
        collect_sorted_tuples(
            similarity._build_signatures(shared_items_df, SimilarityThresholds()),
            "holders",
        )
    ) == {(2,)}


def test_large_group_below_similarity_threshold_yields_no_candidates(spark):
    item_expr = "if(id % 100 < 28, id % 100, id) AS item"
    owner_items_df = spark.range(5000 * 100).selectExpr(
        "id div 100 AS owner", item_expr
    )
    shared_items_df = similarity._filter_shared_items(
        owner_items_df, SimilarityThresholds()
    )
    assert similarity._build_signatures(
        shared_items_df, SimilarityThresholds()
    ).isEmpty()


def test_connected_components_with_high_degree_node(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_BUSY_DEGREE", 10)
    pairs = [(25, node) for node in range(50) if node != 25]
    components_df = connected_components(
        to_spark(spark, "a INT, b INT", pairs), "a", "b"
    )
    assert collect_sorted_tuples(
        components_df, "node", "component"
    ) == expected_components(pairs)


def test_connected_components_with_long_chains(spark):
    nodes = random.Random(5).sample(range(400), 400)
    pairs = [*pairwise(nodes[:300]), *pairwise(nodes[300:])]
    edges_df = to_spark(spark, "a INT, b INT", [*pairs, *pairs[:5], (999, 999)])
    assert collect_sorted_tuples(
        connected_components(edges_df, "a", "b"), "node", "component"
    ) == expected_components(pairs)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_bipartite_core_prunes_chain_and_keeps_core(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    core = [(owner, item) for owner in range(3) for item in range(3)]
    chain = [(owner, owner + step) for owner in range(10, 22) for step in range(3)]
    edges_df = to_spark(spark, "owner INT, item INT", core + chain)
    assert (
        collect_sorted_tuples(
            bipartite_core(edges_df, "owner", "item", 3), "owner", "item"
        )
        == core
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 100])
def test_propagation_with_and_without_broadcast(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [("bot", 1, 1.0), ("peer", 1, 0.0), ("stranger", 2, 0.0)]
    edges_df = to_spark(spark, "ip STRING, hub INT, prior DOUBLE", rows)
    scores_df = propagate_priors(edges_df, "ip", "hub", iterations=2, prior_weight=0.5)
    assert collect_sorted_tuples(scores_df, "ip", "score") == [
        ("bot", 0.75),
        ("peer", 0.25),
        ("stranger", 0.0),
    ]
