import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from botsieve.llm import jaccard_join, queries
from botsieve.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    documents,
    has_its_extras,
    expected_components,
    random_text,
    words,
)
from tests.support.rows import from_spark, from_table, collect_sorted_tuples


def expected_similar_pairs(rows):
    tokenized = [words(text) if doc_id is not None else [] for doc_id, text in rows]
    shingle_sets = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    inverted_index = defaultdict(list)
    for row_idx, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if 9 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]


def edited(rng, text, num_edits):
    tokens = words(text)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = random_text(rng, 1)
    return " ".join(tokens)


def test_links_and_clusters_match_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for length, copies in [(150, 90), (60, 30), (100, 20), (8000, 3), *[(90, 2)] * 25]:
        original = random_text(rng, length)
        texts += [edited(rng, original, rng.randrange(4)) for _ in range(copies)]
    chain_tokens = words(random_text(rng, 200))
    texts += [" ".join(chain_tokens[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "so short",
        "so\tshort",
        "",
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, "so short")]

    result = cluster_near_duplicates(
        documents(spark, rows), JaccardSettings(block_bytes=20_000)
    )
    expected = expected_components(
        [doc_id for doc_id, _ in rows], expected_similar_pairs(rows)
    )
    assert collect_sorted_tuples(result, "doc_id", "n_links", "class_id") == expected


def test_prunes_unlikely_candidates_before_comparing_text():
    settings = JaccardSettings()
    min_matches = [
        settings.least_agreements(num_hashes) for num_hashes in range(24, 241, 24)
    ]
    signatures = np.random.default_rng(1).integers(0, 256, (3, 240), np.uint8)
    signatures[1, :12], signatures[2, :200] = signatures[0, :12], signatures[0, :200]
    tile = dict.fromkeys(["low_block", "high_block", "block", "copies"], [1] * 3)
    tile |= {
        "node": ["text", "stranger", "copy"],
        "signature": [s.tobytes() for s in signatures],
    }
    candidates = jaccard_join._prune_candidates(pa.table(tile), settings, min_matches)
    assert candidates["node"].to_pylist() == ["copy", "text"]
    assert (
        jaccard_join._prune_candidates(
            pa.table(tile).take([2, 1, 0]), settings, min_matches
        )
        == candidates
    )


def test_pairs_at_threshold_are_rarely_pruned():
    min_matches = [
        JaccardSettings().least_agreements(num_hashes)
        for num_hashes in range(24, 241, 24)
    ]
    match_counts = (
        np.random.default_rng(1).binomial(24, 0.8, (200_000, 10)).cumsum(axis=1)
    )
    assert (match_counts < min_matches).any(axis=1).mean() < 5e-5


def test_rejects_lsh_bands_incompatible_with_threshold():
    with pytest.raises(ValueError, match="miss links"):
        JaccardSettings(threshold=0.5)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(2), 80)
    rows = [
        (3, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (2, "other"),
        (4, None),
        (5, ""),
    ]
    deduped = from_spark(drop_near_duplicates(documents(spark, rows)))
    assert sorted(row["doc_id"] for row in deduped) == [1, 2, 4, 5] and all(
        map(has_its_extras, deduped)
    )


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = random_text(rng, 104)
    suffixes = [random_text(rng, 10) for _ in range(80)]
    texts = [f"{original} {suffix}" for suffix in suffixes]
    # The next four texts each match only one early member of the cluster; the last two match none.
    texts += [f"{text} {random_text(rng, 20)}" for text in texts[:4]]
    texts += [f"{original} {random_text(rng, 30)}" for _ in range(2)]
    rows = list(enumerate(texts))
    comparison_counts = []
    original_compare = jaccard_join._Search.compare

    def counting_compare(search, comparisons_df):
        comparison_counts.append(comparisons_df.count())
        return original_compare(search, comparisons_df)

    monkeypatch.setattr(jaccard_join._Search, "compare", counting_compare)
    settings = JaccardSettings(block_bytes=2000, crowd_blocks=1)
    deduped_df = drop_near_duplicates(documents(spark, rows), settings)
    components = expected_components(range(len(rows)), expected_similar_pairs(rows))
    assert (
        collect_sorted_tuples(deduped_df, "doc_id")
        == sorted({row[2:] for row in components})
        == [(0,), (84,), (85,)]
    )
    num_blocks = sum(map(len, texts)) / settings.block_bytes
    assert sum(comparison_counts) < len(rows) * num_blocks / 2


def test_unmatched_documents_find_duplicates_outside_neighbouring_blocks(
    spark, monkeypatch
):
    rng = random.Random(4)
    originals = [random_text(rng, 100) for _ in range(3)]
    rows = [(n, edited(rng, originals[n % 3], rng.randrange(4))) for n in range(45)]

    def pair_within_block(assignments_df):
        return assignments_df.selectExpr("node", "block", "block AS other")

    monkeypatch.setattr(jaccard_join, "_neighbour_meetings", pair_within_block)
    settings = JaccardSettings(block_bytes=2500, crowd_blocks=1)
    deduped_df = drop_near_duplicates(documents(spark, rows), settings)
    components = expected_components(range(len(rows)), expected_similar_pairs(rows))
    assert collect_sorted_tuples(deduped_df, "doc_id") == sorted(
        {row[2:] for row in components}
    )


def test_empty_input_returns_no_rows(spark):
    assert from_spark(cluster_near_duplicates(documents(spark, []))) == []


def test_query_finds_all_links_in_recorded_corpus(spark, recorded_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in from_table(recorded_dir, "documents")
    ]
    expected = expected_components(
        [doc_id for doc_id, _ in rows], expected_similar_pairs(rows)
    )
    result = queries.near_duplicate_texts(spark, recorded_dir)
    assert collect_sorted_tuples(result, "doc_id", "n_links", "class_id") == expected
