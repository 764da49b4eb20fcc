import math
from itertools import combinations

import numpy as np
import pytest

from botsieve.llm import embedding_dedup
from botsieve.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import documents, expected_components
from tests.support.rows import from_spark, collect_sorted_tuples

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def are_similar(left, right):
    if (
        None in left
        or None in right
        or left[2] != right[2]
        or len(left[1]) != len(right[1])
    ):
        return False
    if not all(
        value is not None and math.isfinite(value) for value in left[1] + right[1]
    ):
        return False
    norm_x = math.hypot(*left[1])
    norm_y = math.hypot(*right[1])
    return (
        bool(norm_x and norm_y)
        and sum(x / norm_x * (y / norm_y) for x, y in zip(left[1], right[1])) >= 0.93
    )


@pytest.mark.parametrize("cell_rows", [25, 3])
def test_links_and_components_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embedding_dedup, "_ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    items = [
        (vector, n % 2) for n, vector in enumerate(rng.normal(size=(300, 4)).tolist())
    ]
    items += [(vector, 0) for vector in (1 + rng.normal(size=(120, 4)) / 100).tolist()]
    items += [([1.0, 2.0, 3.0, 4.0], label) for label in (0, 0, 0, 7, 7, None, None)]
    invalid = [
        None,
        [],
        [0.0] * 4,
        *([1.0, 1.0, 1.0, bad] for bad in (None, math.nan, math.inf)),
    ]
    items += [
        (vector, 0)
        for vector in [*invalid, *invalid, [1e300] * 4, [1.0] * 3, [2.0] * 3]
    ]
    rows = [(n, *item) for n, item in enumerate(items)]
    rows += [rows[0], (None, [1.0] * 4, 0)]

    vectors_df = documents(spark, rows, SCHEMA)
    result = find_near_duplicate_vectors(
        vectors_df, group_col="label", cell_rows=cell_rows
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if are_similar(rows[a], rows[b])
    ]
    expected = [
        (*row, row[0] == row[2])
        for row in expected_components([r[0] for r in rows], pairs)
    ]
    assert (
        collect_sorted_tuples(result, "vec_id", "n_links", "component_id", "kept")
        == expected
    )


def test_only_vectors_near_a_boundary_probe_another_cell():
    pivots = np.eye(3)
    vectors = np.array([[1.0, 0, 0], [0.8, 0.6, 0], [0.6, 0.8, 0]])
    cells, probes = embedding_dedup._route_to_cells(vectors, pivots, 0.37)
    assert cells.tolist() == [0, 0, 1]
    assert probes.astype(int).tolist() == [[0, 0, 0], [0, 1, 0], [0, 0, 0]]


def test_routing_probes_few_cells_and_colocates_close_pairs():
    def normalize(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    pivots, vectors, noise = map(
        normalize, np.random.default_rng(2).normal(size=(3, 2000, 64))
    )
    neighbours = normalize(vectors + 0.35 * noise)
    radius = np.linalg.norm(vectors - neighbours, axis=1).max()
    cells, probes = embedding_dedup._route_to_cells(vectors, pivots, radius)
    neighbour_cells, neighbour_probes = embedding_dedup._route_to_cells(
        neighbours, pivots, radius
    )
    idx = np.arange(len(vectors))
    assert (
        (cells == neighbour_cells)
        | probes[idx, neighbour_cells]
        | neighbour_probes[idx, cells]
    ).all()
    assert probes.mean() < 0.12


def test_empty_input_returns_no_rows(spark):
    assert from_spark(find_near_duplicate_vectors(documents(spark, [], SCHEMA))) == []
