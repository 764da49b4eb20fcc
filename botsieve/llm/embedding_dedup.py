"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere.

Each vector is assigned to the Voronoi cell of its nearest pivot, its *home cell*. It is also
replicated to the cells that the triangle inequality cannot prune, so every similar pair is compared
in the home cell of one of its vectors. Cells are joined independently, and large cells are split
into tiles of bounded size.

The pivots affect only performance. Most cells are pruned when the vectors are clustered. As with
any exact method, few are pruned for uniformly distributed high-dimensional vectors, and the cost
then approaches an all-pairs comparison within each group.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.links import (
    assign_duplicate_classes,
    summarize_links,
    link_summary_schema,
)
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

_TILE = ["space", "cell", "low_part", "high_part"]

# Tolerance so that floating-point rounding never prunes a cell that a vector must be replicated to.
_MARGIN = 1e-6
_ROWS_AT_ONCE = 256

# With at least this many cells, replicating to all cells within half the radius creates fewer
# replicas than replicating to higher-numbered cells within the full radius.
_MANY_CELLS = 48


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    group_col: str | None = None,
    cell_rows: int = 4096,
    max_pivots: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Returns each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component)
    and ``kept`` (whether the row has that id). Vectors are compared only if they have the same
    dimension and, when ``group_col`` is set, the same group. A row has no links if its id, group or
    vector is null, or if the vector is all zeros or contains a null or non-finite value. Repeated
    rows are treated like any other duplicate.

    One pivot is sampled per ``cell_rows`` distinct vectors, capped at ``max_pivots`` to bound the
    broadcast size. Neither parameter affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    group = F.col(group_col) if group_col else F.lit(0)
    rows = vectors.select(id_col, group, vector_col).toDF("id", "group", "vector")
    is_valid = (
        F.col("id").isNotNull()
        & F.col("group").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < math.inf)
        & F.exists("vector", lambda value: value != 0)
    )
    rows = rows.withColumn(
        "space", F.to_json(F.struct("group", F.size("vector").alias("size")))
    )
    hashes = (F.xxhash64(F.lit(salt), "space", "vector") for salt in range(2))
    rows = rows.withColumn("digest", F.when(is_valid, F.array(*hashes)))
    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("digest", "space", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    pivots = _sample_pivots(nodes, min(max_pivots, nodes.count() // cell_rows))
    cells = _assign_cells(nodes, pivots, radius=math.sqrt(2 - 2 * min_cosine))
    routed = materialize(
        nodes.drop("digest").withColumn("cells", cells), "routed-vectors"
    )
    summaries = (
        _build_tiles(routed, cell_rows)
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _join_tile(tile, min_cosine), link_summary_schema(nodes)
        )
    )
    return assign_duplicate_classes(rows, nodes, summaries).select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def _sample_pivots(nodes: DataFrame, num_pivots: int) -> dict[str, np.ndarray]:
    """Sample pivots by hash, so each space (group and dimension) gets a proportional share."""
    sample = (
        nodes.orderBy("digest").limit(num_pivots).select("space", "vector").toArrow()
    )
    return {
        space: _normalize_rows(sample["vector"].take(rows).combine_chunks())
        for space, rows in _group_rows_by_space(sample["space"]).items()
    }


def _assign_cells(
    nodes: DataFrame, pivots: dict[str, np.ndarray], radius: float
) -> Column:
    """Return each vector's cells, home cell first. A space without pivots has a single cell."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def cells_udf(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        result = [[0]] * len(spaces)
        for space, rows in _group_rows_by_space(spaces).items():
            if (space_pivots := broadcast_pivots.value.get(space)) is None:
                continue
            for chunk in _iter_row_chunks(rows):
                home_cells, replica_mask = _route_to_cells(
                    _normalize_rows(vectors.take(chunk)), space_pivots, radius
                )
                for row, home_cell, row_mask in zip(
                    chunk, home_cells.tolist(), replica_mask, strict=True
                ):
                    result[row] = [home_cell, *np.flatnonzero(row_mask).tolist()]
        return pa.array(result, pa.list_(pa.int32()))

    return cells_udf("space", "vector")


def _route_to_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the other cells it is replicated to.

    If two similar vectors are in different cells, their distances to the hyperplane bisecting the
    two pivots sum to at most ``radius``. For any split of the radius between the two cells, one of
    the vectors is therefore within its cell's share of the hyperplane. By the triangle inequality,
    its distances to the two pivots then differ by at most twice that share.
    """
    distances = _pairwise_distances(unit_vectors, pivots)
    home_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1, keepdims=True)
    cell_offsets = np.arange(len(pivots)) - home_cells[:, None]
    radius_share = (
        radius / 2 if len(pivots) >= _MANY_CELLS else radius * (cell_offsets > 0)
    )
    triangle_mask = distances - min_distances <= 2 * radius_share + _MARGIN
    plane_mask = (
        distances**2 - min_distances**2
        <= 2 * radius_share * _pairwise_distances(pivots[home_cells], pivots) + _MARGIN
    )
    return home_cells, triangle_mask & plane_mask & (cell_offsets != 0)


def _build_tiles(routed: DataFrame, rows_per_part: int) -> DataFrame:
    """Split each cell's home vectors and replicas into parts; pair each with every home part."""
    assignments = routed.select("*", F.posexplode("cells").alias("visit", "cell"))
    is_home = F.col("visit") == 0
    cell_sizes = assignments.groupBy("space", "cell").agg(
        F.ceil(F.count_if(is_home) / rows_per_part).alias("home_parts"),
        F.ceil(F.count_if(~is_home) / rows_per_part).alias("guest_parts"),
        F.count("*").alias("size"),
    )
    home_parts = F.col("home_parts")
    replica_parts = F.col("guest_parts")
    node_hash = F.xxhash64("node")
    part = F.when(is_home, F.pmod(node_hash, home_parts)).otherwise(
        home_parts + F.pmod(node_hash, replica_parts)
    )
    paired_parts = F.sequence(
        F.lit(0), F.when(is_home, home_parts + replica_parts).otherwise(home_parts) - 1
    )
    return (
        skew_aware_join(
            assignments,
            materialize(cell_sizes, "cell-sizes"),
            ["space", "cell"],
            busyness="size",
        )
        .select("*", part.alias("part"), F.explode(paired_parts).alias("other"))
        .withColumn("low_part", F.least("part", "other"))
        .withColumn("high_part", F.greatest("part", "other"))
        .withColumn("home", F.col("cells")[0])
        .withColumn("visits", F.when(is_home, F.col("cells")))
        .select(*_TILE, "part", "home", "visits", "node", "copies", "vector")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    unit_vectors = _normalize_rows(tile["vector"].combine_chunks())
    parts = tile["part"].to_numpy()
    low_part = tile["low_part"][0].as_py()
    high_part = tile["high_part"][0].as_py()
    left_rows = np.flatnonzero(parts == low_part)
    right_rows = np.flatnonzero(parts == high_part)
    right_vectors = unit_vectors[right_rows].T
    right_home_cells = tile["home"].to_numpy()[right_rows]

    def find_links(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.nonzero(unit_vectors[rows] @ right_vectors >= min_cosine)
        if low_part == high_part:
            emit_mask = rows[left] < right_rows[right]
        else:
            emit_mask = ~_is_compared_in_later_cell(
                tile.take(rows), left, right_home_cells[right]
            )
        return rows[left[emit_mask]], right_rows[right[emit_mask]]

    return summarize_links(tile, map(find_links, _iter_row_chunks(left_rows)))


def _is_compared_in_later_cell(
    home_vectors: pa.Table, rows: np.ndarray, other_home_cells: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that are also compared in a higher-numbered cell.

    Two vectors replicated to each other's home cells are compared twice. Only the higher-numbered
    cell emits the pair.
    """
    cell_lists = home_vectors["visits"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    in_later_cell = np.zeros(
        (len(home_vectors), other_home_cells.max(initial=cells.max()) + 1), bool
    )
    in_later_cell[cell_lists.value_parent_indices().to_numpy(), cells] = (
        cells > home_vectors["cell"][0].as_py()
    )
    return in_later_cell[rows, other_home_cells]


def _iter_row_chunks(rows: np.ndarray | list[int]) -> Iterator[np.ndarray]:
    return (
        np.asarray(rows[i : i + _ROWS_AT_ONCE])
        for i in range(0, len(rows), _ROWS_AT_ONCE)
    )


def _group_rows_by_space(spaces: pa.Array | pa.ChunkedArray) -> dict[str, list[int]]:
    rows_by_space = defaultdict(list)
    for row, space in enumerate(spaces.to_pylist()):
        rows_by_space[space].append(row)
    return rows_by_space


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by a power of two, which is exact, so squaring extreme values cannot overflow or
    # underflow the norm.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pairwise_distances(
    left_unit_vectors: np.ndarray, right_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt((2 - 2 * left_unit_vectors @ right_unit_vectors.T).clip(0))
