"""Sliding-window sums and exact distinct counts without exploding a row into each of its windows.

Each row is active over a range of ticks. The sweep line emits a positive delta at the start of that
range and a negative delta after its end, so a running sum of the deltas gives the key's totals at
every tick. This costs two deltas per row regardless of window length. The result is a list of
*spans*: tick ranges over which a key's totals are constant.

Time is partitioned into blocks, and a row that crosses a block boundary is clipped to each block it
overlaps. Blocks are therefore independent, so a hot key can be processed by one task per block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.integers import floor_div
from botsieve.operators.partitions import repartition_by_key


@dataclass(frozen=True, eq=False)
class AggregateSpec:
    """Aggregates over rows that are active from ``first_tick`` through ``last_tick``, inclusive.

    Rows with an empty or null range are excluded from this spec's aggregates.

    Attributes:
        sums: non-negative integer expressions to sum, keyed by output column.
        distinct: expressions whose distinct values are counted, keyed by output column.
    """

    first_tick: Column
    last_tick: Column
    sums: Mapping[str, Column]
    distinct: Mapping[str, Column] = field(default_factory=dict)


def sweep_line_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[AggregateSpec],
    ticks_per_block: int,
    salt: Column | None = None,
    covering_spec: AggregateSpec | None = None,
) -> DataFrame:
    """Return one row per span with ``keys``, ``first_tick``, ``last_tick`` and all aggregates.

    Ticks at which all of a key's aggregates are zero are omitted, and no span crosses a multiple of
    ``ticks_per_block``. Each (key, block) group is sorted by a single task, so pre-aggregate
    ``df``. If groups can still be too large, ``salt`` splits them further at the cost of an extra
    shuffle; rows with the same distinct value must have the same salt.

    If given, ``covering_spec`` is used instead of ``specs`` to assign rows to blocks, and its range
    must contain all of theirs. Within a query, sweeps that read the same columns and use the same
    ``covering_spec`` and block size reuse one shuffle.
    """
    agg_cols = [name for spec in specs for name in (*spec.sums, *spec.distinct)]
    # Sort by the hash first so that most comparisons are resolved by the eight-byte sort prefix.
    group_cols = ["_group", *keys, "_block"]
    group_hash = F.xxhash64(*keys, "_block")
    partition_key = group_hash if salt is None else F.xxhash64(group_hash, salt)
    block_ids = _overlapping_blocks(
        [covering_spec] if covering_spec else specs, ticks_per_block
    )
    # Add columns derived from the row and its block after the shuffle to reduce shuffle size.
    partitioned_df = repartition_by_key(
        df.withColumn("_block", F.explode(block_ids)), partition_key
    )
    deltas_df = _build_deltas(
        partitioned_df.withColumn("_group", partition_key),
        group_cols,
        specs,
        agg_cols,
        ticks_per_block,
    )
    if salt is not None:
        partial_sums_df = deltas_df.groupBy(*group_cols, "_tick").agg(
            *(F.sum(name).alias(name) for name in agg_cols)
        )
        deltas_df = partial_sums_df.withColumn("_group", group_hash)

    tick_window = Window.partitionBy(*group_cols).orderBy("_tick")
    cumulative_window = tick_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans_df = deltas_df.select(
        *keys,
        F.col("_tick").alias("first_tick"),
        (F.lead("_tick").over(tick_window) - 1).alias("last_tick"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in agg_cols),
    )
    return spans_df.filter((span_length() > 0) & (F.greatest(F.lit(0), *agg_cols) > 0))


def span_length() -> Column:
    """Return the number of ticks in a span."""
    return F.col("last_tick") - F.col("first_tick") + 1


def explode_ticks() -> Column:
    """Return a generator expression that explodes a span into one row per tick."""
    return F.explode(F.sequence("first_tick", "last_tick"))


def _overlapping_blocks(specs: Sequence[AggregateSpec], ticks_per_block: int) -> Column:
    null_tick = F.lit(None).cast("bigint")
    ranges = [(spec.first_tick, spec.last_tick) for spec in specs]
    start = F.least(
        null_tick, *(F.when(first <= last, first) for first, last in ranges)
    )
    end = F.greatest(
        null_tick, *(F.when(first <= last, last) for first, last in ranges)
    )
    return F.sequence(
        floor_div(start, ticks_per_block), floor_div(end, ticks_per_block)
    )


def _build_deltas(
    df: DataFrame,
    group_cols: Sequence[str],
    specs: Sequence[AggregateSpec],
    agg_cols: Sequence[str],
    ticks_per_block: int,
) -> DataFrame:
    """Expand each row into the deltas it applies to its group's aggregates."""
    clipped_bounds = {}
    distinct_starts = {}
    deltas = []
    for index, spec in enumerate(specs):
        start_col = f"_enters_{index}"
        end_col = f"_leaves_{index}"
        clipped_bounds[start_col], clipped_bounds[end_col] = _clip_to_block(
            spec, ticks_per_block
        )
        for name, value in spec.distinct.items():
            # To avoid double counting, a row counts only once earlier rows with its value expire.
            preceding_window = (
                Window.partitionBy(*group_cols, value)
                .orderBy(start_col)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            distinct_starts[f"_{name}"] = F.greatest(
                start_col, F.max(end_col).over(preceding_window)
            )
        deltas += _row_deltas(spec, F.col(start_col), F.col(end_col), agg_cols)
    return (
        df.withColumns(clipped_bounds)
        .withColumns(distinct_starts)
        .select(*group_cols, F.inline(F.array(*deltas)))
        .filter(F.col("_tick").isNotNull())
    )


def _clip_to_block(spec: AggregateSpec, ticks_per_block: int) -> tuple[Column, Column]:
    """Return the row's ``[start, end)`` ticks clipped to its block, or nulls if there is no overlap."""
    block_start = F.col("_block") * ticks_per_block
    start = F.greatest(spec.first_tick, block_start)
    end = F.least(spec.last_tick + 1, block_start + ticks_per_block)
    overlaps_block = (spec.first_tick <= spec.last_tick) & (start < end)
    return F.when(overlaps_block, start), F.when(overlaps_block, end)


def _row_deltas(
    spec: AggregateSpec, start: Column, end: Column, agg_cols: Sequence[str]
) -> list[Column]:
    """Return a row's increments and decrements as structs of ``_tick`` followed by ``agg_cols``."""
    increments = dict(spec.sums)
    decrements = {name: -amount for name, amount in spec.sums.items()}
    deltas = [(start, increments), (end, decrements)]
    for name in spec.distinct:
        distinct_start = F.col(f"_{name}")
        increments[name] = distinct_start == start
        decrements[name] = -(distinct_start < end).cast("int")
        deferred_start = F.when(
            (start < distinct_start) & (distinct_start < end), distinct_start
        )
        deltas.append((deferred_start, {name: F.lit(1)}))
    return [
        F.struct(
            tick.alias("_tick"),
            *(
                amounts.get(name, F.lit(0)).cast("bigint").alias(name)
                for name in agg_cols
            ),
        )
        for tick, amounts in deltas
    ]
