"""Approximate distinct category counts in bounded memory, using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.integers import floor_div
from botsieve.operators.profiles import (
    ticks_per_block,
    explode_windows,
    windowed_tick_range,
)
from botsieve.operators.sweep import span_length
from botsieve.settings import DEFAULT_TIMING, Timing

# 2^9 registers give a relative standard error of 4.6%. Below a few dozen values, which covers the
# category threshold, the sketch stores a hash of each value and is effectively exact.
_HLL_LG_CONFIG_K = 9


def category_sketch() -> Column:
    """Return an aggregate expression that builds a mergeable sketch of the group's categories."""
    return F.hll_sketch_agg("category_id", _HLL_LG_CONFIG_K)


def estimate_window_categories(
    events: DataFrame, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return exact event counts and approximate distinct category counts per IP and sliding window.

    One sketch is built per IP and slide interval. Within each block, sketches are merged only at
    ticks where one enters or leaves the window, and each result is valid until the next such tick.
    """
    tick_cols = windowed_tick_range(timing)
    block_length = ticks_per_block(timing)
    blocks = F.sequence(*(floor_div(F.col(name), block_length) for name in tick_cols))
    change_points = (
        events.withColumns(tick_cols)
        .groupBy(*tick_cols, "ip")
        .agg(F.count("*").alias("events"), category_sketch().alias("sketch"))
        .withColumn("block", F.explode(blocks))
        .withColumn("group", F.xxhash64("ip", "block"))
        .repartition("group")
        .withColumn("tick", F.explode(F.array("first_tick", F.col("last_tick") + 1)))
    )
    block_window = Window.partitionBy("group", "ip", "block").orderBy("tick")
    sliding_window = block_window.rangeBetween(
        1 - timing.window_ticks, Window.currentRow
    )
    is_start = F.col("tick") == F.col("first_tick")
    block_start = F.col("block") * block_length
    merged_sketch = F.hll_union_agg(F.when(is_start, F.col("sketch"))).over(
        sliding_window
    )
    spans = change_points.select(
        F.greatest("tick", block_start).alias("first_tick"),
        (
            F.least(F.lead("tick").over(block_window), block_start + block_length) - 1
        ).alias("last_tick"),
        "ip",
        F.sum(F.when(is_start, F.col("events")))
        .over(sliding_window)
        .alias("request_count"),
        F.hll_sketch_estimate(merged_sketch).alias("categories_estimate"),
    )
    non_empty_spans = spans.filter(
        (span_length() > 0) & F.col("request_count").isNotNull()
    )
    return explode_windows(non_empty_spans, timing).drop("window_start")
