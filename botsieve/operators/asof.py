"""As-of join and forward fill with a time tolerance, without generating candidate row pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import MICROS_PER_SECOND
from botsieve.functions.integers import floor_div
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

# Block length in lookbacks. At this length, one value in four is replicated to the next block.
_LOOKBACKS_PER_BLOCK = 4

# Maximum timestamps per key in one window partition: about one second, in microseconds.
_SLICE_LENGTH = 2**20


def forward_fill(
    timeline: DataFrame,
    keys: Sequence[str],
    value: Column,
    lookback: int,
    strictly_before: bool = False,
) -> DataFrame:
    """Add ``mark``, the latest non-null ``value`` at most ``lookback`` back, and its ``distance``.

    ``timeline`` has one row per ``keys`` and integer timestamp ``at``. It is partitioned into short
    time slices to spread a hot key across tasks. Each row is filled from its own slice if possible,
    and otherwise from the value carried over from a summary of the preceding slices.
    """
    at = F.col("at")
    sliced_df = timeline.withColumns(
        {
            "_key": F.struct(*keys),
            "_slice": floor_div(at, _SLICE_LENGTH),
            "_own": F.when(value.isNotNull(), F.struct(at, value.alias("mark"))),
        }
    )
    summaries = sliced_df.groupBy("_slice", "_key").agg(F.max("_own").alias("_own"))
    slice_window = (
        Window.partitionBy("_slice", "_key")
        .orderBy("at")
        .rowsBetween(
            Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
        )
    )
    latest = F.col("_latest")
    within_lookback = at - latest["at"] <= lookback
    return (
        sliced_df.join(
            _get_carryover_values(summaries, lookback // _SLICE_LENGTH + 1),
            ["_slice", "_key"],
            "left",
        )
        .withColumn(
            "_latest", F.coalesce(F.last("_own", True).over(slice_window), "_carried")
        )
        .select(
            *timeline.columns,
            F.when(within_lookback, latest["mark"]).alias("mark"),
            F.when(within_lookback, at - latest["at"]).alias("distance"),
        )
    )


def _get_carryover_values(summaries: DataFrame, lookback_slices: int) -> DataFrame:
    """Return the last value before each slice, replicating values to blocks within the lookback."""
    block_length = _LOOKBACKS_PER_BLOCK * (lookback_slices + 1)
    source_block = floor_div(F.col("_slice"), block_length)
    carry_slices = F.when(F.col("_own").isNull(), 0).otherwise(lookback_slices)
    last_block = floor_div(F.col("_slice") + carry_slices, block_length)
    preceding_window = (
        Window.partitionBy("_block", "_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumn("_block", F.explode(F.sequence(source_block, last_block)))
        .withColumn("_carried", F.last("_own", True).over(preceding_window))
        .filter((F.col("_block") == source_block) & F.col("_carried").isNotNull())
        .select("_slice", "_key", "_carried")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    left_time: str,
    right_time: str,
    value: str,
    within_s: int,
    forward: bool = False,
) -> DataFrame:
    """Add to each left row the ``value`` of the nearest right row with the same key, or null.

    The match is at or before the left row's time (at or after it if ``forward``) and less than
    ``within_s`` away. If right rows share a timestamp, the greatest value is used. Matching runs on
    distinct timestamps; the results are joined back many-to-one, so left rows are never duplicated.
    """
    direction = -1 if forward else 1
    left_at = F.unix_micros(left_time) * direction
    left_keys = left.select(key, left_at.alias("at"), F.lit(True).alias("asked"))
    right_values = right.select(
        key, (F.unix_micros(right_time) * direction).alias("at"), value
    )
    timeline = (
        left_keys.unionByName(right_values, allowMissingColumns=True)
        .groupBy(key, "at")
        .agg(F.max("asked").alias("asked"), F.max(value).alias(value))
    )
    matches = materialize(
        forward_fill(timeline, [key], F.col(value), within_s * MICROS_PER_SECOND - 1)
        .filter(F.col("asked") & F.col("mark").isNotNull())
        .select(key, F.col("at").alias("_at"), F.col("mark").alias(value)),
        "as-of",
    )
    joined_df = skew_aware_join(
        left.withColumn("_at", left_at), matches, [key, "_at"], "left"
    )
    return joined_df.select(*left.columns, value)
