"""Gaps-and-islands grouping and sessionization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import MICROS_PER_SECOND, floor_step


def with_island_id(
    ranges: DataFrame, key: str, start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add an ``island`` ID to each key's disjoint ranges, incremented at gaps over ``max_gap``.

    A single task sorts all ranges for a key, so each key must have few ranges per unit of time.
    """
    key_window = Window.partitionBy(key).orderBy("_start")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranges.withColumn("_start", start)
        .withColumn(
            "_after_gap", F.col("_start") - F.lag(end).over(key_window) > max_gap
        )
        .withColumn("island", F.count_if("_after_gap").over(cumulative_window))
        .drop("_start", "_after_gap")
    )


def sessionize(
    df: DataFrame, key: str, time_col: str, max_gap_s: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows by key and time bucket (``stretch``), and add a session ID (``island``).

    Buckets are ``max_gap_s`` wide, so no gap within one can end a session, and session boundaries
    depend only on each bucket's ``first_at`` and ``last_at``. Even a hot key is reduced to one row
    per bucket before sorting.
    """
    buckets = df.groupBy(key, floor_step(time_col, max_gap_s).alias("stretch")).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggregates
    )
    first_at = F.unix_micros("first_at")
    last_at = F.unix_micros("last_at")
    return with_island_id(
        buckets, key, first_at, last_at, max_gap_s * MICROS_PER_SECOND
    )
