"""Reports on the blocklist write log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import (
    ceil_step,
    micros_to_seconds,
    micros_between,
    step_to_timestamp,
    total_seconds,
    utc_hour,
)
from botsieve.operators.blocks import (
    METRIC_COLUMNS,
    merge_block_periods,
    is_active,
    get_active_writes,
)
from botsieve.operators.islands import sessionize
from botsieve.operators.sweep import explode_ticks
from botsieve.settings import DEFAULT_TIMING, DEFAULT_TTL_S, Timing


def preview_active_blocks(
    blocklist: DataFrame, now: Column, limit: int = 10, ttl_s: int = DEFAULT_TTL_S
) -> DataFrame:
    """Return the first ``limit`` active rows of a stored blocklist, ordered by IP."""
    return (
        blocklist.filter(is_active(now, ttl_s))
        .select("ip", *METRIC_COLUMNS)
        .orderBy("ip")
        .limit(limit)
    )


def compute_blocklist_size_timeline(
    writes: DataFrame, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Count the blocked IPs at each tick, omitting ticks with none."""
    tick_ranges = merge_block_periods(writes, timing.block_ttl_s).groupBy(
        ceil_step("blocked_from", timing.slide_s).alias("first_tick"),
        (ceil_step("blocked_until", timing.slide_s) - 1).alias("last_tick"),
    )
    return (
        tick_ranges.agg(F.count("*").alias("periods"))
        .filter(F.col("first_tick") <= F.col("last_tick"))
        .select(explode_ticks().alias("tick_no"), "periods")
        .groupBy(step_to_timestamp(F.col("tick_no"), timing.slide_s).alias("tick"))
        .agg(F.sum("periods").alias("blocked_count"))
    )


def reconcile_blocklist(
    blocklist: DataFrame, writes: DataFrame, now: Column, ttl_s: int = DEFAULT_TTL_S
) -> DataFrame:
    """Return the IPs whose state at ``now`` differs between the blocklist and the write log."""
    stored_blocks, logged_blocks = (
        active.select(
            "ip",
            F.col("blocked_at").alias(f"{source}_at"),
            F.struct(*METRIC_COLUMNS).alias(source),
        )
        for source, active in (
            ("stored", blocklist.filter(is_active(now, ttl_s))),
            ("logged", get_active_writes(writes, now, ttl_s)),
        )
    )
    stored_at = F.col("stored_at")
    logged_at = F.col("logged_at")
    mismatch_type = (
        F.when(stored_at.isNull(), "missing")
        .when(logged_at.isNull(), "unlogged")
        .when(stored_at < logged_at, "stale")
        .when(stored_at > logged_at, "ahead")
        .when(~F.col("stored").eqNullSafe(F.col("logged")), "figures")
    )
    return (
        stored_blocks.join(logged_blocks, "ip", "full")
        .select("ip", mismatch_type.alias("finding"), stored_at, logged_at)
        .filter(F.col("finding").isNotNull())
    )


def summarize_hourly_writes(writes: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Count new blocks, renewals and duplicate log rows per hour and detector."""
    keyed_writes = writes.withColumns(
        {
            "hour_start": utc_hour("blocked_at"),
            "detector": F.coalesce("detector", F.lit("unknown")),
        }
    )
    group_keys = ["hour_start", "detector"]
    first_write = F.min(F.struct("blocked_at", "write_id", *group_keys)).alias("opener")
    new_block_counts = (
        sessionize(keyed_writes, "ip", "blocked_at", ttl_s, first_write)
        .groupBy("ip", "island")
        .agg(F.min("opener").alias("opener"))
        .select("opener.*")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("new_blocks"))
    )
    return (
        keyed_writes.groupBy(*group_keys, "ip")
        .agg(F.count("*").alias("rows"), F.count_distinct("write_id").alias("writes"))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("writes").alias("writes"),
            F.count("*").alias("ip_count"),
        )
        .join(new_block_counts, group_keys, "left")
        .fillna(0, "new_blocks")
        .select(
            *group_keys,
            "new_blocks",
            (F.col("writes") - F.col("new_blocks")).alias("renewals"),
            (F.col("rows") - F.col("writes")).alias("replayed_rows"),
            "ip_count",
        )
    )


def find_reblocked_addresses(
    writes: DataFrame, ttl_s: int = DEFAULT_TTL_S
) -> DataFrame:
    """Return the IPs that were blocked again after an earlier block expired."""
    start = F.col("blocked_from")
    end = F.col("blocked_until")
    previous_end = F.lag(end).over(Window.partitionBy("ip").orderBy(start))
    return (
        merge_block_periods(writes, ttl_s)
        .withColumn("absence", micros_between(previous_end, start))
        .groupBy("ip")
        .agg(
            F.count("*").alias("period_count"),
            total_seconds(micros_between(start, end)).alias("blocked_seconds"),
            micros_to_seconds(F.min("absence")).alias("shortest_return_s"),
            F.min(start).alias("first_blocked_at"),
            F.max(end).alias("last_expires_at"),
        )
        .filter(F.col("period_count") > 1)
    )
