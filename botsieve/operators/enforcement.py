"""Per-event rate limiting: admit an address's events until it violates a rule, then refuse them.

The start of a block depends on the end of the previous one, so each address's blocks are found by
scanning its events sequentially. Most events can be skipped: an address is blocked after a few
events, and anything it sends while blocked has no effect. The scan therefore reads only the first
events of each time bucket, and only where there are enough events to violate a rule. If a block
expires within the truncated part of a bucket, the scan stops and another pass resumes from that
point, over the address's remaining events and with much shorter buckets. The number of passes is
thus logarithmic in an address's peak rate. Finally, all events are joined against the blocks.
"""

import math
from collections import Counter, deque
from collections.abc import Callable, Iterator
from dataclasses import astuple
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import MICROS_PER_SECOND, floor_step
from botsieve.functions.integers import floor_div
from botsieve.operators.joins import skew_aware_join
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.workspace import materialize

# Spark applies a top-k before the shuffle as long as k stays below 1000.
_EVENTS_PER_STRETCH = 990
_SHORTENING_PER_PASS = 8

_FINDINGS_SCHEMA = (
    "ip STRING, at BIGINT, event_id BIGINT, row_id BIGINT, stopped BOOLEAN"
)


def enforce_limits(
    events: DataFrame,
    admitted_history: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Add ``refused`` and ``starts_block`` to complete events, in arrival, then ``event_id`` order.

    ``admitted_history`` holds the events admitted during the block TTL preceding ``events``, with
    their ``starts_block`` flag. Older history cannot affect the result.
    """
    if thresholds.max_requests is None or timing.block_ttl_s < timing.window_s:
        raise ValueError(
            "enforcement needs a request limit and blocks at least one window long"
        )
    ttl = timing.block_ttl_s * MICROS_PER_SECOND
    at = F.unix_micros("arrival_ts")
    # A materialized row id distinguishes duplicate rows, since a block may start between them.
    rows = materialize(
        events.withColumn("row_id", F.monotonically_increasing_id()), "enforcement"
    )
    history = admitted_history.withColumn("row_id", F.lit(-1).cast("bigint"))
    active_blocks = history.where("starts_block").select(
        "ip", at.alias("at"), "event_id", "row_id"
    )

    rows_with_history = rows.unionByName(history.select(*rows.columns))
    busy_buckets = _find_busy_buckets(
        rows_with_history, active_blocks, thresholds, timing
    )
    new_blocks = _find_block_triggers(
        rows_with_history, busy_buckets, thresholds, timing
    )
    joined_df = _with_trigger(
        rows, active_blocks.unionByName(new_blocks), busy_buckets, timing
    )
    trigger = F.col("trigger")
    return joined_df.select(
        *events.columns,
        (trigger.isNotNull() & (_processing_order() != trigger)).alias("refused"),
        _processing_order().eqNullSafe(trigger).alias("starts_block"),
    )


def _processing_order() -> Column:
    """Return the sort key that defines the order in which rows are processed."""
    return F.struct(F.unix_micros("arrival_ts").alias("at"), "event_id", "row_id")


def _with_trigger(
    rows: DataFrame, blocks: DataFrame, busy_buckets: DataFrame, timing: Timing
) -> DataFrame:
    """Add ``trigger``: the sort key of the row that started the active block, or null."""
    ttl = timing.block_ttl_s * MICROS_PER_SECOND
    # An address's blocks are disjoint, so at most two of them overlap a bucket one TTL long.
    start_bucket = floor_div(F.col("at"), ttl)
    start_key = F.struct("at", "event_id", "row_id")
    blocks_by_bucket = materialize(
        blocks.withColumn("stretch", F.explode(F.array(start_bucket, start_bucket + 1)))
        .groupBy("ip", "stretch")
        .agg(F.min(start_key).alias("earlier"), F.max(start_key).alias("later"))
        .join(_count_by_ttl_bucket(busy_buckets, timing), ["ip", "stretch"], "left"),
        "enforcement",
    )
    sort_key = _processing_order()
    earlier = F.col("earlier")
    later = F.col("later")
    latest_trigger = F.when(sort_key >= later, later).when(sort_key >= earlier, earlier)
    bucketed_df = rows.withColumn("stretch", floor_div(sort_key["at"], ttl))
    return skew_aware_join(
        bucketed_df, blocks_by_bucket, ["ip", "stretch"], "left", busyness="_events"
    ).withColumn(
        "trigger", F.when(sort_key["at"] < latest_trigger["at"] + ttl, latest_trigger)
    )


def _count_by_ttl_bucket(busy_buckets: DataFrame, timing: Timing) -> DataFrame:
    """Sum the event counts of busy buckets into each TTL-length bucket that they overlap."""
    start_s = F.col("stretch") * timing.window_s
    bucket_bounds = (
        floor_div(at, timing.block_ttl_s)
        for at in (start_s, start_s + timing.window_s - 1)
    )
    exploded_df = busy_buckets.withColumn(
        "stretch", F.explode(F.sequence(*bucket_bounds))
    )
    return exploded_df.groupBy("ip", "stretch").agg(F.sum("_events").alias("_events"))


def _find_block_triggers(
    rows: DataFrame, busy_buckets: DataFrame, thresholds: Thresholds, timing: Timing
) -> DataFrame:
    """Return the events that start a new block."""
    pending_df = _filter_to_busy_buckets(rows, busy_buckets, timing)
    triggers_per_pass = []
    bucket_length = timing.window_s * MICROS_PER_SECOND
    while True:
        scanned_df = _take_leading_events(
            pending_df, thresholds, bucket_length
        ).mapInPandas(_walker(thresholds, timing), _FINDINGS_SCHEMA)
        scan_results = materialize(scanned_df, "enforcement")
        triggers_per_pass.append(scan_results.where(~F.col("stopped")).drop("stopped"))
        resume_points = scan_results.where("stopped").select(
            "ip", F.col("at").alias("resume_at")
        )
        if resume_points.isEmpty():
            return reduce(DataFrame.unionByName, triggers_per_pass)
        # Scanning the few events in low-traffic buckets is cheaper than a second join to drop them.
        remaining_df = skew_aware_join(rows, resume_points, ["ip"])
        pending_df = materialize(
            remaining_df.where(_processing_order()["at"] >= F.col("resume_at")),
            "enforcement",
        )
        rows = pending_df.drop("resume_at")
        bucket_length = max(bucket_length // _SHORTENING_PER_PASS, 1)


def _find_busy_buckets(
    rows: DataFrame, active_blocks: DataFrame, thresholds: Thresholds, timing: Timing
) -> DataFrame:
    """Return the window-length buckets that could contribute to a rule violation.

    Pruning by event count is safe because no metric can exceed it. Each bucket has its ``_events``
    count, which saves the joins a scan for hot keys, and ``resume_at``, the expiry time of its
    address's active block.
    """
    ttl = timing.block_ttl_s * MICROS_PER_SECOND
    resume_points = active_blocks.groupBy("ip").agg(
        (F.max("at") + ttl).alias("resume_at")
    )
    # With one row per bucket, each address's partition is bounded by the time range, not traffic.
    ip_window = Window.partitionBy("ip").orderBy("stretch")
    adjacent_sums = (
        F.sum("_events").over(ip_window.rangeBetween(offset, offset + 1))
        for offset in (-1, 0)
    )
    busy_buckets = (
        rows.groupBy("ip", floor_step("arrival_ts", timing.window_s).alias("stretch"))
        .agg(F.count("*").alias("_events"))
        .withColumn("most", F.greatest(*adjacent_sums))
        .where(
            F.col("most")
            > min(limit for limit in astuple(thresholds) if limit is not None)
        )
    )
    return materialize(
        busy_buckets.drop("most").join(resume_points, "ip", "left"), "enforcement"
    )


def _filter_to_busy_buckets(
    rows: DataFrame, busy_buckets: DataFrame, timing: Timing
) -> DataFrame:
    """Keep only the rows in busy buckets and add ``resume_at``."""
    bucketed_df = rows.withColumn("stretch", floor_step("arrival_ts", timing.window_s))
    return skew_aware_join(
        bucketed_df, busy_buckets, ["ip", "stretch"], busyness="_events"
    )


def _take_leading_events(
    pending_df: DataFrame, thresholds: Thresholds, length: int
) -> DataFrame:
    """Return the first events of each ``length`` bucket from ``resume_at`` on, sorted for the scan.

    A truncated bucket keeps one extra row as a sentinel, with ``held_back`` set.
    """
    limit = max(_EVENTS_PER_STRETCH, thresholds.max_requests + 1)
    at = F.unix_micros("arrival_ts")
    resume_at = F.col("resume_at")
    bucket_end = (
        at - F.pmod(at - F.coalesce(resume_at, F.lit(0)), F.lit(length)) + length
    )
    bucket_window = Window.partitionBy("stretch_end", "ip").orderBy(
        "at", "event_id", "row_id"
    )
    return (
        pending_df.where(resume_at.isNull() | (at >= resume_at))
        .select(
            "ip",
            bucket_end.alias("stretch_end"),
            at.alias("at"),
            "event_id",
            "row_id",
            "category_id",
            (F.col("event_type") == "click").alias("is_click"),
        )
        .withColumn("place", F.row_number().over(bucket_window))
        .where(F.col("place") <= limit + 1)
        .withColumn("held_back", F.col("place") > limit)
        .drop("place")
        .repartition("ip")
        .sortWithinPartitions("ip", "at", "event_id", "row_id")
    )


def _walker(
    thresholds: Thresholds, timing: Timing
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function that scans one sorted partition for block triggers.

    The closure captures only numbers, so executors do not need this package installed.
    """
    max_requests, max_categories, max_ratio = (
        math.inf if limit is None else limit for limit in astuple(thresholds)
    )
    window = timing.window_s * MICROS_PER_SECOND
    ttl = timing.block_ttl_s * MICROS_PER_SECOND

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_ip = None
        blocked_until = -math.inf
        window_events = deque()
        category_counts = Counter()
        click_count = 0
        for batch in batches:
            results = []
            events = zip(*(batch[name].tolist() for name in batch.columns))
            for (
                ip,
                bucket_end,
                at,
                event_id,
                row_id,
                category_id,
                is_click,
                is_truncated,
            ) in events:
                if ip != current_ip:
                    current_ip, blocked_until = ip, -math.inf
                    window_events = deque()
                    category_counts = Counter()
                    click_count = 0
                if is_truncated and blocked_until < bucket_end:
                    results.append((ip, blocked_until, event_id, row_id, True))
                    blocked_until = math.inf
                if at < blocked_until:
                    continue
                window_events.append((at, category_id, is_click))
                category_counts[category_id] += 1
                click_count += is_click
                while window_events[0][0] <= at - window:
                    _, evicted_category, was_click = window_events.popleft()
                    category_counts[evicted_category] -= 1
                    click_count -= was_click
                    if not category_counts[evicted_category]:
                        del category_counts[evicted_category]
                non_click_count = len(window_events) - click_count
                # History rows (row_id -1) count towards the window but were already evaluated.
                if row_id >= 0 and (
                    len(window_events) > max_requests
                    or len(category_counts) > max_categories
                    or (click_count / non_click_count if non_click_count else 0)
                    > max_ratio
                ):
                    results.append((ip, at, event_id, row_id, False))
                    blocked_until = at + ttl
            if results:
                yield pd.DataFrame(
                    results, columns=["ip", "at", "event_id", "row_id", "stopped"]
                )

    return scan_partition
