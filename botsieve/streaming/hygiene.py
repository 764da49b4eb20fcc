"""Streaming deduplication and data quality monitoring. Both jobs expect input in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.wire import TimeUnit
from botsieve.operators.decode import decode_records
from botsieve.operators.events import EVENT_FIELDS, is_future, is_stale
from botsieve.settings import DEFAULT_TIMING, Timing
from botsieve.sinks.tables import BatchLog, UpsertTable
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, start

HEALTH_KEYS = ("interval_start", "partition_id")


def start_deduplication(
    events: DataFrame,
    output: BatchLog,
    checkpoint: str,
    timing: Timing = DEFAULT_TIMING,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Deduplicate complete events, emitting each in the batch where it first occurs.

    Future-dated events and those older than the watermark delay are dropped, so state can be
    evicted after that delay. This aggregates rather than calling ``dropDuplicates``, which has no
    map-side combine and would send every duplicate of a hot key through one task.
    """
    arrival = F.col("arrival_ts")
    deduped = (
        events.filter(
            ~is_future(arrival) & ~is_stale(arrival, timing.watermark_delay_s)
        )
        .withColumn("batch_time", F.current_timestamp())
        .withWatermark("ts", f"{timing.watermark_delay_s} seconds")
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.min("event_id").alias("event_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
    return start(deduped, output.append, checkpoint, trigger, "update")


def start_health_monitor(
    records: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    timing: Timing = DEFAULT_TIMING,
    unit: TimeUnit = TimeUnit.MILLISECONDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Upsert total, rejected, future-dated and stale record counts, keyed by ``HEALTH_KEYS``."""
    arrival = F.col("arrival_ts")
    is_valid = F.col("reason").isNull()
    counts = (
        decode_records(records, unit)
        # State is one small row per partition and interval, so a long watermark delay is cheap.
        .withWatermark("arrival_ts", "1 day")
        .groupBy(F.window(arrival, f"{timing.window_s} seconds"), "partition_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~is_valid).alias("rejected_count"),
            F.count_if(is_valid & is_future(arrival)).alias("future_count"),
            F.count_if(is_valid & is_stale(arrival, timing.window_s)).alias(
                "stale_count"
            ),
        )
    )
    counts = counts.select(
        F.col("window.start").alias("interval_start"), *counts.columns[1:]
    )
    return start(counts, table.upsert, checkpoint, trigger, "update")
