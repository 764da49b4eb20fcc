"""Reports on the input feeds: consumer lag, message schema, data quality and arrival delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import (
    micros_to_seconds,
    micros_between,
    utc_date,
    utc_hour,
)
from botsieve.functions.integers import floor_div
from botsieve.functions.rules import is_click, is_view
from botsieve.functions.wire import json_type, json_members, decode_utf8
from botsieve.operators.decode import with_parsed_json
from botsieve.operators.events import is_complete, is_future, is_stale
from botsieve.operators.joins import cross_join_options, skew_aware_join
from botsieve.operators.median import exact_median
from botsieve.settings import DEFAULT_TIMING, Timing
from botsieve.workspace import materialize

_OFFSETS_PER_BLOCK = 2**16


def preview_messages(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the topic's earliest messages as text, valid or not, numbered by ``seq``."""
    sort_keys = ["arrival_ts", "partition_id", "record_offset"]
    earliest = records.orderBy(*sort_keys).limit(limit)
    return earliest.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("seq"),
        "partition_id",
        "record_offset",
        "arrival_ts",
        decode_utf8(F.col("payload")).alias("message"),
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition.

    Ties on commit time resolve to the smallest offset.
    """
    latest_then_smallest = F.struct("committed_at", F.bitwise_not("next_offset"))
    return commits.groupBy("consumer_group", "partition_id").agg(
        F.max_by("next_offset", latest_then_smallest).alias("next_offset")
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the resume offset and lag for each consumer group and partition.

    A group resumes at the earliest retained record if its committed offset is missing or precedes
    that record. Records are counted once, regardless of the number of groups.
    """
    partitions = records.groupBy("partition_id").agg(
        F.min("record_offset").alias("earliest")
    )
    resume_offset = F.greatest("next_offset", "earliest").alias("resume_offset")
    positions = materialize(
        cross_join_options(partitions, commits.select("consumer_group").distinct())
        .join(
            get_committed_offsets(commits), ["consumer_group", "partition_id"], "left"
        )
        .select("consumer_group", "partition_id", resume_offset),
        "positions",
    )
    join_keys = ["partition_id", "resume_offset"]
    lag_by_offset = _compute_lag_from_offsets(
        records, positions.select(*join_keys).distinct()
    )
    return positions.join(lag_by_offset, join_keys).select(
        *positions.columns, "pending_records", "oldest_pending_ts"
    )


def _compute_lag_from_offsets(
    records: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Compute the lag from each start offset: the rest of its offset block plus all later blocks.

    Blocks that contain no start offset are pre-aggregated to one row before any shuffle.
    """
    block_keys = ["partition_id", "block"]
    offset = F.col("resume_offset")
    start_offsets = start_offsets.withColumn(
        "block", floor_div(offset, _OFFSETS_PER_BLOCK)
    )
    start_blocks = start_offsets.select(
        *block_keys, F.lit(True).alias("has_start")
    ).distinct()
    records_with_block = records.withColumn(
        "block", floor_div(F.col("record_offset"), _OFFSETS_PER_BLOCK)
    )
    offset_counts = materialize(
        skew_aware_join(records_with_block, start_blocks, block_keys, "left")
        .withColumn("resume_offset", F.when(F.col("has_start"), F.col("record_offset")))
        .unionByName(start_offsets, allowMissingColumns=True)
        .groupBy(*block_keys, offset)
        .agg(
            F.count("record_offset").alias("records"),
            F.min("arrival_ts").alias("oldest"),
        ),
        "offset-runs",
    )
    aggs = {"records": F.sum("records"), "oldest": F.min("oldest")}
    block_desc_window = Window.partitionBy("partition_id").orderBy(F.desc("block"))
    later_blocks_window = block_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    later_block_totals = (
        offset_counts.groupBy(*block_keys)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .withColumns(
            {
                f"later_{name}": agg.over(later_blocks_window)
                for name, agg in aggs.items()
            }
        )
        .drop(*aggs)
    )
    offset_desc_window = Window.partitionBy(*block_keys).orderBy(offset.desc())
    pending_records = aggs["records"].over(offset_desc_window) + F.coalesce(
        "later_records", F.lit(0)
    )
    oldest_pending_ts = F.least(aggs["oldest"].over(offset_desc_window), "later_oldest")
    return offset_counts.join(later_block_totals, block_keys).withColumns(
        {"pending_records": pending_records, "oldest_pending_ts": oldest_pending_ts}
    )


def profile_json_keys(records: DataFrame) -> DataFrame:
    """Count messages by arrival date, top-level JSON key and value type."""
    return (
        with_parsed_json(records, decode_utf8(F.col("payload")))
        .select(
            "arrival_ts",
            F.explode(json_members(F.col("document"))).alias("key_name", "value"),
        )
        .groupBy(
            utc_date("arrival_ts").alias("arrival_date"),
            "key_name",
            json_type(F.col("value")).alias("value_kind"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("arrival_ts").alias("first_arrival_ts"),
        )
    )


def compute_hourly_quality_metrics(
    raw_events: DataFrame, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Count duplicate, incomplete, unknown-type, future-dated and stale rows per arrival hour."""
    arrival_ts = F.col("arrival_ts")
    complete = is_complete()
    return raw_events.groupBy(utc_hour(arrival_ts).alias("hour_start")).agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct("event_id")).alias("replayed_rows"),
        F.count_if(~complete).alias("incomplete_rows"),
        F.count_if(complete & ~is_click() & ~is_view()).alias("other_type_rows"),
        F.count_if(complete & is_future(arrival_ts)).alias("future_rows"),
        F.count_if(complete & is_stale(arrival_ts, timing.window_s)).alias(
            "stale_rows"
        ),
    )


def clock_losses(events: DataFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Find IPs with events that a detector drops as future-dated or stale on arrival.

    The median age of all of an IP's events distinguishes clock skew from occasional late data.
    """
    arrival_ts = F.col("arrival_ts")
    affected_ips = materialize(
        events.groupBy("ip")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_future(arrival_ts)).alias("future_events"),
            F.count_if(is_stale(arrival_ts, timing.window_s)).alias("stale_events"),
        )
        .filter(F.col("future_events") + F.col("stale_events") > 0),
        "clock-losses",
    )
    ages = events.select("ip", micros_between("ts", arrival_ts).alias("age"))
    ages = materialize(
        skew_aware_join(ages, affected_ips.select("ip"), ["ip"]), "clock-losses"
    )
    median_age_s = micros_to_seconds(F.col("median")).alias("median_age_s")
    return affected_ips.join(
        exact_median(ages, "ip", F.col("age")).select("ip", median_age_s), "ip"
    )


def estimate_hourly_delay_quantiles(
    events: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate hourly arrival delay quantiles, with relative rank error at most ``1 / accuracy``."""
    delay = micros_to_seconds(micros_between("ts", "arrival_ts"))
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    estimates = F.percentile_approx(delay, list(quantiles.values()), accuracy)
    return events.groupBy(utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count("*").alias("event_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(delay).alias("max_s"),
    )
