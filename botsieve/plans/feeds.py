"""Queries for event ingestion, export and feed monitoring."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.analysis import feeds
from botsieve.functions.epoch import timestamp_lit, utc_hour
from botsieve.functions.rules import is_click
from botsieve.jobs.load_test import write_synthetic_events
from botsieve.jobs.repair import repair_time_units
from botsieve.operators.decode import (
    filter_valid_records,
    decode_lines,
    decode_records,
    rejected,
)
from botsieve.operators.events import EVENT_FIELDS
from botsieve.plans.inputs import END_OF_RECORDING, DAY_1_START, read_events, read_raw
from botsieve.sinks.tables import BatchLog, SnapshotTable, UpsertTable
from botsieve.sinks.wire_files import append_wire_lines
from botsieve.sources.replay import (
    write_lines_unordered,
    replay,
    restore_files,
    split_evenly,
    split_files,
    with_source_position,
)
from botsieve.sources.synthetic import Load
from botsieve.sources.tables import read_table
from botsieve.sources.text_files import read_lines, stream_lines
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.hygiene import (
    HEALTH_KEYS,
    start_deduplication,
    start_health_monitor,
)
from botsieve.streaming.ingest import start_archive, start_ingest
from botsieve.workspace import new_scratch_path


def file_to_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event files to a topic, restarting halfway; return the topic's records."""
    work_dir = new_scratch_path(spark, "ingest")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    log_lines_df = read_table(spark, data_dir, "log_lines")
    for batch_df in split_files(log_lines_df, loads=2):
        restore_files(batch_df, f"{work_dir}/files")
        # A file's parts are written in parallel, so a single micro-batch is needed to preserve order.
        lines_df = stream_lines(spark, f"{work_dir}/files", max_files=None)
        start_ingest(lines_df, topic, f"{work_dir}/checkpoint").wait()
    message = F.col("payload").cast("string").alias("message")
    records_df = with_source_position(topic.read(), log_lines_df)
    return records_df.select(
        "file_id", "line_no", "partition_id", "record_offset", message
    )


def archive_log_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event files as they arrive; return hourly event, click and distinct IP counts."""
    work_dir = new_scratch_path(spark, "archive")
    now = timestamp_lit(END_OF_RECORDING)
    archive = BatchLog(spark, f"{work_dir}/events")
    quarantine = BatchLog(spark, f"{work_dir}/quarantine")
    for batch_df in split_files(read_raw(spark, data_dir, "log_lines")):
        write_lines_unordered(batch_df, f"{work_dir}/files")
        lines_df = stream_lines(spark, f"{work_dir}/files")
        start_archive(
            lines_df, archive, quarantine, f"{work_dir}/checkpoint", now
        ).wait()
    grouped_by_hour = archive.read().groupBy(utc_hour("ts").alias("hour_start"))
    return grouped_by_hour.agg(
        F.count("*").alias("event_count"),
        F.count_if(is_click()).alias("click_count"),
        F.count_distinct("ip").alias("ip_count"),
    )


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's valid records into typed events."""
    events_df = filter_valid_records(
        decode_records(read_raw(spark, data_dir, "topic_records"))
    )
    return events_df.select(
        "partition_id", "record_offset", "arrival_ts", *EVENT_FIELDS
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine event-file lines that fail to decode; return them with the rejection reason."""
    quarantine = SnapshotTable(spark, new_scratch_path(spark, "quarantine"))
    return quarantine.replace(
        rejected(decode_lines(read_raw(spark, data_dir, "log_lines")))
    )


def export_wire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ingested events as event files; return each line with its decoded fields."""
    export_dir = new_scratch_path(spark, "export")
    append_wire_lines(read_events(spark, data_dir), export_dir)
    lines_df = decode_lines(read_lines(spark, export_dir))
    return lines_df.select("line_text", "unix_time", "category_id", "ip", "event_type")


def time_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and store the topic's events that were timestamped in seconds or microseconds."""
    output = SnapshotTable(spark, new_scratch_path(spark, "repaired"))
    repaired_df = repair_time_units(read_raw(spark, data_dir, "topic_records"), output)
    return repaired_df.select(
        "partition_id", "record_offset", "ip", "unix_time", "time_unit", "ts"
    )


def load_test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labelled synthetic traffic matching the ingested volume, as a table and event files."""
    work_dir = new_scratch_path(spark, "load-test")
    config = Load(start_s=int(DAY_1_START.timestamp()))
    duration_s = math.ceil(
        read_table(spark, data_dir, "ad_events").count() / config.events_per_second
    )
    return write_synthetic_events(
        spark,
        replace(config, duration_s=duration_s),
        f"{work_dir}/files",
        f"{work_dir}/labelled",
    )


def dedup_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ingested events as a stream; return one row per on-time event."""
    work_dir = new_scratch_path(spark, "dedup")
    output = BatchLog(spark, f"{work_dir}/events")
    for events_df in replay(
        split_evenly(read_events(spark, data_dir), "arrival_ts"), f"{work_dir}/feed"
    ):
        start_deduplication(events_df, output, f"{work_dir}/checkpoint").wait()
    return output.read().drop("batch_id")


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the health monitor; return its counts per partition and interval."""
    work_dir = new_scratch_path(spark, "feed-health")
    table = UpsertTable(spark, f"{work_dir}/counts", HEALTH_KEYS)
    batches = split_evenly(read_raw(spark, data_dir, "topic_records"), "arrival_ts")
    for records_df in replay(batches, f"{work_dir}/feed"):
        start_health_monitor(records_df, table, f"{work_dir}/checkpoint").wait()
    return table.read().drop("batch_id")


def topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw messages in the topic."""
    return feeds.preview_messages(read_table(spark, data_dir, "topic_records"))


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume offset and lag for each consumer group and partition."""
    return feeds.compute_consumer_lag(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "offset_commits"),
    )


def wire_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types received each day to detect schema drift."""
    return feeds.profile_json_keys(read_raw(spark, data_dir, "topic_records"))


def event_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ingested events per arrival hour."""
    return feeds.compute_hourly_quality_metrics(
        read_table(spark, data_dir, "ad_events")
    )


def clock_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with events that a detector drops because of clock skew or late arrival."""
    return feeds.clock_losses(read_events(spark, data_dir))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles to detect stalled collectors."""
    return feeds.estimate_hourly_delay_quantiles(read_events(spark, data_dir))
