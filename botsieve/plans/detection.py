"""End-to-end queries for both detectors: streaming, checkpoint recovery and batch backfills."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.epoch import timestamp_lit
from botsieve.jobs.backfill import (
    backfill_archived_day,
    backfill_trailing,
    backfill_windowed,
)
from botsieve.jobs.corrections import (
    apply_corrections,
    compute_detections_and_corrections,
)
from botsieve.jobs.shared_blocklist import run_detectors_with_shared_blocklist
from botsieve.operators.blocks import ENTRY_COLUMNS, METRIC_COLUMNS, merge_block_periods
from botsieve.operators.detectors import evaluate_rules_at_tick, windowed_detections
from botsieve.operators.events import drop_future_events
from botsieve.plans.inputs import (
    END_OF_RECORDING,
    DAY_2_START,
    SNAPSHOT_TIME,
    DAY_3_START,
    read_events,
    read_raw,
)
from botsieve.settings import Thresholds, Timing
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.detections import BATCH_LOGGER, DetectorSink
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.sources.clocks import ManualClock
from botsieve.sources.replay import (
    write_lines_unordered,
    replay,
    restore_topic,
    split_at_times,
)
from botsieve.sources.site_events import to_ad_events
from botsieve.sources.tables import read_table, stream_table, table_path
from botsieve.sources.text_files import stream_lines
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.chain import Chain
from botsieve.streaming.consumers import ConsumerGroup
from botsieve.streaming.ingest import start_archive
from botsieve.streaming.tick_log import TickLog
from botsieve.streaming.trailing import start_trailing_detector
from botsieve.streaming.windowed import start_final_detections, start_windowed_detector
from botsieve.workspace import new_scratch_path

# Site events are sparse, so they use a two-day window and lower thresholds.
SITE_THRESHOLDS = Thresholds(max_requests=8, max_categories=7, max_ratio=2)
SITE_TIMING = Timing(window_s=172_800, slide_s=8_640)


def windowed_detector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic through the event-time detector; return its audit log of detections."""
    work_dir = new_scratch_path(spark, "windowed-stream")
    sink = DetectorSink(spark, work_dir)
    records_df = stream_table(spark, data_dir, "topic_records")
    start_windowed_detector(
        records_df, sink, f"{work_dir}/checkpoint", timestamp_lit(END_OF_RECORDING)
    ).wait()
    return sink.audit.read().drop("blocked_at", "detector", "batch_id")


def windowed_detector_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the event-time detector at the snapshot time and resume it; return its blocklist."""
    work_dir = new_scratch_path(spark, "windowed-restart")
    sink = DetectorSink(spark, work_dir)
    batches = split_at_times(
        read_events(spark, data_dir), "arrival_ts", [SNAPSHOT_TIME]
    )
    for events_df in replay(batches, f"{work_dir}/feed"):
        start_windowed_detector(
            events_df, sink, f"{work_dir}/checkpoint", F.col("arrival_ts")
        ).wait()
    run_no = (F.col("write_id") + 1).cast("int")
    return sink.blocklist.rows().select(
        "ip", *METRIC_COLUMNS, run_no.alias("run_no"), "window_end"
    )


def closed_window_detections_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingested events in three batches; return the detections for closed windows."""
    work_dir = new_scratch_path(spark, "closed-windows")
    output = BatchLog(spark, f"{work_dir}/detections")
    batches = split_at_times(
        read_events(spark, data_dir), "arrival_ts", [DAY_2_START, SNAPSHOT_TIME]
    )
    for events_df in replay(batches, f"{work_dir}/feed"):
        start_final_detections(
            events_df, output, f"{work_dir}/checkpoint", F.col("arrival_ts")
        ).wait()
    return output.read().drop("batch_id")


def trailing_detector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic through the trailing detector; return its full blocklist."""
    sink = DetectorSink(spark, new_scratch_path(spark, "trailing-stream"))
    _replay_trailing(spark, data_dir, sink, stops=[])
    return sink.blocklist.rows().select(*ENTRY_COLUMNS)


def trailing_detector_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the trailing detector at the snapshot time and resume it; return its audit log."""
    sink = DetectorSink(spark, new_scratch_path(spark, "trailing-restart"))
    _replay_trailing(spark, data_dir, sink, stops=[SNAPSHOT_TIME])
    audit_df = sink.audit.read()
    return audit_df.withColumnRenamed("window_end", "tick").drop(
        "blocked_at", "detector", "batch_id"
    )


def detector_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trailing detector across a restart with logging enabled; return per-tick counts."""
    work_dir = new_scratch_path(spark, "run-log")
    sink = DetectorSink(spark, work_dir)
    tick_log = TickLog(spark, work_dir, sink)
    previous_level = BATCH_LOGGER.level
    BATCH_LOGGER.setLevel(logging.INFO)
    try:
        _replay_trailing(
            spark, data_dir, sink, stops=[SNAPSHOT_TIME], after_batch=[tick_log.record]
        )
    finally:
        BATCH_LOGGER.setLevel(previous_level)
    return tick_log.read()


def consumer_group_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trailing detector from committed offsets, then after a reset; return its commits."""
    work_dir = new_scratch_path(spark, "consumer-group")
    topic = restore_topic(
        read_raw(spark, data_dir, "topic_records"), f"{work_dir}/topic"
    )
    clock = ManualClock(spark, f"{work_dir}/clock")
    blocklist = TableBlocklist(spark, f"{work_dir}/blocked")
    clock.advance_to(None)
    consumer_group = ConsumerGroup(spark, work_dir, "trailing_detector")
    consumer_group.seek(read_table(spark, data_dir, "offset_commits"))
    consumer_group.start(topic, clock.stream(), blocklist).wait()
    resumed_commits_df = consumer_group.commits()
    consumer_group.reset()
    consumer_group.start(topic, clock.stream(), blocklist).wait()
    return resumed_commits_df.unionByName(consumer_group.commits()).select(
        "run_no",
        "partition_id",
        "committed_at",
        "from_offset",
        "next_offset",
        "record_count",
    )


def shared_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors concurrently against one blocklist; return it with write counts per IP."""
    work_dir = new_scratch_path(spark, "shared-blocklist")
    audit_df = run_detectors_with_shared_blocklist(
        read_events(spark, data_dir), work_dir
    )
    return (
        TableBlocklist(spark, f"{work_dir}/blocklist")
        .rows()
        .select(
            "ip",
            *METRIC_COLUMNS,
            F.col("writer").alias("detector"),
            "blocked_at",
            "expires_at",
        )
        .join(audit_df.groupBy("ip").agg(F.count("*").alias("writes")), "ip")
    )


def files_to_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event files through the full pipeline; return each IP's block periods."""
    pipeline = _build_replay_pipeline(spark, data_dir)
    pipeline.replay()
    return merge_block_periods(pipeline.sink.audit.read(), write_id="window_end").drop(
        "peak_requests"
    )


def live_broker_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the live service on the recorded files; return the blocked IPs once it is idle.

    This is the long-running job behind ``botsieve run``, using wall-clock time, with a file-backed
    topic and a Parquet blocklist in place of Kafka and Cassandra. It uses the windowed detector
    because the trailing detector ignores stale events.
    """
    pipeline = _build_replay_pipeline(spark, data_dir)
    pipeline.start("windowed").stop_when_idle()
    return pipeline.sink.blocklist.live(timestamp_lit(datetime.now(UTC)))


def landed_events_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs flagged as bots in the ingested events, per event-time window."""
    return windowed_detections(
        drop_future_events(read_events(spark, data_dir), F.col("arrival_ts"))
    )


def windowed_detector_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill windowed detections from the archived event files; return the stored detections."""
    work_dir = new_scratch_path(spark, "windowed-backfill")
    write_lines_unordered(read_raw(spark, data_dir, "log_lines"), f"{work_dir}/files")
    return backfill_windowed(
        spark,
        f"{work_dir}/files",
        f"{work_dir}/detections",
        f"{work_dir}/quarantine",
        END_OF_RECORDING,
    )


def archived_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event files, then backfill the last day, reading only its date partitions."""
    work_dir = new_scratch_path(spark, "archive-backfill")
    now = timestamp_lit(END_OF_RECORDING)
    archive = BatchLog(spark, f"{work_dir}/events")
    quarantine = BatchLog(spark, f"{work_dir}/quarantine")
    write_lines_unordered(read_raw(spark, data_dir, "log_lines"), f"{work_dir}/files")
    lines_df = stream_lines(spark, f"{work_dir}/files")
    start_archive(lines_df, archive, quarantine, f"{work_dir}/checkpoint", now).wait()
    return backfill_archived_day(
        spark, f"{work_dir}/events", DAY_3_START.date(), f"{work_dir}/detections"
    )


def trailing_detector_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every tick from the ingested events; return the stored detections."""
    output_path = new_scratch_path(spark, "trailing-backfill")
    return backfill_trailing(spark, table_path(data_dir, "ad_events"), output_path)


def tick_snapshot_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's trailing-window metrics and rule violations at the snapshot time."""
    return evaluate_rules_at_tick(read_events(spark, data_dir), SNAPSHOT_TIME)


def site_events_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed detector on the website's events; return the detections."""
    events_df = to_ad_events(spark.read.parquet(table_path(data_dir, "events")))
    return windowed_detections(events_df, SITE_THRESHOLDS, SITE_TIMING)


def late_data_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the provisional detections and correct them for late events; return the corrections."""
    table = SnapshotTable(spark, new_scratch_path(spark, "corrected-detections"))
    provisional_df, corrections_df = compute_detections_and_corrections(
        read_events(spark, data_dir)
    )
    table.replace(provisional_df)
    apply_corrections(table, corrections_df)
    final_requests = F.col("request_count").alias("final_requests")
    return corrections_df.select(
        "window_end", "ip", "correction", "provisional_requests", final_requests
    )


def _replay_trailing(
    spark: SparkSession,
    data_dir: str,
    sink: DetectorSink,
    stops: Sequence[datetime],
    **options,
) -> None:
    """Run the trailing detector over the recorded topic, restarting after each time in ``stops``."""
    work_dir = new_scratch_path(spark, "trailing-replay")
    clock = ManualClock(spark, f"{work_dir}/clock")
    # A tick includes records that arrive exactly at its timestamp, so split just after it.
    split_times = [stop + timedelta(microseconds=1) for stop in stops]
    batches = split_at_times(
        read_raw(spark, data_dir, "topic_records"), "arrival_ts", split_times
    )
    for records_df, stop in zip(batches, [*stops, None]):
        topic = restore_topic(records_df, f"{work_dir}/topic")
        clock.advance_to(stop)
        start_trailing_detector(
            topic, clock.stream(), sink, f"{work_dir}/checkpoint", **options
        ).wait()


def _build_replay_pipeline(spark: SparkSession, data_dir: str) -> Chain:
    work_dir = new_scratch_path(spark, "chain")
    write_lines_unordered(read_raw(spark, data_dir, "log_lines"), f"{work_dir}/files")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    return Chain(
        spark,
        f"{work_dir}/files",
        topic,
        DetectorSink(spark, work_dir),
        f"{work_dir}/checkpoint",
    )
