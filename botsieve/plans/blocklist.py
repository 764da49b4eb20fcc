"""Queries for maintaining, auditing and enforcing the blocklist."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import blocks as reports
from botsieve.functions.epoch import timestamp_lit
from botsieve.jobs import blocklist as upkeep
from botsieve.operators import blocks
from botsieve.plans.inputs import SNAPSHOT_TIME, read_events
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.sources.replay import replay, split_evenly
from botsieve.sources.tables import read_table
from botsieve.streaming.blocks import start_alerts, start_blocklist_upserts
from botsieve.streaming.clawback import start_clawback
from botsieve.streaming.gate import inline_blocking_totals, start_inline_blocking
from botsieve.workspace import new_scratch_path


def blocklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into a copy of the stored blocklist; return each row's merge outcome."""
    blocklist = TableBlocklist(spark, new_scratch_path(spark, "blocklist"))
    blocklist.upsert(read_table(spark, data_dir, "blocked_ips"))
    return upkeep.merge_writes(blocklist, _read_block_writes(spark, data_dir))


def blocklist_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the writes into a copy of the stored blocklist; return its active rows."""
    work_dir = new_scratch_path(spark, "blocklist-stream")
    now = timestamp_lit(SNAPSHOT_TIME)
    blocklist = TableBlocklist(spark, f"{work_dir}/blocklist", purge_at=now)
    blocklist.upsert(
        read_table(spark, data_dir, "blocked_ips").filter(blocks.is_active(now))
    )
    for writes_df in replay(
        split_evenly(_read_block_writes(spark, data_dir), "blocked_at"),
        f"{work_dir}/feed",
    ):
        start_blocklist_upserts(
            writes_df, blocklist, f"{work_dir}/checkpoint", now
        ).wait()
    return blocklist.live(now)


def blocklist_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the blocklist from the write log as of the snapshot time."""
    return blocks.get_active_writes(
        _read_block_writes(spark, data_dir), timestamp_lit(SNAPSHOT_TIME)
    )


def blocklist_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten active rows from the stored blocklist."""
    blocklist_df = read_table(spark, data_dir, "blocked_ips")
    return reports.preview_active_blocks(blocklist_df, timestamp_lit(SNAPSHOT_TIME))


def block_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods during which each IP was blocked."""
    return blocks.merge_block_periods(_read_block_writes(spark, data_dir))


def blocklist_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of blocked IPs at each tick."""
    return reports.compute_blocklist_size_timeline(_read_block_writes(spark, data_dir))


def blocklist_delta_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five-minute change feed for the ad servers."""
    output = SnapshotTable(spark, new_scratch_path(spark, "delta-feed"))
    return upkeep.publish_changes(_read_block_writes(spark, data_dir), output)


def block_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the write log as of the snapshot time; return the retained rows."""
    log_table = SnapshotTable(spark, new_scratch_path(spark, "block-log"))
    log_table.replace(_read_block_writes(spark, data_dir))
    return upkeep.compact_log(log_table, timestamp_lit(SNAPSHOT_TIME))


def blocklist_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs that differ between the stored blocklist and the write log at the snapshot time."""
    blocklist_df = read_table(spark, data_dir, "blocked_ips")
    return reports.reconcile_blocklist(
        blocklist_df, _read_block_writes(spark, data_dir), timestamp_lit(SNAPSHOT_TIME)
    )


def block_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new blocks, renewals and replayed rows per hour and detector."""
    return reports.summarize_hourly_writes(_read_block_writes(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs blocked again after a block expired, as candidates for longer bans."""
    return reports.find_reblocked_addresses(_read_block_writes(spark, data_dir))


def blocked_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and write ingested events as clean, blocked or invalid; return each verdict."""
    output = SnapshotTable(spark, new_scratch_path(spark, "traffic-split"))
    events_df = read_table(spark, data_dir, "ad_events")
    classified_df = upkeep.write_traffic_by_verdict(
        events_df, _read_block_writes(spark, data_dir), output
    )
    return classified_df.select("event_id", "ip", "verdict", "write_id")


def blocklist_filter_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bloom filter of all blocked IPs and check the traffic against it."""
    bloom_filter_table = SnapshotTable(
        spark, new_scratch_path(spark, "blocklist-filter")
    )
    upkeep.publish_bloom_filter(_read_block_writes(spark, data_dir), bloom_filter_table)
    return upkeep.screen_addresses(
        read_table(spark, data_dir, "ad_events"), bloom_filter_table
    )


def block_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the writes; return the alerts emitted when IPs are blocked or released."""
    work_dir = new_scratch_path(spark, "alerts")
    output = BatchLog(spark, f"{work_dir}/alerts")
    for writes_df in replay(
        split_evenly(_read_block_writes(spark, data_dir), "blocked_at"),
        f"{work_dir}/feed",
    ):
        start_alerts(writes_df, output, f"{work_dir}/checkpoint").wait()
    return output.read().drop("batch_id")


def inline_blocking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingested events through inline blocking; return totals per blocked IP."""
    work_dir = new_scratch_path(spark, "gate")
    allowed_log = BatchLog(spark, f"{work_dir}/admitted")
    blocked_log = BatchLog(spark, f"{work_dir}/refused")
    for events_df in replay(
        split_evenly(read_events(spark, data_dir), "arrival_ts"), f"{work_dir}/feed"
    ):
        start_inline_blocking(
            events_df, allowed_log, blocked_log, f"{work_dir}/checkpoint"
        ).wait()
    return inline_blocking_totals(allowed_log.read(), blocked_log.read())


def click_clawback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and block-write streams; return the clicks voided by a block."""
    work_dir = new_scratch_path(spark, "clawback")
    output = BatchLog(spark, f"{work_dir}/void-clicks")
    event_replay = replay(
        split_evenly(read_events(spark, data_dir), "arrival_ts"), f"{work_dir}/events"
    )
    write_replay = replay(
        split_evenly(_read_block_writes(spark, data_dir), "blocked_at"),
        f"{work_dir}/writes",
    )
    for events_df, writes_df in zip(event_replay, write_replay, strict=True):
        start_clawback(events_df, writes_df, output, f"{work_dir}/checkpoint").wait()
    return output.read().drop("batch_id")


def _read_block_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_writes")
