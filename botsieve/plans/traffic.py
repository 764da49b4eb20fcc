"""Query plans for per-IP profiles and overall traffic statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.analysis import behaviour, traffic
from botsieve.jobs.audience import roll_up_sketches, write_sketches
from botsieve.jobs.daily_profiles import DailyProfiles
from botsieve.operators import profiles
from botsieve.operators.sketches import estimate_window_categories
from botsieve.plans.inputs import DAY_2_START, SNAPSHOT_TIME, DAY_3_START, read_events
from botsieve.sinks.tables import SnapshotTable, UpsertTable
from botsieve.sources.replay import replay, split_at_times
from botsieve.streaming.windowed import PROFILE_KEYS, start_profile_upserts
from botsieve.workspace import new_scratch_path


def ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's profile over its full history."""
    return profiles.ip_profiles(read_events(spark, data_dir))


def window_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's profile per sliding window, without applying the detection rules."""
    return profiles.window_profiles(read_events(spark, data_dir))


def window_categories_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct categories per window and IP, as the streaming detector does."""
    return estimate_window_categories(read_events(spark, data_dir))


def window_profiles_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingested events in three batches and return the latest version of each profile."""
    work_dir = new_scratch_path(spark, "late-profiles")
    table = UpsertTable(
        spark, f"{work_dir}/profiles", PROFILE_KEYS, time_key="window_end"
    )
    batches = split_at_times(
        read_events(spark, data_dir), "arrival_ts", [DAY_2_START, SNAPSHOT_TIME]
    )
    for events in replay(batches, f"{work_dir}/feed"):
        start_profile_upserts(
            events, table, f"{work_dir}/checkpoint", F.col("arrival_ts")
        ).wait()
    return table.read().withColumn("last_batch", F.col("batch_id") + 1).drop("batch_id")


def incremental_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events into the daily profiles one arrival day at a time and return the final table."""
    table = DailyProfiles(spark, new_scratch_path(spark, "daily-profiles"))
    batches = split_at_times(
        read_events(spark, data_dir), "arrival_ts", [DAY_2_START, DAY_3_START]
    )
    for batch_id, events in enumerate(batches):
        table.merge(events, batch_id)
    return table.read()


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each IP's events and apply the detection rules to each session."""
    return behaviour.visits(read_events(spark, data_dir))


def ip_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timing regularity and category diversity features for each IP."""
    return behaviour.compute_timing_and_diversity_stats(read_events(spark, data_dir))


def clicks_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each IP's clicks with no preceding view or an implausibly low view-to-click latency."""
    return behaviour.compute_click_latency_stats(read_events(spark, data_dir))


def top_ips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by request count for each hour."""
    return traffic.get_hourly_top_addresses(read_events(spark, data_dir))


def heavy_hitter_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that account for at least 0.5% of a day's traffic."""
    return traffic.find_daily_heavy_hitters(read_events(spark, data_dir))


def category_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks and views per category, with and without bot traffic."""
    return traffic.compute_bot_share_by_category(read_events(spark, data_dir))


def category_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly click spikes per category and report the top contributing IP."""
    return traffic.detect_click_spikes(read_events(spark, data_dir))


def distinct_ips_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct-IP sketches per day and category and return estimates at each rollup level."""
    sketch_table = SnapshotTable(spark, new_scratch_path(spark, "audience"))
    write_sketches(read_events(spark, data_dir), sketch_table)
    return roll_up_sketches(sketch_table.read())
