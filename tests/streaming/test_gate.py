"""Test scan volume, hot keys and edge cases in inline blocking. All traffic is synthetic."""

import pytest
from pyspark.sql import functions as F

from botsieve.operators import enforcement
from botsieve.session import default_settings
from botsieve.settings import Timing
from botsieve.sinks.tables import BatchLog
from botsieve.sources.replay import replay
from botsieve.streaming.gate import inline_blocking_totals, start_inline_blocking
from tests.support import brute_force
from tests.support.events import event, create_events_df
from tests.support.rows import assert_same_rows, from_spark, collect_sorted_tuples
from tests.support.shuffles import measure_scanned_rows


@pytest.fixture(autouse=True)
def large_batches(spark, monkeypatch):
    """Force a second pass for hot keys and limit auto-broadcast to tables of a row or two."""
    monkeypatch.setattr(enforcement, "_EVENTS_PER_STRETCH", 45)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "60"}):
        yield


def run_inline_blocking(spark, base_dir, batches):
    """Return the admitted events, the refused events and the total number of rows scanned."""
    admitted_log = BatchLog(spark, f"{base_dir}/admitted")
    refused_log = BatchLog(spark, f"{base_dir}/refused")

    def run_and_count_scanned_rows(events_df):
        return measure_scanned_rows(
            spark,
            lambda: start_inline_blocking(
                events_df, admitted_log, refused_log, f"{base_dir}/checkpoint"
            ).wait(),
        )[1]

    streams = replay(
        (create_events_df(spark, rows) for rows in batches), f"{base_dir}/feed"
    )
    scanned_rows = sum(map(run_and_count_scanned_rows, streams))
    return admitted_log.read(), refused_log.read(), scanned_rows


def test_avoids_redundant_batch_scans(spark, tmp_path):
    ip_times = [(f"quiet-{n}", n % 3000) for n in range(20_000)]
    ip_times += [("flood", ts) for ts in range(300, 3000, 5)]
    rows = [
        event(ip, ts, event_id=event_id) for event_id, (ip, ts) in enumerate(ip_times)
    ]
    admitted_df, refused_df, scanned_rows = run_inline_blocking(spark, tmp_path, [rows])
    assert_same_rows(
        from_spark(inline_blocking_totals(admitted_df, refused_df)),
        brute_force.blocked_ip_totals(rows),
    )
    assert scanned_rows < 8.5 * len(rows)


def test_handles_duplicates_null_ips_and_empty_batch(spark, tmp_path):
    high_rate_times = range(300, 1500, 5)
    low_rate_times = range(1500, 6000, 250)
    rows = [event("", ts, event_id=ts) for ts in (*high_rate_times, *low_rate_times)]
    rows += [event("", 6100, event_id=6100)] * 60 + [event(None, 400, event_id=-1)] * 30
    # Reaches six categories across two time buckets; neither bucket alone exceeds the threshold.
    rows += [event("astride", 597 + n, category_id=n, event_id=n) for n in range(7)]
    split_ts = event("", 700)["arrival_ts"]
    early_rows = [row for row in rows if row["arrival_ts"] < split_ts]
    late_rows = [row for row in rows if row["arrival_ts"] >= split_ts]
    admitted_df, refused_df, _ = run_inline_blocking(
        spark, tmp_path, [early_rows, [], late_rows]
    )
    expected = brute_force.blocked_ip_totals(brute_force.drop_incomplete_rows(rows))
    assert_same_rows(
        from_spark(inline_blocking_totals(admitted_df, refused_df)), expected
    )
    assert (
        collect_sorted_tuples(admitted_df.filter("ip IS NULL"), "starts_block")
        == [(False,)] * 30
    )


@pytest.mark.parametrize("lifetime_s", [600, 1000])
def test_hot_key_events_keep_input_partitioning(spark, lifetime_s):
    hot_key_df = spark.range(8000, numPartitions=8).selectExpr(
        "id event_id",
        "'flood' ip",
        "1 category_id",
        "'view' event_type",
        "timestamp_millis(1100000 + id) arrival_ts",
    )
    history_df = hot_key_df.limit(0).withColumn("starts_block", F.lit(False))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        decisions_df = enforcement.enforce_limits(
            hot_key_df, history_df, timing=Timing(block_ttl_s=lifetime_s)
        )
        partition_counts_df = (
            decisions_df.filter("refused").groupBy(F.spark_partition_id()).count()
        )
        assert (
            collect_sorted_tuples(partition_counts_df, "count")
            == [(979,)] + [(1000,)] * 7
        )
