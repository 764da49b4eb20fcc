"""Compare operators that distribute a hot key across tasks with single-node implementations."""

import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from botsieve.analysis.feeds import compute_consumer_lag
from botsieve.operators import enforcement, joins
from botsieve.operators.asof import as_of_join, forward_fill
from botsieve.operators.median import exact_median
from botsieve.operators.numbering import add_row_numbers
from botsieve.plans import blocklist, blocklist_sql
from botsieve.session import default_settings
from botsieve.streaming.gate import inline_blocking_totals
from tests.support import brute_force
from tests.support.events import event, create_events_df
from tests.support.rows import (
    MICROS_PER_SECOND,
    assert_same_rows,
    from_spark,
    from_sql,
    to_spark,
    collect_sorted_tuples,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Disable partition coalescing and run the test with and without broadcast joins."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with default_settings(spark, settings):
        yield


def test_median_is_exact(spark, either_join):
    rng = random.Random(1)
    rows = [
        ("single", 7, 1),
        ("pair", -3, 1),
        ("pair", 4, 1),
        ("none", None, 1),
        ("none", 5, 0),
    ]
    rows += [("wide", rng.randint(-(2**50), 2**50), 1) for _ in range(1000)]
    rows += [
        ("narrow", 2**50 + rng.randrange(500), rng.randint(1, 3)) for _ in range(1000)
    ]
    rows += [("narrow", 2**50 + 2**38, 1), *(("equal", 9, 2) for _ in range(10))]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        if value is not None and weight:
            values_by_key[key] += [value] * weight
    df = to_spark(spark, "key STRING, value BIGINT, times INT", rows)
    medians_df = exact_median(df, "key", F.col("value"), F.col("times"))
    assert dict(collect_sorted_tuples(medians_df, "key", "median")) == {
        key: median(values) for key, values in values_by_key.items()
    }


def test_rows_are_numbered_across_partitions(spark, either_join):
    rng = random.Random(2)
    rows = [("hot", 5)] * 600 + [
        (rng.choice(["hot", "a", ""]), rng.randrange(50)) for _ in range(300)
    ]
    numbered_df = add_row_numbers(
        to_spark(spark, "key STRING, value INT", rows), ["key"], ["value"], "seq"
    )
    expected = [
        (key, seq, value)
        for key in ("", "a", "hot")
        for seq, (_, value) in enumerate(
            sorted(row for row in rows if row[0] == key), start=1
        )
    ]
    assert collect_sorted_tuples(numbered_df, "key", "seq", "value") == expected


@pytest.mark.parametrize("direction", [1, -1])
def test_as_of_join_matches_nearest_row_within_tolerance(spark, either_join, direction):
    rng = random.Random(3)
    left, right = (
        [
            (row_id, rng.choice("ab"), rng.randint(-200, 200) * MICROS_PER_SECOND)
            for row_id in range(count)
        ]
        for count in (500, 150)
    )
    expected = []
    for row_id, key, ts in left:
        distances = [
            ((ts - right_ts) * direction, right_id)
            for right_id, right_key, right_ts in right
            if right_key == key
        ]
        candidates = [
            (-distance, right_id)
            for distance, right_id in distances
            if 0 <= distance < 5 * MICROS_PER_SECOND
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))
    joined_df = as_of_join(
        to_spark(spark, "number INT, key STRING, time TIMESTAMP", left),
        to_spark(spark, "found INT, key STRING, time TIMESTAMP", right),
        "key",
        left_time="time",
        right_time="time",
        value="found",
        within_s=5,
        forward=direction < 0,
    )
    assert collect_sorted_tuples(joined_df, "number", "found") == expected


def test_clicks_are_voided_when_matches_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    voided_df = blocklist.click_clawback_stream(spark, awkward_dir)
    assert_same_rows(
        from_spark(voided_df),
        from_sql(awkward_dir, blocklist_sql.CLICK_CLAWBACK_STREAM),
    )


def test_enforcement_is_exact_when_most_events_are_deferred(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(enforcement, "_EVENTS_PER_STRETCH", 45)
    rng = random.Random(4)
    ip_timestamps = [("flood", rng.randrange(250, 3500)) for _ in range(1500)]
    ip_timestamps += [("steady", rng.randrange(3500)) for _ in range(150)]
    rows = [
        event(ip, ts, event_id=event_id)
        for event_id, (ip, ts) in enumerate(ip_timestamps)
    ]
    rows += [event("copies", 10, event_id=-1)] * 100
    events_df = create_events_df(spark, rows)
    decisions_df = enforcement.enforce_limits(
        events_df, events_df.limit(0).withColumn("starts_block", F.lit(False))
    )
    totals_df = inline_blocking_totals(
        decisions_df.filter("NOT refused"),
        decisions_df.filter("refused").drop("starts_block"),
    )
    assert_same_rows(from_spark(totals_df), brute_force.blocked_ip_totals(rows))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_with_large_lookup_table_keeps_hot_key_distributed(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    join_key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id"))
    skewed_df = spark.range(9000, numPartitions=6).withColumn("key", join_key)
    lookup_df = (
        spark.range(0, 9000, 3).toDF("key").withColumn("value", F.col("key") * 2)
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.skew_aware_join(skewed_df, lookup_df, ["key"], how)
        assert_same_rows(
            from_spark(joined_df), from_spark(skewed_df.join(lookup_df, "key", how))
        )
        partition_counts_df = joined_df.groupBy("key", F.spark_partition_id()).count()
        assert max(collect_sorted_tuples(partition_counts_df, "count")) <= (750,)


def test_forward_fill_distributes_hot_key_across_partitions(spark):
    hot_key_df = (
        spark.range(0, 1800 * MICROS_PER_SECOND, 18_000)
        .toDF("at")
        .withColumn("ip", F.lit("flood"))
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        filled_df = forward_fill(
            hot_key_df,
            ["ip"],
            F.lit(True),
            600 * MICROS_PER_SECOND,
            strictly_before=True,
        )
        partition_counts_df = (
            filled_df.filter("distance = 18000").groupBy(F.spark_partition_id()).count()
        )
        sizes = [
            size for (size,) in collect_sorted_tuples(partition_counts_df, "count")
        ]
    assert sum(sizes) == 99_999 and max(sizes) < 0.3 * sum(sizes)


def test_enforcement_handles_periodic_bursts_in_at_most_two_passes(spark, monkeypatch):
    monkeypatch.setattr(enforcement, "_EVENTS_PER_STRETCH", 45)
    passes, original_walker = [], enforcement._walker
    monkeypatch.setattr(
        enforcement, "_walker", lambda *args: passes.append(1) or original_walker(*args)
    )
    cycle_offsets = (*range(0, 300, 30), *range(300, 900, 5))
    timestamps = [
        start + offset for start in range(0, 27_000, 900) for offset in cycle_offsets
    ]
    rows = [event("a", ts, event_id=event_id) for event_id, ts in enumerate(timestamps)]
    events_df = create_events_df(spark, rows)
    decisions_df = enforcement.enforce_limits(
        events_df, events_df.limit(0).withColumn("starts_block", F.lit(False))
    )
    totals_df = inline_blocking_totals(
        decisions_df.filter("NOT refused"),
        decisions_df.filter("refused").drop("starts_block"),
    )
    assert_same_rows(from_spark(totals_df), brute_force.blocked_ip_totals(rows))
    assert len(passes) <= 2


def test_consumer_lag_with_many_consumer_groups(spark):
    records_df = spark.range(200_000).selectExpr(
        "0L partition_id", "id record_offset", "timestamp_micros(id) arrival_ts"
    )
    commits_df = spark.range(20_000).selectExpr(
        "string(id) consumer_group",
        "0L partition_id",
        "id * 11 next_offset",
        "now() committed_at",
    )
    lag_df = compute_consumer_lag(records_df, commits_df)
    assert collect_sorted_tuples(
        lag_df, "resume_offset", "pending_records", "oldest_pending_ts"
    ) == [
        (offset, 200_000 - offset, offset) if offset < 200_000 else (offset, 0, None)
        for offset in range(0, 220_000, 11)
    ]
