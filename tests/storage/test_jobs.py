"""Test the persisted output of the batch jobs."""

import json
import math
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from botsieve.jobs.backfill import backfill_windowed
from botsieve.jobs.blocklist import (
    compact_log,
    merge_writes,
    publish_bloom_filter,
    screen_addresses,
)
from botsieve.jobs.corrections import (
    apply_corrections,
    compute_detections_and_corrections,
)
from botsieve.jobs.daily_profiles import DailyProfiles
from botsieve.jobs.load_test import write_synthetic_events
from botsieve.operators.detectors import windowed_detections
from botsieve.plans.inputs import read_events
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.tables import SnapshotTable
from botsieve.sources.synthetic import Load, generate_traffic
from tests.support.events import (
    BASE_UNIX_TIME,
    at,
    event,
    create_events_df,
    create_blocklist_writes_df,
)
from tests.support.rows import assert_same_rows, from_spark, collect_sorted_tuples

WRITES = [("a", 0, 30), ("a", 300, 22), ("b", 0, 25)]


def timestamp_literal(seconds):
    return F.timestamp_micros(F.lit(at(seconds)))


def test_blocklist_keeps_latest_write_until_expiry(spark, tmp_path):
    blocklist = TableBlocklist(spark, str(tmp_path))
    blocklist.upsert(create_blocklist_writes_df(spark, WRITES))
    blocklist.upsert(create_blocklist_writes_df(spark, [("a", 100, 99)]))
    for seconds, expected in {
        599: [("a", 22), ("b", 25)],
        600: [("a", 22)],
        900: [],
    }.items():
        assert (
            collect_sorted_tuples(
                blocklist.live(timestamp_literal(seconds)), "ip", "request_count"
            )
            == expected
        )


def test_blocklist_purges_expired_rows(spark, tmp_path):
    blocklist = TableBlocklist(spark, str(tmp_path), purge_at=timestamp_literal(600))
    blocklist.upsert(create_blocklist_writes_df(spark, WRITES))
    assert collect_sorted_tuples(blocklist.rows(), "ip") == [("a",)]


def test_merge_writes_is_idempotent(spark, tmp_path):
    blocklist = TableBlocklist(spark, str(tmp_path))
    writes_df = create_blocklist_writes_df(spark, WRITES)
    for outcome in ("inserted", "kept"):
        merged = collect_sorted_tuples(
            merge_writes(blocklist, writes_df), "ip", "request_count", "outcome"
        )
        assert merged == [("a", 22, outcome), ("b", 25, outcome)]


def test_log_compaction_is_idempotent(spark, tmp_path):
    log = SnapshotTable(spark, str(tmp_path))
    log.replace(create_blocklist_writes_df(spark, [*WRITES, ("b", 700, 21)]))
    for _ in range(2):
        assert collect_sorted_tuples(
            compact_log(log, timestamp_literal(600)), "ip", "request_count"
        ) == [
            ("a", 22),
            ("b", 21),
        ]


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def create_ips_df(start, end):
        return spark.range(start, end).select(F.col("id").cast("string").alias("ip"))

    bloom_table = SnapshotTable(spark, str(tmp_path))
    publish_bloom_filter(create_ips_df(0, 50_000), bloom_table)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 4 * 50_000
    )
    assert (
        screen_addresses(create_ips_df(0, 50_000), bloom_table)
        .filter("maybe_blocked")
        .count()
        == 50_000
    )
    assert (
        screen_addresses(create_ips_df(50_000, 100_000), bloom_table)
        .filter("maybe_blocked")
        .count()
        < 750
    )


def test_corrections_reconcile_provisional_with_final_detections(
    spark, awkward_dir, tmp_path
):
    events_df = read_events(spark, awkward_dir)
    table = SnapshotTable(spark, str(tmp_path))
    provisional_df, corrections_df = compute_detections_and_corrections(events_df)
    assert set(collect_sorted_tuples(corrections_df, "correction")) == {
        ("added",),
        ("changed",),
        ("withdrawn",),
    }
    table.replace(provisional_df)
    for _ in range(2):
        apply_corrections(table, corrections_df)
        assert_same_rows(
            from_spark(table.read()), from_spark(windowed_detections(events_df))
        )


def test_daily_profiles_merge_each_load_once_and_in_order(spark, tmp_path):
    first_df = create_events_df(spark, [event("a", 0, category_id=1)])
    late_df = create_events_df(
        spark, [event("a", 5, category_id=1), event("a", 9, category_id=2)]
    )
    for load_df, load_no in ((first_df, 0), (late_df, 1), (late_df, 1), (first_df, 0)):
        DailyProfiles(spark, str(tmp_path)).merge(load_df, load_no)
    table = DailyProfiles(spark, str(tmp_path))
    assert collect_sorted_tuples(table.read(), "request_count", "categories_count") == [
        (3, 2)
    ]
    with pytest.raises(ValueError, match="load 2"):
        table.merge(late_df, 3)


def test_generated_traffic_matches_expected_distribution(spark):
    config = Load(
        BASE_UNIX_TIME, duration_s=1000, users=300, bots=2, user_rate=10, bot_rate=5
    )
    rows = from_spark(generate_traffic(spark, config))
    assert rows == from_spark(generate_traffic(spark, config))
    user_rows, bot_rows = (
        [row for row in rows if row["is_bot"] == is_bot] for is_bot in (False, True)
    )
    assert Counter(row["ip"] for row in bot_rows) == {
        "172.20.0.0": 5000,
        "172.20.0.1": 5000,
    }
    assert (
        len({(row["unix_time"], row["ip"]) for row in user_rows})
        == len(user_rows)
        == 10_000
    )

    for sample, column, expected_shares in (
        (
            user_rows,
            "ip",
            {f"172.10.{user // 255}.{user % 255}": 1 / 300 for user in range(300)},
        ),
        (user_rows, "category_id", dict.fromkeys(range(1000, 1010), 0.1)),
        (user_rows, "event_type", {"click": 0.25, "view": 0.75}),
        (bot_rows, "category_id", dict.fromkeys(range(1000, 1020), 0.05)),
        (bot_rows, "event_type", {"click": 0.75, "view": 0.25}),
    ):
        counts = Counter(row[column] for row in sample)
        assert counts.keys() == expected_shares.keys()
        for value, share in expected_shares.items():
            assert abs(counts[value] / len(sample) - share) < 5 * math.sqrt(
                share * (1 - share) / len(sample)
            )


def test_backfill_flags_only_the_bot_and_is_idempotent(spark, tmp_path):
    input_dir, output_dir, quarantine_dir = (
        tmp_path / name for name in ("files", "output", "quarantine")
    )
    input_dir.mkdir()
    (input_dir / "earlier.txt").write_text(json.dumps({"note": "not an event"}))
    write_synthetic_events(spark, Load(BASE_UNIX_TIME), str(input_dir))
    results = [
        from_spark(
            backfill_windowed(
                spark,
                str(input_dir),
                str(output_dir),
                str(quarantine_dir),
                datetime.now(UTC),
            )
        )
        for _ in range(2)
    ]
    assert_same_rows(*results)
    assert {row["ip"] for row in results[0]} == {"172.20.0.0"}
    assert collect_sorted_tuples(
        SnapshotTable(spark, str(quarantine_dir)).read(), "reason"
    ) == [("category_id",)]
