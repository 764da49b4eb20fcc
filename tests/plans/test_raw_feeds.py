"""Compare queries over raw text feeds with Python's JSON parser and brute-force detectors."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np

from botsieve.functions.epoch import to_epoch_micros
from botsieve.plans import detection, feeds
from botsieve.plans.inputs import END_OF_RECORDING, DAY_3_START
from tests.support import brute_force
from tests.support.events import event, create_events_df
from tests.support.rows import (
    MICROS_PER_SECOND,
    assert_same_rows,
    index_by_key,
    from_spark,
    from_table,
)

NOW_MICROS = to_epoch_micros(END_OF_RECORDING)
TEN_MINUTES = 600 * MICROS_PER_SECOND


def load_topic_events(data_dir):
    return brute_force.decode_valid_events(
        from_table(data_dir, "topic_records"), "payload", 1000
    )


def load_file_events(data_dir):
    return brute_force.decode_valid_events(
        from_table(data_dir, "log_lines"), "line_text", MICROS_PER_SECOND
    )


def drop_future_events(events):
    return [event for event in events if event["ts"] < NOW_MICROS]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def test_decoded_records(spark, data_dir):
    assert_same_rows(
        from_spark(feeds.decode_topic_records(spark, data_dir)),
        load_topic_events(data_dir),
    )


def test_rejected_lines(spark, data_dir):
    lines = from_table(data_dir, "log_lines")
    validated = [
        line | {"reason": brute_force.decode(line["line_text"], MICROS_PER_SECOND)[1]}
        for line in lines
    ]
    expected = [line for line in validated if line["reason"]]
    assert_same_rows(from_spark(feeds.rejected_lines(spark, data_dir)), expected)


def test_topic_preview(spark, data_dir):
    records = from_table(data_dir, "topic_records")
    records.sort(
        key=lambda row: (row["arrival_ts"], row["partition_id"], row["record_offset"])
    )
    expected = []
    for seq, record in enumerate(records[:10], start=1):
        payload = record.pop("payload")
        message = None if payload is None else payload.decode(errors="replace")
        expected.append({"seq": seq, **record, "message": message})
    assert_same_rows(from_spark(feeds.topic_preview(spark, data_dir)), expected)


def test_time_unit_repair(spark, data_dir):
    expected = []
    for event in brute_force.decode_valid_events(
        from_table(data_dir, "topic_records"), "payload", 1
    ):
        raw_ts = event["ts"]
        if abs(raw_ts) < 10**11 and raw_ts * MICROS_PER_SECOND >= brute_force.YEAR_1:
            repair = {
                "unix_time": raw_ts,
                "time_unit": "seconds",
                "ts": raw_ts * MICROS_PER_SECOND,
            }
        elif 10**14 <= abs(raw_ts) < 10**17:
            repair = {"unix_time": raw_ts, "time_unit": "microseconds", "ts": raw_ts}
        else:
            continue
        expected.append(
            {name: event[name] for name in ("partition_id", "record_offset", "ip")}
            | repair
        )
    assert_same_rows(from_spark(feeds.time_unit_repair(spark, data_dir)), expected)


def test_json_key_profile(spark, data_dir):
    json_types = {
        str: "string",
        Decimal: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    arrivals = defaultdict(list)
    for record in from_table(data_dir, "topic_records"):
        day = date(1970, 1, 1) + timedelta(microseconds=record["arrival_ts"])
        for key, value in (
            brute_force.parse_json_object(record["payload"]) or {}
        ).items():
            arrivals[day, key, json_types.get(type(value), "null")].append(
                record["arrival_ts"]
            )
    key_profile_df = feeds.wire_key_census(spark, data_dir)
    expected = [
        dict(zip(key_profile_df.columns, (*key, len(timestamps), min(timestamps))))
        for key, timestamps in arrivals.items()
    ]
    assert_same_rows(from_spark(key_profile_df), expected)


def test_feed_health(spark, data_dir):
    expected = []
    for (start, partition_id), records in group_by(
        from_table(data_dir, "topic_records"),
        lambda record: (
            record["arrival_ts"] // TEN_MINUTES * TEN_MINUTES,
            record["partition_id"],
        ),
    ):
        delays = [
            e["arrival_ts"] - e["ts"]
            for e in brute_force.decode_valid_events(records, "payload", 1000)
        ]
        expected.append(
            {
                "interval_start": start,
                "partition_id": partition_id,
                "record_count": len(records),
                "rejected_count": len(records) - len(delays),
                "future_count": sum(delay <= 0 for delay in delays),
                "stale_count": sum(delay >= TEN_MINUTES for delay in delays),
            }
        )
    assert_same_rows(from_spark(feeds.feed_health_stream(spark, data_dir)), expected)


def test_archive(spark, data_dir):
    hour_micros = 3600 * MICROS_PER_SECOND
    expected = [
        {
            "hour_start": epoch_hour * hour_micros,
            "event_count": len(events),
            "click_count": sum(event["event_type"] == "click" for event in events),
            "ip_count": len({event["ip"] for event in events}),
        }
        for epoch_hour, events in group_by(
            drop_future_events(load_file_events(data_dir)),
            lambda e: e["ts"] // hour_micros,
        )
    ]
    assert_same_rows(
        from_spark(feeds.archive_log_files_stream(spark, data_dir)), expected
    )


def test_ingest_publishes_each_line_once_and_in_order(spark, data_dir):
    records = from_spark(feeds.file_to_topic_ingest(spark, data_dir))
    lines = index_by_key(from_table(data_dir, "log_lines"), "file_id", "line_no")
    published = {
        key: row["message"]
        for key, row in index_by_key(records, "file_id", "line_no").items()
    }
    assert published == {key: line["line_text"] for key, line in lines.items()}

    records.sort(key=lambda record: record["record_offset"])
    partitions = dict(group_by(records, lambda record: record["partition_id"]))
    assert set(partitions) == {0, 1, 2}
    for partition in partitions.values():
        assert [record["record_offset"] for record in partition] == list(
            range(len(partition))
        )
        for _, file_records in group_by(partition, lambda record: record["file_id"]):
            line_numbers = [record["line_no"] for record in file_records]
            assert line_numbers == sorted(line_numbers)


def test_exported_lines_round_trip_to_events(spark, data_dir):
    expected = Counter(
        (
            int(Decimal(event["ts"]) / MICROS_PER_SECOND),
            event["category_id"],
            event["ip"],
            event["event_type"],
        )
        for event in brute_force.drop_incomplete_rows(from_table(data_dir, "ad_events"))
    )
    exported = Counter()
    for row in from_spark(feeds.export_wire_lines(spark, data_dir)):
        line, *values = row.values()
        assert len(line.splitlines()) == 1
        assert list(json.loads(line).items()) == list(
            zip(("unix_time", "category_id", "ip", "type"), values)
        )
        exported[tuple(values)] += 1
    assert exported == expected


def test_windowed_backfill(spark, data_dir):
    expected = [
        {"window_start": row["window_end"] - TEN_MINUTES} | row
        for row in brute_force.windowed_detections(
            drop_future_events(load_file_events(data_dir))
        )
    ]
    assert_same_rows(
        from_spark(detection.windowed_detector_backfill(spark, data_dir)), expected
    )


def test_archived_day_backfill(spark, data_dir):
    detections = brute_force.windowed_detections(
        drop_future_events(load_file_events(data_dir))
    )
    expected = [
        row
        for row in detections
        if to_epoch_micros(DAY_3_START) <= row["window_end"] < NOW_MICROS
    ]
    backfill_df = detection.archived_day_backfill(spark, data_dir).drop("window_start")
    assert_same_rows(from_spark(backfill_df), expected)


def test_windowed_stream_is_exact(spark, data_dir):
    expected = brute_force.windowed_detections(
        drop_future_events(load_topic_events(data_dir))
    )
    assert_same_rows(
        from_spark(detection.windowed_detector_stream(spark, data_dir)), expected
    )


def test_future_dated_burst_is_not_flagged(spark, tmp_path):
    rows = [event("ahead", 100, arrival=50)] * 21 + [
        event("bot", 100, arrival=101)
    ] * 21
    create_events_df(spark, rows).write.parquet(f"{tmp_path}/ad_events.parquet")
    detections = from_spark(detection.landed_events_bots(spark, str(tmp_path)))
    assert {row["ip"] for row in detections} == {"bot"}


def test_run_log_counts_each_tick_once(spark, data_dir):
    def get_tick(row):
        return (
            -(-row["arrival_ts"] // (30 * MICROS_PER_SECOND)) * 30 * MICROS_PER_SECOND
        )

    records = from_table(data_dir, "topic_records")
    events = load_topic_events(data_dir)
    read_counts = Counter(map(get_tick, records))
    valid_counts = Counter(map(get_tick, events))
    late_counts = Counter(
        get_tick(row) for row in events if row["ts"] <= get_tick(row) - TEN_MINUTES
    )
    blocked_counts = Counter(
        row["tick"] for row in brute_force.trailing_detections(events)
    )
    run_log_df = detection.detector_run_log(spark, data_dir)
    expected = [
        (
            t,
            read_counts[t],
            read_counts[t] - valid_counts[t],
            late_counts[t],
            blocked_counts[t],
        )
        for t in read_counts | blocked_counts
    ]
    assert_same_rows(
        from_spark(run_log_df), [dict(zip(run_log_df.columns, row)) for row in expected]
    )


def test_shared_blocklist_keeps_latest_write_across_detectors(spark, data_dir):
    events = brute_force.drop_incomplete_rows(from_table(data_dir, "ad_events"))
    past_events = [row for row in events if row["ts"] < row["arrival_ts"]]
    writes_by_ip = defaultdict(list)
    for row in brute_force.windowed_detections(past_events):
        writes_by_ip[row["ip"]].append(
            (row["window_end"], "windowed", row["request_count"])
        )
    for row in brute_force.trailing_detections(events):
        writes_by_ip[row["ip"]].append((row["tick"], "trailing", row["request_count"]))
    actual = from_spark(detection.shared_blocklist(spark, data_dir))
    columns = ("ip", "blocked_at", "detector", "request_count", "writes")
    expected = sorted(
        (ip, *max(writes), len(writes)) for ip, writes in writes_by_ip.items()
    )
    assert sorted(tuple(row[name] for name in columns) for row in actual) == expected


def test_trailing_restart_audit_trail_matches_uninterrupted_run(spark, data_dir):
    expected = brute_force.trailing_detections(load_topic_events(data_dir))
    assert_same_rows(
        from_spark(detection.trailing_detector_restart(spark, data_dir)), expected
    )


def test_trailing_stream_keeps_latest_detection_per_ip(spark, data_dir):
    detections = sorted(
        brute_force.trailing_detections(load_topic_events(data_dir)),
        key=lambda d: d["tick"],
    )
    expected = [
        {
            "ip": ip,
            "request_count": latest["request_count"],
            "click_view_ratio": float(np.float32(latest["click_view_ratio"])),
            "categories_count": latest["categories_count"],
            "blocked_at": latest["tick"],
            "expires_at": latest["tick"] + TEN_MINUTES,
        }
        for ip, (*_, latest) in group_by(detections, lambda row: row["ip"])
    ]
    assert_same_rows(
        from_spark(detection.trailing_detector_stream(spark, data_dir)), expected
    )


def test_pipeline_from_files_to_block_periods(spark, data_dir):
    events = [
        event | {"arrival_ts": event["ts"]} for event in load_file_events(data_dir)
    ]
    periods = []
    for ip, tick in sorted(
        (d["ip"], d["tick"]) for d in brute_force.trailing_detections(events)
    ):
        if (
            not periods
            or periods[-1]["ip"] != ip
            or periods[-1]["blocked_until"] < tick
        ):
            periods.append(
                {"ip": ip, "blocked_from": tick, "blocked_until": tick, "writes": 0}
            )
        periods[-1]["blocked_until"] = tick + TEN_MINUTES
        periods[-1]["writes"] += 1
    assert_same_rows(from_spark(detection.files_to_blocklist(spark, data_dir)), periods)


def test_live_pipeline_blocks_each_bot_with_peak_window_request_count(
    spark, awkward_dir
):
    detections = brute_force.windowed_detections(load_file_events(awkward_dir))
    expected = {
        ip: max(window["request_count"] for window in windows)
        for ip, windows in group_by(detections, lambda row: row["ip"])
    }
    blocked = from_spark(detection.live_broker_to_store(spark, awkward_dir))
    assert {row["ip"]: row["request_count"] for row in blocked} == expected
