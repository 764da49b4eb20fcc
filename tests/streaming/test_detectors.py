import logging
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from botsieve.functions.epoch import from_epoch_micros
from botsieve.functions.wire import TimeUnit
from botsieve.operators.decode import filter_valid_records, decode_records
from botsieve.settings import Thresholds, Timing
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.detections import DetectorSink
from botsieve.sinks.tables import BatchLog
from botsieve.sources.clocks import ManualClock
from botsieve.sources.replay import replay
from botsieve.sources.topics import FolderTopic, ReadProgress
from botsieve.streaming.chain import Chain
from botsieve.streaming.consumers import ConsumerGroup
from botsieve.streaming.look_back import LookbackState
from botsieve.streaming.trailing import start_trailing_detector
from botsieve.streaming.windowed import start_windowed_detector
from tests.support.events import (
    BASE_UNIX_TIME,
    at,
    create_kafka_records_df,
    serialize_event,
)
from tests.support.rows import collect_sorted_tuples

FLAG_ALL_THRESHOLDS = Thresholds(max_requests=0)
YEAR_2100 = 4_102_444_800


def from_records(records, sink, checkpoint):
    return start_windowed_detector(
        records, sink, checkpoint, None, FLAG_ALL_THRESHOLDS, unit=TimeUnit.SECONDS
    )


def from_events(records, sink, checkpoint):
    events_df = filter_valid_records(decode_records(records, TimeUnit.SECONDS))
    return start_windowed_detector(
        events_df, sink, checkpoint, None, FLAG_ALL_THRESHOLDS
    )


def trailing(topic, clock, sink, checkpoint):
    return start_trailing_detector(
        topic,
        clock.stream(),
        sink,
        checkpoint,
        FLAG_ALL_THRESHOLDS,
        unit=TimeUnit.SECONDS,
    )


def load(spark, **seconds_by_ip):
    return create_kafka_records_df(
        spark,
        [
            (s, serialize_event(ip, BASE_UNIX_TIME + s))
            for ip, s in seconds_by_ip.items()
        ],
    )


class UnreachableBlocklist:
    def upsert(self, writes):
        raise OSError("the store is down")


@pytest.mark.parametrize("start", [from_records, from_events])
def test_late_events_count_only_in_open_windows(spark, tmp_path, start):
    sink = DetectorSink(spark, str(tmp_path))
    batches = [
        load(spark, a=3600, future=YEAR_2100 - BASE_UNIX_TIME),
        load(spark, timely=3000, partly=2700, gone=2310),
        load(spark, a=3601),
    ]
    for records_df in replay(batches, f"{tmp_path}/feed"):
        start(records_df, sink, f"{tmp_path}/checkpoint").wait()
    window_counts_df = sink.audit.read().groupBy("ip", "request_count").count()
    expected = [("a", 1, 20), ("a", 2, 20), ("partly", 1, 12), ("timely", 1, 20)]
    assert (
        collect_sorted_tuples(window_counts_df, "ip", "request_count", "count")
        == expected
    )


@pytest.mark.parametrize("start", [from_records, from_events])
def test_windowed_detector_retries_failed_batch_without_duplicates(
    spark, tmp_path, start
):
    sink = DetectorSink(spark, str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoint"
    streams = replay([load(spark, a=1), load(spark, a=2)], f"{tmp_path}/feed")
    records_df = next(streams)
    with pytest.raises(StreamingQueryException, match="the store is down"):
        start(
            records_df,
            DetectorSink(spark, str(tmp_path), UnreachableBlocklist()),
            checkpoint,
        ).wait()
    start(records_df, sink, checkpoint).wait()
    start(next(streams), sink, checkpoint).wait()
    assert (
        collect_sorted_tuples(sink.audit.read(), "request_count")
        == [(1,)] * 20 + [(2,)] * 20
    )
    assert collect_sorted_tuples(sink.blocklist.live(), "ip", "request_count") == [
        ("a", 2)
    ]


def test_windowed_detector_quarantines_invalid_records_and_logs_results(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "botsieve")
    sink = DetectorSink(spark, str(tmp_path))
    messages = [
        (0, "torn"),
        (0, serialize_event("a", BASE_UNIX_TIME)),
        (0, serialize_event(None, BASE_UNIX_TIME)),
    ]
    for records_df in replay(
        [create_kafka_records_df(spark, messages)], f"{tmp_path}/feed"
    ):
        from_records(records_df, sink, f"{tmp_path}/checkpoint").wait()
    expected = [("ip", messages[2][1].encode()), ("json", b"torn")]
    assert (
        collect_sorted_tuples(sink.quarantine.read(), "reason", "payload") == expected
    )
    assert collect_sorted_tuples(sink.blocklist.live(), "ip") == [("a",)]
    assert set(caplog.messages) >= {
        "batch 0: 3 read, 2 rejected, 0 too late, 1 blocked",
        "blocked 'a': 1 requests, ratio 0, 1 categories",
        "rejected for json: 'torn'",
    }


def test_block_is_written_when_batch_duration_exceeds_ttl(spark, tmp_path, monkeypatch):
    blocklist = TableBlocklist(
        spark, f"{tmp_path}/blocklist", ttl_s=1, purge_at=F.current_timestamp()
    )
    original_upsert = blocklist.upsert
    monkeypatch.setattr(
        blocklist, "upsert", lambda writes: time.sleep(1) or original_upsert(writes)
    )
    (records_df,) = replay([load(spark, a=1)], f"{tmp_path}/feed")
    from_records(
        records_df, DetectorSink(spark, str(tmp_path), blocklist), f"{tmp_path}/state"
    ).wait()
    assert collect_sorted_tuples(blocklist.rows(), "ip") == [("a",)]


def test_ticks_wait_for_lagging_partition_and_quarantine_missed_records(
    spark, tmp_path
):
    sink = DetectorSink(spark, str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoint"
    topic = FolderTopic(spark, f"{tmp_path}/topic", options={"maxFilesPerTrigger": "1"})
    for partition_id, arrival_s in ((0, 2001), (1, 1), (1, 1001)):
        records_df = load(spark, a=arrival_s).withColumn(
            "partition_id", F.lit(partition_id).cast("long")
        )
        topic.restore(records_df.coalesce(1))
    clock = ManualClock(spark, f"{tmp_path}/clock")
    clock.advance_to(from_epoch_micros(at(5000)))
    trailing(topic, clock, sink, checkpoint).wait()
    assert collect_sorted_tuples(sink.audit.read(), "blocked_at", "batch_id") == [
        (at(first_tick + 30 * n), batch_id)
        for first_tick, batch_id in ((30, 1), (1020, 2), (2010, 2))
        for n in range(20)
    ]
    assert sink.quarantine.batch_ids() == []

    topic.restore(load(spark, b=100).coalesce(1))
    trailing(topic, clock, sink, checkpoint).wait()
    assert collect_sorted_tuples(sink.quarantine.read(), "reason", "arrival_ts") == [
        ("missed", at(100))
    ]


def test_in_flight_records_count_as_unread(spark, tmp_path, monkeypatch):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    unread_timestamps = []
    original_append = BatchLog.append

    def spy_append(*args, **kwargs):
        unread_timestamps.append(topic.earliest_unread(ReadProgress(0, 0, [])))
        original_append(*args, **kwargs)

    monkeypatch.setattr(BatchLog, "append", spy_append)
    topic.publish(spark.sql("SELECT 'f' source_file, 0L split_start, 'x' line_text"), 0)
    assert (
        unread_timestamps[0] <= collect_sorted_tuples(topic.read(), "arrival_ts")[0][0]
    )
    assert topic.earliest_unread(ReadProgress(1, 1, [])) is None


def test_files_added_after_final_replay_raise_error(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    sink = DetectorSink(spark, str(tmp_path))
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    pipeline = Chain(spark, str(input_dir), topic, sink, f"{tmp_path}/checkpoint")
    (input_dir / "first").write_text(serialize_event("a", BASE_UNIX_TIME))
    pipeline.replay()
    (input_dir / "second").write_text(serialize_event("b", BASE_UNIX_TIME))
    with pytest.raises(ValueError, match="1 events came after a final replay"):
        pipeline.replay()


def test_consumer_group_rebuilds_lookback_state_from_committed_offsets(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    clock = ManualClock(spark, f"{tmp_path}/clock")
    topic.restore(load(spark, old=1, recent=500))
    clock.advance_to(from_epoch_micros(at(700)))
    group = ConsumerGroup(spark, str(tmp_path), "team a/b")

    def run_and_collect_blocked_ips(run_name):
        blocklist = TableBlocklist(spark, f"{tmp_path}/{run_name}")
        settings = {"thresholds": FLAG_ALL_THRESHOLDS, "unit": TimeUnit.SECONDS}
        group.start(topic, clock.stream(), blocklist, **settings).wait()
        return collect_sorted_tuples(blocklist.rows(), "ip")

    assert run_and_collect_blocked_ips("first") == [("old",), ("recent",)]
    assert collect_sorted_tuples(group.commits(), "committed_at", "next_offset") == [
        (at(690), 1)
    ]
    assert (
        collect_sorted_tuples(
            ConsumerGroup(spark, str(tmp_path), "other").commits(), "next_offset"
        )
        == []
    )
    group.rewind()
    assert run_and_collect_blocked_ips("second") == [("recent",)]


def test_trailing_ticks_advance_on_idle_input_and_recover_from_failure(spark, tmp_path):
    sink = DetectorSink(spark, str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoint"
    clock = ManualClock(spark, f"{tmp_path}/clock")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.restore(
        create_kafka_records_df(
            spark, [(1, serialize_event("a", BASE_UNIX_TIME + 1)), (1, "")]
        )
    )

    clock.advance_to(from_epoch_micros(at(75)))
    trailing(topic, clock, sink, checkpoint).wait()
    assert collect_sorted_tuples(sink.blocklist.rows(), "blocked_at", "expires_at") == [
        (at(60), at(660))
    ]

    clock.advance_to(from_epoch_micros(at(5000)))
    failing_sink = DetectorSink(spark, str(tmp_path), UnreachableBlocklist())
    with pytest.raises(StreamingQueryException, match="the store is down"):
        trailing(topic, clock, failing_sink, checkpoint).wait()
    trailing(topic, clock, sink, checkpoint).wait()
    assert collect_sorted_tuples(sink.audit.read(), "blocked_at") == [
        (at(tick),) for tick in range(30, 601, 30)
    ]
    assert collect_sorted_tuples(sink.blocklist.rows(), "expires_at") == [(at(1200),)]
    assert collect_sorted_tuples(sink.quarantine.read(), "reason") == [("json",)]
    assert LookbackState(spark, checkpoint).restore(2)[0].isEmpty()


def test_live_pipeline_renews_blocks_while_input_is_idle(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "burst.txt").write_text(
        "\n".join([serialize_event("a", int(time.time()))] * 21)
    )
    sink = DetectorSink(spark, str(tmp_path))
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    pipeline = Chain(
        spark,
        str(input_dir),
        topic,
        sink,
        f"{tmp_path}/checkpoint",
        timing=Timing(slide_s=1),
    )

    renewals, deadline = set(), time.monotonic() + 120
    for target_count in (2, 4):
        job = pipeline.start("trailing")
        try:
            while len(renewals) < target_count and time.monotonic() < deadline:
                renewals.update(
                    collect_sorted_tuples(
                        sink.blocklist.live(), "ip", "request_count", "blocked_at"
                    )
                )
                assert not any(query.awaitTermination(0.1) for query in job.queries)
        finally:
            job.stop()
    assert [renewal[:2] for renewal in renewals] == [("a", 21)] * 4
    ticks = [
        tick
        for (tick,) in collect_sorted_tuples(
            sink.audit.read().select(F.unix_seconds("blocked_at").alias("s")), "s"
        )
    ]
    assert ticks == list(range(ticks[0], ticks[-1] + 1))
