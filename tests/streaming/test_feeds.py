import os
import time
from datetime import date

import pytest

from botsieve.plans import blocklist_sql
from botsieve.plans.inputs import read_events
from botsieve.session import default_settings
from botsieve.sinks.tables import BatchLog, SnapshotTable, UpsertTable
from botsieve.sources.growing_files import FileTailer
from botsieve.sources.replay import replay, split_evenly
from botsieve.sources.tables import read_table
from botsieve.sources.text_files import stream_lines
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.blocks import start_alerts
from botsieve.streaming.clawback import start_clawback
from botsieve.streaming.gate import start_inline_blocking
from botsieve.streaming.hygiene import start_deduplication
from botsieve.streaming.ingest import start_archive, start_ingest
from botsieve.streaming.scoring import SCORE_KEYS, start_scoring
from tests.support.events import (
    BASE_UNIX_TIME,
    at,
    event,
    create_events_df,
    serialize_event,
    create_blocklist_writes_df,
)
from tests.support.rows import (
    assert_same_rows,
    from_spark,
    from_sql,
    collect_sorted_tuples,
)


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between the sink write and checkpoint commit."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_ingest_numbers_lines_across_file_splits_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "files"
    checkpoint_dir = tmp_path / "checkpoint"
    input_dir.mkdir()
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    expected = []
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for name in ("b", "a"):
            lines = [
                f"{name} {line_no}" if line_no % 7 else "" for line_no in range(1, 1001)
            ]
            (input_dir / name).write_text("\n".join(lines) + "\n")
            expected += [
                (line_no, line.encode()) for line_no, line in enumerate(lines, start=1)
            ]
            start_ingest(
                stream_lines(spark, str(input_dir)), topic, str(checkpoint_dir)
            ).wait()
            delete_last_commit(checkpoint_dir)
            start_ingest(
                stream_lines(spark, str(input_dir)), topic, str(checkpoint_dir)
            ).wait()
    records = collect_sorted_tuples(
        topic.read(), "record_offset", "partition_id", "line_no", "payload"
    )
    assert records == [
        (*divmod(index, 3), *line) for index, line in enumerate(expected)
    ]


def test_each_line_is_archived_or_quarantined_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "files"
    checkpoint_dir = tmp_path / "checkpoint"
    input_dir.mkdir()
    archive = BatchLog(spark, f"{tmp_path}/archive")
    quarantine = BatchLog(spark, f"{tmp_path}/bad")

    def run_archive():
        start_archive(
            stream_lines(spark, str(input_dir)),
            archive,
            quarantine,
            str(checkpoint_dir),
        ).wait()

    (input_dir / "only-invalid").write_text(
        "\n".join(["{", serialize_event("a", 10**11)])
    )
    run_archive()
    (input_dir / "valid").write_text(
        "\n".join([serialize_event("a", BASE_UNIX_TIME), serialize_event("a", -1)])
    )
    run_archive()
    delete_last_commit(checkpoint_dir)
    run_archive()
    assert collect_sorted_tuples(archive.read(), "event_date") == [
        (date(1969, 12, 31),),
        (date(2024, 1, 1),),
    ]
    assert len(list(tmp_path.glob("archive/*/event_date=*"))) == 2
    assert collect_sorted_tuples(quarantine.read(), "reason") == [
        ("future",),
        ("json",),
    ]


def test_ingest_reads_files_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "files"
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    input_dir.mkdir()
    for name, age_days in (("fresh", 0), ("restored", 30)):
        (input_dir / name).write_text(name)
        os.utime(input_dir / name, (time.time() - age_days * 86_400,) * 2)
        start_ingest(
            stream_lines(spark, str(input_dir)), topic, f"{tmp_path}/checkpoint"
        ).wait()
    assert collect_sorted_tuples(topic.read(), "payload") == [
        (b"fresh",),
        (b"restored",),
    ]


def test_file_tailer_publishes_each_complete_line_exactly_once(
    spark, tmp_path, monkeypatch
):
    log_file = tmp_path / "event log"
    topic = FolderTopic(spark, f"{tmp_path}/topic", partitions=1)
    content = "first\n\ngrün\r\nlast\nunfinished".encode()

    def append_and_poll(start, end):
        with log_file.open("ab") as writer:
            writer.write(content[start:end])
        return FileTailer(
            spark, str(log_file), topic, f"{tmp_path}/checkpoint", split_bytes=4
        ).poll()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(topic, "publish", lambda lines, batch_id: 1 / 0)
        append_and_poll(0, 10)
    assert append_and_poll(10, None) == [0, 1]
    assert append_and_poll(0, 0) == []
    assert collect_sorted_tuples(
        topic.read(), "record_offset", "end_byte", "batch_id", "payload"
    ) == [
        (0, 6, 0, b"first"),
        (1, 7, 0, b""),
        (2, 14, 1, "grün\r".encode()),
        (3, 19, 1, b"last"),
    ]


def test_deduplication_survives_restart_and_evicts_expired_state(spark, tmp_path):
    output = BatchLog(spark, f"{tmp_path}/output")
    batches = [
        [event("a", 0, 1, event_id=1)],
        [event("a", 0, 659, event_id=2), event("b", 5000, 5001, event_id=3)],
        [event("b", 5000, 5002, event_id=4)],
    ]
    for events_df in replay(
        (create_events_df(spark, rows) for rows in batches), f"{tmp_path}/feed"
    ):
        start_deduplication(events_df, output, f"{tmp_path}/checkpoint").wait()
    assert collect_sorted_tuples(output.read(), "event_id") == [(1,), (3,)]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert collect_sorted_tuples(state_df.select("key.ip"), "ip") == [("b",)]


def test_block_expiring_at_batch_boundary_can_be_renewed(spark, tmp_path):
    output = BatchLog(spark, f"{tmp_path}/output")
    batches = [[("a", 0, 21), ("b", 600, 21)], [], [("a", 600, 21)], [("c", 1201, 21)]]
    for writes_df in replay(
        (create_blocklist_writes_df(spark, rows) for rows in batches),
        f"{tmp_path}/feed",
    ):
        start_alerts(writes_df, output, f"{tmp_path}/checkpoint").wait()
    assert collect_sorted_tuples(output.read(), "ip", "alert_ts", "alert") == [
        ("a", at(0), "blocked"),
        ("a", at(1200), "released"),
        ("b", at(600), "blocked"),
        ("b", at(1200), "released"),
        ("c", at(1201), "blocked"),
    ]
    assert collect_sorted_tuples(
        SnapshotTable(spark, f"{tmp_path}/checkpoint/running").read(), "ip"
    ) == [("c",)]


def test_inline_blocking_preserves_counts_and_blocks_across_restarts(spark, tmp_path):
    admitted_log = BatchLog(spark, f"{tmp_path}/admitted")
    refused_log = BatchLog(spark, f"{tmp_path}/refused")
    batches = [
        [event("a", 0, event_id=1)] * 20,
        [event("a", 599, event_id=2)],
        [
            event("a", 599, event_id=2),
            event("a", 1198, event_id=3),
            event("a", 1199, event_id=4),
        ],
    ]
    for events_df in replay(
        (create_events_df(spark, rows) for rows in batches), f"{tmp_path}/feed"
    ):
        start_inline_blocking(
            events_df, admitted_log, refused_log, f"{tmp_path}/checkpoint"
        ).wait()
    expected = [(1, False)] * 20 + [(2, True), (4, False)]
    assert (
        collect_sorted_tuples(admitted_log.read(), "event_id", "starts_block")
        == expected
    )
    assert collect_sorted_tuples(refused_log.read(), "event_id") == [(2,), (3,)]


@pytest.mark.parametrize("ahead", ["events", "writes"])
def test_clawback_does_not_depend_on_which_stream_runs_ahead(
    spark, awkward_dir, tmp_path, ahead
):
    def replay_table(name, df, time_column):
        batches = (
            [df, df.limit(0)]
            if name == ahead
            else split_evenly(df, time_column, loads=2)
        )
        return replay(batches, f"{tmp_path}/{name}")

    output = BatchLog(spark, f"{tmp_path}/output")
    for events_df, writes_df in zip(
        replay_table("events", read_events(spark, awkward_dir), "arrival_ts"),
        replay_table(
            "writes", read_table(spark, awkward_dir, "block_writes"), "blocked_at"
        ),
    ):
        start_clawback(events_df, writes_df, output, f"{tmp_path}/checkpoint").wait()
    expected = from_sql(awkward_dir, blocklist_sql.CLICK_CLAWBACK_STREAM)
    assert_same_rows(from_spark(output.read().drop("batch_id")), expected)
    assert SnapshotTable(spark, f"{tmp_path}/checkpoint/waiting").read().count() < 100


def test_click_duplicated_across_batches_is_voided_once(spark, tmp_path):
    output = BatchLog(spark, f"{tmp_path}/output")
    click_df = create_events_df(spark, [event("a", 0, event_type="click")])
    (writes_df,) = replay(
        [create_blocklist_writes_df(spark, [("a", 5, 21), ("a", 9, 21)])],
        f"{tmp_path}/writes",
    )
    for events_df in replay([click_df, click_df], f"{tmp_path}/events"):
        start_clawback(events_df, writes_df, output, f"{tmp_path}/checkpoint").wait()
    assert collect_sorted_tuples(output.read(), "voided_at") == [(at(5),)]


def test_scoring_rejects_checkpoint_from_different_model(spark, tmp_path):
    (tmp_path / "model-path").write_text("models/first")
    table = UpsertTable(spark, f"{tmp_path}/scores", SCORE_KEYS)
    with pytest.raises(ValueError, match="models/first"):
        start_scoring(
            create_events_df(spark, []), "models/second", table, str(tmp_path)
        )
