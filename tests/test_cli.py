import pytest

from botsieve import cli
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.tables import BatchLog, SnapshotTable
from tests.support.events import BASE_UNIX_TIME, at
from tests.support.rows import collect_sorted_tuples

BOT_IP = "172.20.0.0"


@pytest.fixture
def botsieve(spark):
    return lambda command: cli.main(command.split(), spark)


@pytest.mark.parametrize("detector", ["trailing", "windowed"])
def test_run_blocklists_bot_in_generated_traffic(botsieve, tmp_path, capsys, detector):
    home_flag = f"--home {tmp_path}/home"
    botsieve(f"generate {tmp_path}/files --user-rate 1 --bot-rate 1")
    botsieve(
        f"run {detector} {home_flag} --events {tmp_path}/files --once --slide-s 1 --window-s 120"
    )
    botsieve(f"run {detector} {home_flag} --once --slide-s 1 --window-s 120")
    botsieve(f"show-blocklist {home_flag}")
    output = capsys.readouterr().out
    assert BOT_IP in output and "172.10." not in output
    botsieve(f"show-topic {home_flag} --rows 3")
    assert capsys.readouterr().out.count("unix_time") == 3


def test_detectors_run_sequentially_in_shared_home_dir(spark, botsieve, tmp_path):
    botsieve(f"generate {tmp_path}/files --start-s {BASE_UNIX_TIME} --duration-s 5")
    for detector, expected in (("trailing", []), ("windowed", [(BOT_IP,)])):
        botsieve(
            f"run {detector} --home {tmp_path}/home --events {tmp_path}/files --once"
        )
        assert (
            collect_sorted_tuples(
                TableBlocklist(spark, f"{tmp_path}/home/blocklist").live(), "ip"
            )
            == expected
        )


def test_consumer_options_are_passed_to_kafka_connector():
    flags = "--kafka broker:9092 --rate-limit 500 --topic-option kafka.security.protocol=SSL"
    topic = cli._topic(
        None, cli._build_parser().parse_args(f"run trailing --home h {flags}".split())
    )
    assert topic.options == {
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "500",
    }


def test_run_tails_files_with_consumer_group(spark, botsieve, tmp_path):
    home_flag = f"--home {tmp_path}/home"
    botsieve(f"generate {tmp_path}/files --duration-s 5")
    botsieve(f"reset-group ads {home_flag}")
    flags = "--follow --group ads --once --slide-s 1"
    botsieve(f"run trailing {home_flag} --events {tmp_path}/files {flags}")
    assert collect_sorted_tuples(
        TableBlocklist(spark, f"{tmp_path}/home/blocklist").live(), "ip"
    ) == [(BOT_IP,)]


def test_replays_archives_and_backfills_event_files(spark, botsieve, tmp_path):
    events_dir = f"{tmp_path}/files"
    home_dir = f"{tmp_path}/home"
    botsieve(f"generate {events_dir} --start-s {BASE_UNIX_TIME} --duration-s 5")

    botsieve(f"replay {events_dir} --home {home_dir} --until 2024-01-01T00:01")
    blocklist_df = TableBlocklist(spark, f"{home_dir}/blocklist").rows()
    assert collect_sorted_tuples(blocklist_df, "ip", "blocked_at") == [(BOT_IP, at(60))]

    botsieve(f"archive {events_dir} --home {home_dir} --once")
    assert BatchLog(spark, f"{home_dir}/archive").read().count() == 100

    threshold_flags = "--max-requests 49 --max-categories off --max-ratio off"
    botsieve(
        f"windowed-backfill {events_dir} {home_dir}/from-files {home_dir}/invalid {threshold_flags}"
    )
    botsieve(
        f"archive-backfill 2024-01-01 {home_dir}/from-archive --home {home_dir} {threshold_flags}"
    )
    for output in ("from-files", "from-archive"):
        detections_df = SnapshotTable(spark, f"{home_dir}/{output}").read()
        assert (
            collect_sorted_tuples(detections_df, "ip", "request_count")
            == [(BOT_IP, 50)] * 20
        )


def test_backfill_job_matches_predefined_query(spark, botsieve, awkward_dir, tmp_path):
    botsieve(f"trailing-backfill {awkward_dir}/ad_events.parquet {tmp_path}/job")
    botsieve(
        f"query trailing_detector_backfill {awkward_dir} --output {tmp_path}/query"
    )
    job_rows = collect_sorted_tuples(
        SnapshotTable(spark, f"{tmp_path}/job").read(), "tick", "ip"
    )
    assert job_rows and job_rows == collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/query"), "tick", "ip"
    )
