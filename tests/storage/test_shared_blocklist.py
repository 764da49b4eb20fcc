"""Test that both detectors aggregate their cells in one shuffle unless a cell is skewed."""

import random

import pytest

from botsieve.jobs import shared_blocklist
from botsieve.operators import partitions
from botsieve.operators.profiles import has_skewed_cell
from botsieve.plans.inputs import read_events
from botsieve.settings import DEFAULT_TIMING
from botsieve.sources.tables import table_path
from tests.plans.test_plan_shapes import get_physical_plan
from tests.support import brute_force
from tests.support.events import event, create_events_df
from tests.support.rows import collect_sorted_tuples


@pytest.fixture
def landed(spark, tmp_path, monkeypatch):
    """Return a function that round-trips rows through Parquet, simulating a 16-task input."""
    monkeypatch.setattr(partitions, "_task_count", lambda rows, bytes_per_task: 16)

    def write_and_read(rows):
        create_events_df(spark, rows).write.parquet(
            table_path(str(tmp_path), "ad_events")
        )
        return read_events(spark, str(tmp_path))

    return write_and_read


def traffic():
    """Generate events for a few busy IPs, with early, late, stale, duplicate and incomplete rows."""
    rng, rows = random.Random(6), []
    for ip in rng.choices(["busy", "a", ""], [4, 1, 1], k=400):
        ts = rng.randrange(7200)
        event_type = rng.choice(["click", "view", "other"])
        rows.append(
            event(ip, ts, ts + rng.randrange(-200, 800), rng.randrange(8), event_type)
        )
    incomplete_rows = [
        rows[0] | {column: None} for column in ("ip", "ts", "category_id", "event_type")
    ]
    return rows + rows[::7] + incomplete_rows * 50


@pytest.mark.parametrize(("copies", "shuffles"), [(0, 2), (120, 3)])
def test_only_skewed_input_adds_a_third_shuffle(
    landed, tmp_path, monkeypatch, copies, shuffles
):
    captured_dfs = []
    original_materialize = shared_blocklist.materialize
    monkeypatch.setattr(
        shared_blocklist,
        "materialize",
        lambda df, name: captured_dfs.append(df) or original_materialize(df, name),
    )
    rows = traffic() + [event("flood", 10, 11)] * copies
    audit_df = shared_blocklist.run_detectors_with_shared_blocklist(
        landed(rows), f"{tmp_path}/home"
    )
    assert [
        get_physical_plan(df).count("Exchange hashpartitioning") for df in captured_dfs
    ] == [shuffles] * 2

    events = brute_force.drop_incomplete_rows(rows)
    past_events = [row for row in events if row["ts"] < row["arrival_ts"]]
    expected = [
        (*row.values(), "windowed")
        for row in brute_force.windowed_detections(past_events)
    ]
    expected += [
        (*row.values(), "trailing") for row in brute_force.trailing_detections(events)
    ]
    metric_columns = ("request_count", "categories_count", "click_view_ratio")
    assert collect_sorted_tuples(
        audit_df, "blocked_at", "ip", *metric_columns, "detector"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "flood",
    [
        pytest.param([event("a", 0, 30 * n) for n in range(120)], id="stuck clock"),
        pytest.param(
            [event("a", 100 + 30 * n, 0) for n in range(120)], id="one upload"
        ),
    ],
)
def test_detects_skew_affecting_only_one_detector(landed, flood):
    assert has_skewed_cell(landed(traffic() + flood), DEFAULT_TIMING)


def test_writes_nothing_without_complete_events(landed, tmp_path):
    events_df = landed([event(None, 0)] * 30)
    assert shared_blocklist.run_detectors_with_shared_blocklist(
        events_df, f"{tmp_path}/home"
    ).isEmpty()
