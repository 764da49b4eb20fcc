"""Test that all window lengths share one shuffle and are evaluated independently."""

import random

import pytest

from botsieve.analysis.tuning import compare_window_lengths
from botsieve.operators.events import filter_complete_events
from botsieve.operators.profiles import CATEGORY_SALTS_SETTING
from botsieve.session import default_settings
from botsieve.settings import Timing
from tests.support import brute_force
from tests.support.events import BASE_UNIX_TIME, event, create_events_df
from tests.support.rows import collect_sorted_tuples
from tests.support.shuffles import measure_shuffled_rows


def test_extra_window_lengths_do_not_increase_shuffled_rows(spark):
    events_df = create_events_df(
        spark, [event(f"ip-{n % 500}", 37 * n) for n in range(2000)]
    )
    _, shuffled_two_lengths = measure_shuffled_rows(
        spark, compare_window_lengths(events_df, (600, 3600)).collect
    )
    _, shuffled_five_lengths = measure_shuffled_rows(
        spark, compare_window_lengths(events_df).collect
    )
    assert shuffled_five_lengths == shuffled_two_lengths < 2.5 * 2000


@pytest.mark.parametrize("salts", ["1", "3"])
def test_each_window_length_matches_brute_force(spark, salts):
    # Synthetic traffic before and after the Unix epoch, with duplicates and incomplete rows.
    rng, lengths = random.Random(5), (30, 210, 1500)
    rows = [
        event(
            ip,
            rng.randrange(-max_offset_s, max_offset_s) - BASE_UNIX_TIME,
            None,
            rng.randrange(7),
            event_type,
        )
        for ip, max_offset_s in (
            ("", 40),
            ("a", 600),
            ("b", 3000),
            ("c", 9000),
            ("d", 90_000),
        )
        for event_type in rng.choices(["click", "view", "Click"], [6, 2, 1], k=40)
    ]
    rows += (
        rows[::9]
        + [rows[0] | {column: None} for column in ("ip", "ts", "category_id")] * 25
    )
    detections_by_length = {
        n: brute_force.windowed_detections(
            brute_force.drop_incomplete_rows(rows), timing=Timing(window_s=n)
        )
        for n in (*lengths, 600)
    }
    ips = {
        n: {row["ip"] for row in detections}
        for n, detections in detections_by_length.items()
    }
    with default_settings(spark, {CATEGORY_SALTS_SETTING: salts}):
        report_df = compare_window_lengths(
            filter_complete_events(create_events_df(spark, rows)), lengths
        )
    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        (
            n,
            len(detections_by_length[n]),
            len(ips[n]),
            len(ips[n] - ips[600]),
            len(ips[600] - ips[n]),
        )
        for n in lengths
    ]


def test_empty_input_returns_zero_counts_for_each_length(spark):
    report_df = compare_window_lengths(create_events_df(spark, []), (60, 600))
    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        (60, 0, 0, 0, 0),
        (600, 0, 0, 0, 0),
    ]
