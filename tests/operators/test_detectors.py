import random

import pytest

from botsieve.operators.detectors import trailing_detections, windowed_detections
from botsieve.operators.profiles import CATEGORY_SALTS_SETTING
from botsieve.session import default_settings
from botsieve.settings import Thresholds, Timing
from tests.support import brute_force
from tests.support.events import BASE_UNIX_TIME, at, event, create_events_df
from tests.support.rows import assert_same_rows, from_spark, collect_sorted_tuples

FLAG_ALL_THRESHOLDS = Thresholds(max_requests=0)

# (clicks, views, other events, distinct categories, flagged by trailing, flagged by windowed)
BOUNDARY_CASES = {
    "20 events": (5, 15, 0, 1, False, False),
    "21 events": (5, 16, 0, 1, True, True),
    "5 categories": (0, 5, 0, 5, False, False),
    "6 categories": (0, 6, 0, 6, True, True),
    "ratio 5": (5, 1, 0, 1, False, False),
    "ratio 5.5": (11, 2, 0, 1, True, False),
    "ratio 6": (6, 1, 0, 1, True, True),
    "only clicks": (20, 0, 0, 1, False, False),
    "a purchase for a view": (6, 0, 1, 1, True, False),
    "a purchase besides a view": (6, 1, 1, 1, False, True),
}


@pytest.fixture(params=["1", "3"])
def salted_or_not(request, spark):
    with default_settings(spark, {CATEGORY_SALTS_SETTING: request.param}):
        yield


def test_threshold_boundaries(spark):
    rows = [
        event(ip, 1, category_id=i % categories, event_type=event_type)
        for ip, (clicks, views, others, categories, _, _) in BOUNDARY_CASES.items()
        for i, event_type in enumerate(
            ["click"] * clicks + ["view"] * views + ["buy"] * others
        )
    ]
    events_df = create_events_df(spark, rows)
    for flag_idx, detect in ((4, trailing_detections), (5, windowed_detections)):
        expected = {(ip,) for ip, case in BOUNDARY_CASES.items() if case[flag_idx]}
        assert set(collect_sorted_tuples(detect(events_df), "ip")) == expected


@pytest.mark.parametrize(
    ("ts", "arrival", "ticks"),
    [
        (0, 0, range(0, 571, 30)),
        (1, 1, range(30, 601, 30)),
        (1, 95, range(120, 601, 30)),
        (1, 601, []),
        (3600, 1, range(30, 661, 30)),
    ],
)
def test_event_is_counted_at_expected_ticks(spark, ts, arrival, ticks):
    detections_df = trailing_detections(
        create_events_df(spark, [event("a", ts, arrival)]), FLAG_ALL_THRESHOLDS
    )
    assert collect_sorted_tuples(detections_df, "tick") == [
        (at(tick),) for tick in ticks
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    detections_df = windowed_detections(
        create_events_df(spark, [event("a", 0)]), FLAG_ALL_THRESHOLDS
    )
    assert collect_sorted_tuples(detections_df, "window_start") == [
        (at(start),) for start in range(-570, 1, 30)
    ]


@pytest.mark.parametrize(
    ("thresholds", "timing"),
    [
        (FLAG_ALL_THRESHOLDS, Timing(window_s=7, slide_s=7, arrival_window_s=3)),
        (
            Thresholds(None, 3, None),
            Timing(window_s=20, slide_s=5, arrival_window_s=400),
        ),
        (Thresholds(9, None, 1.5), Timing(window_s=60, slide_s=2, arrival_window_s=61)),
    ],
)
@pytest.mark.usefixtures("salted_or_not")
def test_custom_settings_match_brute_force_around_unix_epoch(spark, thresholds, timing):
    rng = random.Random(timing.window_s)
    rows = []
    for _ in range(600):
        ts = rng.randint(-1000, 1000) / 2 - BASE_UNIX_TIME
        event_type = rng.choice(["click", "click", "view", "buy"])
        arrival = ts + rng.randint(-300, 40)
        rows.append(event(rng.choice("abc"), ts, arrival, rng.randrange(6), event_type))
    events_df = create_events_df(spark, rows).repartition(5)
    assert_same_rows(
        from_spark(trailing_detections(events_df, thresholds, timing)),
        brute_force.trailing_detections(rows, thresholds, timing),
    )
    assert_same_rows(
        from_spark(
            windowed_detections(events_df, thresholds, timing).drop("window_start")
        ),
        brute_force.windowed_detections(rows, thresholds, timing),
    )


@pytest.mark.parametrize(
    "flaw", [{"slide_s": 0}, {"slide_s": 70}, {"watermark_delay_s": -1}]
)
def test_rejects_invalid_durations(flaw):
    with pytest.raises(ValueError):
        Timing(**flaw)
