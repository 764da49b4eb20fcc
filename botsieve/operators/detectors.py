"""Batch implementations of the two detectors, operating on complete events.

Both apply the same rules, but to different inputs. The *windowed* detector uses only event time
and compares clicks with views. The *trailing* detector uses the events that had arrived by each
tick, keeps future-dated events, and compares clicks with all other events.

``may_flood`` only affects performance: see :func:`botsieve.operators.profiles.has_skewed_cell`.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import timestamp_lit, add_seconds, step_to_timestamp
from botsieve.functions.rules import Figures
from botsieve.operators.events import is_stale
from botsieve.operators.profiles import (
    explode_windows,
    ip_profiles,
    trailing_spans,
    windowed_spans,
)
from botsieve.operators.sweep import explode_ticks
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing


def filter_flagged_spans(
    spans: DataFrame, metrics: Figures, thresholds: Thresholds
) -> DataFrame:
    """Return the profile spans that violate a rule, with the metrics the rules evaluated."""
    return spans.filter(metrics.flagged(thresholds)).select(
        "first_tick", "last_tick", "ip", *metrics.columns()
    )


def windowed_detections(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
    may_flood: bool = True,
) -> DataFrame:
    """Return one row per sliding event-time window and flagged address."""
    spans = filter_flagged_spans(
        windowed_spans(events, timing, may_flood), Figures.windowed(), thresholds
    )
    return explode_windows(spans, timing)


def trailing_detections(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
    may_flood: bool = True,
) -> DataFrame:
    """Return one row per tick and flagged address, including ticks after the last arrival."""
    return detect_trailing_from_spans(
        trailing_spans(events, timing, may_flood), thresholds, timing
    )


def detect_trailing_from_spans(
    spans: DataFrame, thresholds: Thresholds, timing: Timing
) -> DataFrame:
    """Run the trailing detector on precomputed profile spans."""
    return (
        filter_flagged_spans(spans, Figures.trailing(), thresholds)
        .select(explode_ticks().alias("tick"), "*")
        .withColumn("tick", step_to_timestamp(F.col("tick"), timing.slide_s))
        .drop("first_tick", "last_tick")
    )


def evaluate_rules_at_tick(
    events: DataFrame,
    tick: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return every address in the trailing window at ``tick``, with the result of each rule."""
    now = timestamp_lit(tick)
    window_events = events.filter(
        (F.col("arrival_ts") > add_seconds(now, -timing.arrival_window_s))
        & (F.col("arrival_ts") <= now)
        & ~is_stale(now, timing.window_s)
    )
    metrics = Figures.trailing()
    return ip_profiles(window_events).select(
        "ip",
        *metrics.columns(),
        *(
            is_breached.alias(rule)
            for rule, is_breached in metrics.breaches(thresholds).items()
        ),
        metrics.flagged(thresholds).alias("flagged"),
    )
