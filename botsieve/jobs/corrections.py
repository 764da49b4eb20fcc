"""Correct stored detections after late events have arrived.

A *provisional* detection uses only the events that had arrived by the end of the window. The
*final* detection uses all events in the window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import floor_step
from botsieve.functions.rules import Figures
from botsieve.operators.detectors import filter_flagged_spans
from botsieve.operators.partitions import copartition
from botsieve.operators.profiles import (
    count_events_by_cell,
    explode_windows,
    build_profile_layer,
    profile_spans,
    windowed_tick_range,
)
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.sinks.tables import SnapshotTable
from botsieve.workspace import materialize


def compute_detections_and_corrections(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> tuple[DataFrame, DataFrame]:
    """Return the provisional detections and the corrections needed to finalize them.

    Each correction is labelled 'added', 'withdrawn' or 'changed', and has the columns of a final
    detection plus ``provisional_requests``.
    """
    ticks = windowed_tick_range(timing)
    tick_after_arrival = floor_step("arrival_ts", timing.slide_s) + 1
    first_on_time_tick = F.greatest(ticks["first_tick"], tick_after_arrival)
    ticks["early_first_tick"] = F.least(first_on_time_tick, ticks["last_tick"] + 1)
    cells = count_events_by_cell(events, ticks).withColumn(
        "early_last_tick", F.col("last_tick")
    )

    early = Figures.windowed("early_")
    final = Figures.windowed()
    was_flagged = early.flagged(thresholds)
    is_flagged = final.flagged(thresholds)
    spans = profile_spans(
        cells, timing, build_profile_layer("early_"), build_profile_layer()
    )
    spans = materialize(spans.filter(was_flagged | is_flagged), "verdicts")

    change_type = (
        F.when(~was_flagged, "added")
        .when(~is_flagged, "withdrawn")
        .otherwise("changed")
    )
    corrections = spans.filter(early.requests != final.requests).select(
        "first_tick",
        "last_tick",
        "ip",
        *final.columns(),
        change_type.alias("correction"),
        early.requests.alias("provisional_requests"),
    )
    provisional = filter_flagged_spans(spans, early, thresholds)
    return explode_windows(provisional, timing), explode_windows(corrections, timing)


def apply_corrections(table: SnapshotTable, corrections: DataFrame) -> None:
    """Insert, update and delete stored detections according to the corrections. Idempotent."""
    join_keys = ["window_end", "ip"]
    stored, corrected_keys = copartition(
        table.read(), corrections.select(*join_keys), join_keys
    )
    # Force a sort-merge join: Spark cannot estimate the size of exploded spans, so a broadcast
    # would be unsafe.
    unchanged = stored.join(
        corrected_keys.hint("merge"), join_keys, "left_anti"
    ).select(*stored.columns)
    upserts = corrections.filter(F.col("correction") != "withdrawn").select(
        *stored.columns
    )
    table.replace(unchanged.unionByName(upserts))
