"""Streaming event-time windows with a watermark.

A late event counts in those of its windows that are still open, and a window closes once the latest
event of the earlier batches is the watermark delay past its end. Spark's built-in window aggregation
would keep every event in twenty rows of state and cannot count distinct values. These jobs instead
keep one cell per IP, category and slide, and run the batch sweep over the open cells.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from botsieve.functions.epoch import floor_step, add_seconds
from botsieve.functions.rules import Figures
from botsieve.functions.wire import TimeUnit
from botsieve.operators.decode import decode_for_detection
from botsieve.operators.detectors import filter_flagged_spans
from botsieve.operators.events import is_future
from botsieve.operators.profiles import (
    PROFILE_COLUMNS,
    count_events_by_cell,
    explode_windows,
    build_profile_layer,
    profile_spans,
    windowed_tick_range,
)
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.sinks.detections import BUSIEST_WINDOW_ORDER, DetectorSink
from botsieve.sinks.tables import BatchLog, UpsertTable
from botsieve.streaming.look_back import LookbackState, TickProgress, clip_through_tick
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, start
from botsieve.workspace import cached

PROFILE_KEYS = ("window_end", "ip")


class _BatchState(NamedTuple):
    """A batch's rows and summary, the cells of the open windows, and the last closed tick."""

    batch_id: int
    rows: DataFrame
    summary: Row
    cells: DataFrame
    closed: int


def start_windowed_detector(
    records: DataFrame,
    sink: DetectorSink,
    checkpoint: str,
    now: Column | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
    unit: TimeUnit = TimeUnit.MILLISECONDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Block an IP whenever a batch updates a window that flags it; quarantine invalid records.

    Args:
        records: a stream of raw topic records or, if it has a ``ts`` column, of complete events.
        now: the time used to detect future-dated events and to timestamp blocks. If None, the wall
            clock is used, and a block's TTL starts at write time, regardless of batch duration.
    """

    def block_bots(batch_state: _BatchState) -> None:
        summary = batch_state.summary
        if summary.rejected:
            sink.reject(batch_state.rows, batch_state.batch_id)
        spans = filter_flagged_spans(
            _changed_spans(batch_state.cells, timing), Figures.windowed(), thresholds
        )
        seen_at = F.timestamp_micros(F.lit(summary.seen_at).cast("bigint"))
        detections = explode_windows(spans, timing).withColumn("blocked_at", seen_at)
        blocked = sink.block(
            detections, batch_state.batch_id, BUSIEST_WINDOW_ORDER, F.lit(now is None)
        )
        sink.report(
            batch_state.batch_id, summary.read, summary.rejected, summary.late, blocked
        )

    stream = records if "ts" in records.columns else decode_for_detection(records, unit)
    return _start(stream, block_bots, checkpoint, now, timing, trigger)


def start_profile_upserts(
    events: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    now: Column | None = None,
    timing: Timing = DEFAULT_TIMING,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Upsert the profiles that each batch changes into a table keyed by ``PROFILE_KEYS``."""

    def upsert_profiles(batch_state: _BatchState) -> None:
        profiles = explode_windows(_changed_spans(batch_state.cells, timing), timing)
        table.upsert(
            profiles.select(*PROFILE_KEYS, *PROFILE_COLUMNS), batch_state.batch_id
        )

    return _start(events, upsert_profiles, checkpoint, now, timing, trigger)


def start_final_detections(
    events: DataFrame,
    output: BatchLog,
    checkpoint: str,
    now: Column | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Evaluate each window once, when it closes. Results lag behind blocking but are final."""

    def append_detections(batch_state: _BatchState) -> None:
        spans = profile_spans(
            clip_through_tick(batch_state.cells, batch_state.closed), timing
        )
        detections = explode_windows(
            filter_flagged_spans(spans, Figures.windowed(), thresholds), timing
        )
        output.append(detections.drop("window_start"), batch_state.batch_id)

    return _start(events, append_detections, checkpoint, now, timing, trigger)


def _start(
    stream: DataFrame,
    emit: Callable[[_BatchState], None],
    checkpoint: str,
    now: Column | None,
    timing: Timing,
    trigger: Trigger,
) -> Job:
    state = LookbackState(stream.sparkSession, checkpoint)
    tick_cols = windowed_tick_range(timing)
    is_valid = F.col("reason").isNull() if "reason" in stream.columns else F.lit(True)
    # Exclude future-dated events, since a single far-future one would close every window.
    is_eligible = is_valid & ~is_future(F.col("seen_at"))
    watermark = floor_step(add_seconds("ts", -timing.watermark_delay_s), timing.slide_s)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        closed_tick = state.progress(batch_id).done_tick
        with cached(batch):
            summary = batch.agg(
                F.count("*").alias("read"),
                F.count_if(~is_valid).alias("rejected"),
                F.count_if(is_eligible & (tick_cols["last_tick"] <= closed_tick)).alias(
                    "late"
                ),
                F.max(F.when(is_eligible, F.unix_micros("seen_at"))).alias("seen_at"),
                F.greatest(
                    F.max(F.when(is_eligible, watermark)), F.lit(closed_tick)
                ).alias("closed"),
            ).first()
            new_cells = count_events_by_cell(batch.filter(is_eligible), tick_cols)
            cells, progress = state.advance(
                batch_id, new_cells, TickProgress(summary.closed)
            )
            emit(_BatchState(batch_id, batch, summary, cells, progress.done_tick))

    timestamped = stream.withColumn(
        "seen_at", F.current_timestamp() if now is None else now
    )
    return start(timestamped, process_batch, f"{checkpoint}/progress", trigger)


def _changed_spans(cells: DataFrame, timing: Timing) -> DataFrame:
    spans = profile_spans(cells, timing, build_profile_layer(fresh=F.col("fresh")))
    return spans.filter(F.col("fresh") > 0)
