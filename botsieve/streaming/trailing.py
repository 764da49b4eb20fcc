"""Streaming version of the trailing detector.

Detections change as events age out, even without new input, so the job is driven by a clock stream.
A tick is evaluated once the clock has passed it and the topic has no unread record that arrived by
then. Rate limits and lagging partitions therefore delay detections but never change them.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from botsieve.functions.epoch import MICROS_PER_SECOND, floor_step, step_to_timestamp
from botsieve.functions.wire import TimeUnit
from botsieve.operators.decode import filter_valid_records, decode_for_detection
from botsieve.operators.detectors import detect_trailing_from_spans
from botsieve.operators.profiles import (
    count_events_by_cell,
    profile_spans,
    trailing_tick_range,
)
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.sinks.detections import LATEST_WINDOW_ORDER, DetectorSink
from botsieve.sources.topics import ReadProgress, Topic
from botsieve.streaming.look_back import LookbackState, TickProgress, clip_through_tick
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, start
from botsieve.workspace import cached

_log = logging.getLogger(__name__)


class BatchResult(NamedTuple):
    """The result of processing one batch.

    Attributes:
        records: the batch's decoded records, including ``first_tick`` and ``is_stale`` columns.
        done_tick: the last finalized tick.
    """

    batch_id: int
    records: DataFrame
    done_tick: int


def start_trailing_detector(
    topic: Topic,
    clock: DataFrame,
    sink: DetectorSink,
    checkpoint: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
    unit: TimeUnit = TimeUnit.MILLISECONDS,
    arrival: str = "arrival_ts",
    trigger: Trigger = AVAILABLE_NOW,
    is_live: bool = False,
    start_offsets: Mapping[int, int] | None = None,
    after_batch: Sequence[Callable[[BatchResult], None]] = (),
) -> Job:
    """Block all current bots on every tick, even without input, and quarantine invalid records.

    A record that is read after a tick that should have included it counts toward its remaining
    ticks, and is quarantined as 'missed'.

    Args:
        clock: a stream from :mod:`botsieve.sources.clocks`.
        arrival: the arrival time column. For recorded data without arrival times, pass 'ts' to
            use the event time instead.
        is_live: start the latest tick's blocks at write time, regardless of processing delay.
        start_offsets: the first offset to process, by partition. Partitions may be omitted.
        after_batch: callbacks for additional outputs. The last batch may be replayed on restart.
    """
    state = LookbackState(clock.sparkSession, checkpoint)
    tick_cols = trailing_tick_range(timing, arrival=arrival)
    is_record = F.col("now").isNull()
    is_in_range = is_record & ~_is_before_offsets(start_offsets or {})

    def compute_progress(previous: TickProgress, partitions: list[Row]) -> TickProgress:
        """Return the job's progress after a batch with these partition summaries."""
        fetched = sum(partition.fetched for partition in partitions)
        latest_arrivals = [
            partition.latest for partition in partitions if partition.fetched
        ]
        earliest_unread = topic.earliest_unread(
            ReadProgress(previous.records + fetched, fetched, latest_arrivals)
        )
        clock_tick = max(
            [previous.clock_tick, *(partition.clock_tick for partition in partitions)]
        )
        if earliest_unread is None:
            due_tick = clock_tick
        elif arrival == "arrival_ts":
            due_tick = min(
                clock_tick,
                (earliest_unread - 1) // (timing.slide_s * MICROS_PER_SECOND),
            )
        else:
            due_tick = previous.done_tick
        missed = previous.missed + sum(partition.missed for partition in partitions)
        return TickProgress(
            max(due_tick, previous.done_tick),
            clock_tick,
            previous.records + fetched,
            missed,
        )

    def block_bots(cells: DataFrame, batch_id: int, due_tick: int) -> int:
        bots = detect_trailing_from_spans(
            profile_spans(clip_through_tick(cells, due_tick), timing),
            thresholds,
            timing,
        )
        block_writes = bots.withColumns(
            {"window_end": F.col("tick"), "blocked_at": F.col("tick")}
        )
        is_latest_tick = F.col("blocked_at") == step_to_timestamp(
            F.lit(due_tick).cast("bigint"), timing.slide_s
        )
        return sink.block(
            block_writes, batch_id, LATEST_WINDOW_ORDER, is_latest_tick & F.lit(is_live)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous = state.progress(batch_id)
        is_eligible = F.col("reason").isNull() & ~F.col("is_stale")
        is_missed = is_eligible & (F.col("first_tick") <= previous.done_tick)
        clock_tick = F.greatest(
            F.max(floor_step("now", timing.slide_s)), F.lit(previous.clock_tick)
        )
        metric_conditions = {
            "read": F.lit(True),
            "rejected": F.col("reason").isNotNull(),
            "stale": F.col("is_stale"),
            "missed": is_missed,
        }
        with cached(batch):
            summary = batch.groupBy("partition_id").agg(
                clock_tick.alias("clock_tick"),
                F.count_if(is_record).alias("fetched"),
                F.max(F.unix_micros("arrival_ts")).alias("latest"),
                *(
                    F.count_if(is_in_range & condition).alias(name)
                    for name, condition in metric_conditions.items()
                ),
            )
            partitions = summary.collect()
            read, rejected, stale, missed = (
                sum(p[name] for p in partitions) for name in metric_conditions
            )

            records = batch.filter(is_in_range).drop("now")
            new_cells = count_events_by_cell(
                filter_valid_records(records), {name: F.col(name) for name in tick_cols}
            )
            cells, current = state.advance(
                batch_id, new_cells, compute_progress(previous, partitions)
            )
            if rejected or missed:
                reason = F.when(is_missed, "missed").otherwise(F.col("reason"))
                sink.reject(
                    records.withColumn("reason", reason).drop(*tick_cols, "is_stale"),
                    batch_id,
                )
            has_advanced = current.done_tick > previous.done_tick
            blocked = (
                block_bots(cells, batch_id, current.done_tick) if has_advanced else 0
            )
            for callback in after_batch:
                callback(BatchResult(batch_id, records, current.done_tick))
        sink.report(batch_id, read, rejected, stale + missed, blocked)
        if missed:
            _log.warning(
                "batch %d: %d records came after their first tick", batch_id, missed
            )

    records = decode_for_detection(topic.stream(), unit).withColumns(tick_cols)
    is_stale = F.col("reason").isNull() & (F.col("last_tick") < F.col("first_tick"))
    stream = records.withColumn("is_stale", is_stale).unionByName(
        clock, allowMissingColumns=True
    )
    return start(stream, process_batch, f"{checkpoint}/progress", trigger)


def _is_before_offsets(offsets: Mapping[int, int]) -> Column:
    keys_and_values = (
        F.lit(list(items)).cast("array<long>") for items in (offsets, offsets.values())
    )
    start_offset = F.map_from_arrays(*keys_and_values)[F.col("partition_id")]
    return F.coalesce(F.col("record_offset") < start_offset, F.lit(False))
