"""End-to-end pipeline: event files, topic, detector, blocklist, with a checkpoint per stage."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import SparkSession

from botsieve.functions.wire import TimeUnit
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.sinks.detections import DetectorSink
from botsieve.sources.clocks import ManualClock, wall_clock
from botsieve.sources.growing_files import FileTailer
from botsieve.sources.text_files import stream_lines
from botsieve.sources.topics import Topic
from botsieve.streaming.consumers import ConsumerGroup
from botsieve.streaming.ingest import start_ingest
from botsieve.streaming.look_back import LookbackState
from botsieve.streaming.runner import (
    AVAILABLE_NOW,
    Job,
    Trigger,
    processing_time_trigger,
    start,
)
from botsieve.streaming.trailing import start_trailing_detector
from botsieve.streaming.windowed import start_windowed_detector

DetectorType = Literal["trailing", "windowed"]


@dataclass(frozen=True)
class Chain:
    """Runs the ingest and detection stages from a directory of event files to a blocklist.

    Without ``events_folder``, ingest is skipped and external producers feed the topic. ``follow``
    tails growing files. With ``group``, the live trailing detector runs as that consumer group.
    """

    spark: SparkSession
    events_folder: str | None
    topic: Topic
    sink: DetectorSink
    checkpoint: str
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    timing: Timing = DEFAULT_TIMING
    unit: TimeUnit = TimeUnit.SECONDS
    follow: bool = False
    group: ConsumerGroup | None = None

    def start(self, detector: DetectorType) -> Job:
        """Run on wall-clock time until stopped: trailing once per slide, windowed back to back."""
        trigger = processing_time_trigger(
            self.timing.slide_s if detector == "trailing" else 0
        )
        ingest_job = self.start_ingest(processing_time_trigger(1 if self.follow else 0))
        return ingest_job + self.start_detector(detector, trigger)

    def catch_up(self, detector: DetectorType) -> None:
        """Process the files that arrived since the last run, using wall-clock time."""
        self.start_ingest(AVAILABLE_NOW).wait()
        self.start_detector(detector, AVAILABLE_NOW).wait()

    def replay(self, until: datetime | None = None) -> None:
        """Run the trailing detector over recorded files, using event time as arrival time.

        Files may be in any order, but must be complete up to ``until``, where evaluation pauses.
        Without ``until``, the replay is final and every tick is evaluated. Events added after a
        final replay can no longer be evaluated and raise an error.
        """
        self.start_ingest(AVAILABLE_NOW).wait()
        kwargs = self._detector_arguments("replay")
        lookback_state = LookbackState(self.spark, kwargs["checkpoint"])
        clock = ManualClock(self.spark, f"{self.checkpoint}/replay-clock")
        was_final = clock.has_ended()
        missed_before = lookback_state.progress().missed
        clock.advance_to(until)
        start_trailing_detector(
            self.topic, clock.stream(), arrival="ts", **kwargs
        ).wait()
        if was_final and (missed := lookback_state.progress().missed - missed_before):
            raise ValueError(
                f"{missed} events came after a final replay; use a new checkpoint"
            )

    def start_ingest(self, trigger: Trigger) -> Job:
        """Start only the ingest stage (event files to topic)."""
        if self.events_folder is None:
            return Job(())
        if not self.follow:
            lines = stream_lines(self.spark, self.events_folder)
            return start_ingest(lines, self.topic, f"{self.checkpoint}/ingest", trigger)
        checkpoint = f"{self.checkpoint}/follow"
        tailer = FileTailer(self.spark, self.events_folder, self.topic, checkpoint)
        if trigger == AVAILABLE_NOW:
            tailer.poll()
            return Job(())
        clock = wall_clock(self.spark)
        return start(
            clock, lambda batch, batch_id: tailer.poll(), f"{checkpoint}/beats", trigger
        )

    def start_detector(self, detector: DetectorType, trigger: Trigger) -> Job:
        """Start only the detection stage (topic to blocklist), using wall-clock time."""
        kwargs = self._detector_arguments(detector) | {"trigger": trigger}
        if detector == "windowed":
            return start_windowed_detector(self.topic.stream(), **kwargs)
        if detector != "trailing":
            raise ValueError(f"unknown detector {detector!r}")
        clock = wall_clock(self.spark)
        if self.group is None:
            return start_trailing_detector(self.topic, clock, is_live=True, **kwargs)
        del kwargs["sink"], kwargs["checkpoint"]
        return self.group.start(
            self.topic, clock, self.sink.blocklist, is_live=True, **kwargs
        )

    def _detector_arguments(self, stage: str) -> dict:
        return {
            "sink": self.sink,
            "checkpoint": f"{self.checkpoint}/{stage}",
            "thresholds": self.thresholds,
            "timing": self.timing,
            "unit": self.unit,
        }
