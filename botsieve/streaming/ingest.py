"""Ingest event files as they arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import utc_date
from botsieve.functions.wire import TimeUnit
from botsieve.operators.decode import filter_valid_records, decode_lines, rejected
from botsieve.operators.events import EVENT_FIELDS, is_future
from botsieve.sinks.tables import BatchLog
from botsieve.sources.topics import Topic
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, start
from botsieve.workspace import cached


def start_ingest(
    lines: DataFrame, topic: Topic, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> Job:
    """Publish every line to the topic unchanged, including empty and malformed ones."""
    return start(lines, topic.publish, checkpoint, trigger)


def start_archive(
    lines: DataFrame,
    archive: BatchLog,
    quarantine: BatchLog,
    checkpoint: str,
    now: Column | None = None,
    unit: TimeUnit = TimeUnit.SECONDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Archive events partitioned by UTC ``event_date``; quarantine invalid and future-dated lines."""
    future_reason = F.when(
        is_future(F.current_timestamp() if now is None else now), "future"
    )
    decoded = decode_lines(lines.drop("split_start"), unit)
    validated = decoded.withColumn("reason", F.coalesce("reason", future_reason))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            events = filter_valid_records(batch).select(
                *EVENT_FIELDS, utc_date("ts").alias("event_date")
            )
            archive.append(events, batch_id, partition_by=["event_date"])
            quarantine.append(rejected(batch), batch_id)

    return start(validated, write_batch, checkpoint, trigger)
