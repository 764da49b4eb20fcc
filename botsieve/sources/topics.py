"""Kafka-backed and file-backed implementations of the event topic.

Both return the same columns: ``partition_id``, ``record_offset``, ``arrival_ts``, ``payload``.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.folders import Folder
from botsieve.functions.integers import int_div
from botsieve.sinks.tables import BatchLog
from botsieve.sources.tables import SCHEMAS
from botsieve.sources.text_files import number_lines

KAFKA_RATE_LIMIT = "maxOffsetsPerTrigger"
FOLDER_RATE_LIMIT = "maxFilesPerTrigger"

_DEFAULT_RECORDS_PER_BATCH = 50_000_000
_DEFAULT_FILES_PER_BATCH = 1_000


class ReadProgress(NamedTuple):
    """A stream's progress through a topic, up to and including the current batch.

    Attributes:
        latest_arrivals: latest arrival time of each partition in the batch, in epoch microseconds.
    """

    all_records: int
    batch_records: int
    latest_arrivals: list[int]


class Topic(Protocol):
    def publish(self, lines: DataFrame, batch_id: int) -> None:
        """Publish one batch of event file lines, unmodified."""

    def read(self) -> DataFrame:
        """Return all records published so far."""

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset, unless resuming from a checkpoint."""

    def earliest_unread(self, progress: ReadProgress) -> int | None:
        """Return a lower bound on unread arrival times (epoch microseconds); None if no backlog."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires ``spark-sql-kafka`` on the classpath.

    The Kafka sink is at-least-once: a retried batch is published again. ``options`` are passed
    through to the connector, e.g. ``maxOffsetsPerTrigger``, ``kafka.group.id`` or security
    settings. The topic should use broker timestamps, which increase within each partition.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    data_source: str = "kafka"

    def publish(self, lines: DataFrame, batch_id: int) -> None:
        writer = lines.select(F.col("line_text").alias("value")).write.format(
            self.data_source
        )
        writer.options(**self._options(topic=self.name)).mode("append").save()

    def read(self) -> DataFrame:
        return self._records(self.spark.read)

    def stream(self) -> DataFrame:
        return self._records(
            self.spark.readStream.option(KAFKA_RATE_LIMIT, self._rate_limit())
        )

    def earliest_unread(self, progress: ReadProgress) -> int | None:
        # The connector prorates the rate limit across all partitions with a backlog, rounding down.
        is_full = (
            progress.batch_records + len(progress.latest_arrivals) > self._rate_limit()
        )
        return min(progress.latest_arrivals) if is_full else None

    def _rate_limit(self) -> int:
        normalized_options = {
            name.lower(): value for name, value in self.options.items()
        }
        return int(
            normalized_options.get(KAFKA_RATE_LIMIT.lower(), _DEFAULT_RECORDS_PER_BATCH)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}

    def _records(self, reader) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            # Otherwise read parallelism is capped at the number of topic partitions.
            minPartitions=str(self.spark.sparkContext.defaultParallelism),
        )
        messages = reader.format(self.data_source).options(**options).load()
        return messages.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").alias("payload"),
        )


class FolderTopic:
    """A Parquet-backed topic with exactly-once delivery, for deployments without a broker.

    Lines are assigned to partitions round-robin, so offsets are contiguous and preserve each file's
    order regardless of write parallelism. Records also keep their ``source_file`` and ``line_no``
    (``end_byte`` for tailed files). ``options`` are passed to Spark's file stream source, e.g.
    ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 3,
        options: Mapping[str, str] | None = None,
    ):
        schema = f"{SCHEMAS['topic_records']}, source_file STRING, line_no BIGINT, end_byte BIGINT"
        self._log = BatchLog(spark, path, schema)
        self._under_way = Folder(spark, f"{path}/_under-way")
        self._partitions = partitions
        self._options = options or {FOLDER_RATE_LIMIT: str(_DEFAULT_FILES_PER_BATCH)}

    def publish(self, lines: DataFrame, batch_id: int) -> None:
        published_count = self._log.notes(batch_id - 1).get("published", 0)
        numbered, count = number_lines(lines)
        sequence_no = F.col("position") + published_count
        records = numbered.select(
            (sequence_no % self._partitions).alias("partition_id"),
            int_div(sequence_no, self._partitions).alias("record_offset"),
            F.current_timestamp().alias("arrival_ts"),
            F.col("line_text").cast("binary").alias("payload"),
            "source_file",
            "end_byte" if "end_byte" in lines.columns else "line_no",
        )
        # Records are timestamped before they become visible, so mark the write as in flight.
        start_micros = time.time_ns() // 1000
        marker = self._under_way.new_child(f"{batch_id}-{start_micros}")
        self._under_way.write_text(marker, "")
        try:
            metadata = {"published": published_count + count, "earliest": start_micros}
            self._log.append(records, batch_id, notes=metadata)
        finally:
            self._under_way.discard(marker)

    def restore(self, records: DataFrame) -> None:
        """Append captured records, preserving their partitions, offsets and arrival times."""
        batch_id = len(self._log.batch_ids())
        count, earliest = records.agg(
            F.count("*"), F.min(F.unix_micros("arrival_ts"))
        ).first()
        published_count = self._log.notes(batch_id - 1).get("published", 0) + count
        if count:
            metadata = {"published": published_count, "earliest": earliest}
            self._log.append(records, batch_id, notes=metadata)

    def read(self) -> DataFrame:
        """Return all records so far, with the ``batch_id`` that published them."""
        return self._log.read()

    def stream(self) -> DataFrame:
        return self._log.stream(**self._options)

    def earliest_unread(self, progress: ReadProgress) -> int | None:
        markers = [name.split("-") for name in self._under_way.names()]
        batch_ids = self._log.batch_ids()
        latest_id = max(batch_ids, default=-1)
        pending_times = [
            int(start) for batch_id, start, _ in markers if int(batch_id) > latest_id
        ]
        # A file stream reads the oldest files first, so batches are consumed in order.
        for metadata in map(self._log.notes, reversed(batch_ids)):
            if metadata["published"] <= progress.all_records:
                break
            pending_times.append(metadata["earliest"])
        return min(pending_times, default=None)
