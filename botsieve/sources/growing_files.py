"""Tail event files that are still being appended to."""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.sinks.tables import SnapshotTable
from botsieve.sources.topics import Topic

_POSITION_SCHEMA = "source_file STRING, position BIGINT"
_LINE_SCHEMA = """
    source_file STRING, split_start BIGINT, line_in_split BIGINT, end_byte BIGINT, line_text BINARY
"""


class FileTailer:
    """Tails a file, or all files under a directory, and publishes each newline-terminated line.

    Only new bytes are read, in splits of ``split_bytes``. A truncated file is treated as a new
    file. Spark's readers cannot seek to a byte offset, so tasks use pyarrow's file systems.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: Topic,
        checkpoint: str,
        split_bytes: int = 32 * 2**20,
    ):
        self._spark = spark
        self._path = path
        self._topic = topic
        self._split_bytes = split_bytes
        self._planned = SnapshotTable(spark, f"{checkpoint}/planned")
        self._published = SnapshotTable(
            spark, f"{checkpoint}/published", _POSITION_SCHEMA
        )

    def poll(self) -> list[int]:
        """Finish any interrupted batch, publish new lines and return the published batch ids."""
        batch_ids = (
            [self._publish()]
            if self._planned.version() > self._published.version()
            else []
        )
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_sizes = reader.load(self._path).select(
            F.col("path").alias("source_file"), "length"
        )
        resume_offset = F.when(
            F.col("position") <= F.col("length"), F.col("position")
        ).otherwise(0)
        plan = file_sizes.join(self._published.read(), "source_file", "left")
        plan = plan.withColumn("position", resume_offset)
        if plan.filter("position < length").isEmpty():
            return batch_ids
        # Save the plan first: files keep growing, and a retry must read the same byte ranges.
        self._planned.replace(plan)
        return [*batch_ids, self._publish()]

    def _publish(self) -> int:
        plan = self._planned.read()
        batch_id = self._planned.version()
        split_starts = F.sequence(
            "position", F.col("length") - 1, F.lit(self._split_bytes)
        )
        splits = (
            plan.filter("position < length")
            .select("source_file", F.explode(split_starts).alias("start"), "length")
            .select(
                "source_file",
                "start",
                F.least(F.col("start") + self._split_bytes, "length"),
            )
            .repartition(
                self._spark.sparkContext.defaultParallelism, "source_file", "start"
            )
        )
        self._topic.publish(_read_split_lines(splits), batch_id)
        end_offsets = plan.select("source_file", F.col("length").alias("position"))
        self._published.replace(end_offsets, batch_id)
        return batch_id


def _read_split_lines(splits: DataFrame) -> DataFrame:
    """Read the lines whose newline falls in each split, even if they start before the split."""

    def find_line_start(file: pa.NativeFile, position: int) -> int:
        while position:
            chunk_size = min(position, 2**16)
            position -= chunk_size
            if (newline_index := file.read_at(chunk_size, position).rfind(b"\n")) >= 0:
                return position + newline_index + 1
        return 0

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            file_system, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
            with file_system.open_input_file(fs_path) as file:
                offset = find_line_start(file, start)
                lines = file.read_at(end - offset, offset).split(b"\n")[:-1]
            yield pa.record_batch(
                {
                    "source_file": pa.repeat(path, len(lines)),
                    "split_start": np.full(len(lines), start),
                    "line_in_split": np.arange(len(lines)),
                    "end_byte": offset
                    + np.cumsum([len(line) + 1 for line in lines], dtype=int),
                    "line_text": pa.array(lines, pa.binary()),
                }
            )

    return splits.mapInArrow(read_splits, _LINE_SCHEMA)
