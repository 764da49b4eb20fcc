"""Replay recorded tables as streams to run the streaming jobs over historical traffic."""

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import from_epoch_micros, timestamp_lit
from botsieve.functions.integers import floor_div
from botsieve.sinks.tables import BatchLog
from botsieve.sources.topics import FOLDER_RATE_LIMIT, FolderTopic

DEFAULT_NUM_LOADS = 3

_LINES_PER_FILE = 250_000
_MAX_FILES_PER_BATCH = 1_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def time_range(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """Return the min and max of a timestamp column, or the epoch for both if ``df`` is empty."""
    bounds = df.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    return from_epoch_micros(bounds[0] or 0), from_epoch_micros(bounds[1] or 0)


def split_at_times(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into incremental loads: one ending before each cutoff, plus the remainder."""
    loads = []
    for start, end in pairwise([None, *cutoffs, None]):
        load = (
            df if start is None else df.filter(F.col(time_col) >= timestamp_lit(start))
        )
        loads.append(
            load if end is None else load.filter(F.col(time_col) < timestamp_lit(end))
        )
    return loads


def split_evenly(
    df: DataFrame, time_col: str, loads: int = DEFAULT_NUM_LOADS
) -> list[DataFrame]:
    """Split ``df`` into incremental loads that cover equal time intervals."""
    start, end = time_range(df, time_col)
    return split_at_times(
        df, time_col, [start + (end - start) * n / loads for n in range(1, loads)]
    )


def split_files(lines: DataFrame, loads: int = DEFAULT_NUM_LOADS) -> list[DataFrame]:
    """Split recorded lines into incremental loads of whole files, ordered by ``file_id``."""
    min_id, max_id = (
        bound or 0 for bound in lines.agg(F.min("file_id"), F.max("file_id")).first()
    )
    boundaries = [min_id + (max_id - min_id + 1) * n // loads for n in range(loads + 1)]
    return [
        lines.filter(F.col("file_id").between(lo, hi - 1))
        for lo, hi in pairwise(boundaries)
    ]


def replay(loads: Iterable[DataFrame], folder: str) -> Iterator[DataFrame]:
    """Append each load to ``folder`` in turn, yielding a stream over the folder after each."""
    for load in loads:
        batch_log = BatchLog(load.sparkSession, folder)
        batch_log.append(load)
        yield batch_log.stream()


def restore_topic(records: DataFrame, folder: str, loads: int = 2) -> FolderTopic:
    """Restore records to a topic in arrival order, rate limited to about one load per batch."""
    topic = FolderTopic(records.sparkSession, folder)
    initial_file_count = len(topic.read().inputFiles())
    for load in split_evenly(records, "arrival_ts", loads):
        topic.restore(load)
    files_per_load = math.ceil(
        (len(topic.read().inputFiles()) - initial_file_count) / loads
    )
    rate_limit = min(max(files_per_load, 1), _MAX_FILES_PER_BATCH)
    return FolderTopic(
        records.sparkSession, folder, options={FOLDER_RATE_LIMIT: str(rate_limit)}
    )


def write_lines_unordered(lines: DataFrame, folder: str) -> None:
    """Append the ``line_text`` column to ``folder`` as text files, in no particular order."""
    partition_start_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    flagged = lines.withColumn(
        "opens_file", F.monotonically_increasing_id() == partition_start_id
    )
    flagged.select(_escape_leading_bom(F.col("opens_file"))).write.mode("append").text(
        folder
    )


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write recorded lines (``file_id``, ``line_no``, ``line_text``) to text files, in order.

    Large files are split into chunks to avoid task skew. Chunk paths sort in line order and let
    :func:`with_source_position` map each line back to its original position.
    """
    (
        _with_file_chunks(lines)
        .sortWithinPartitions("file_id", "piece", "line_no")
        .select("file_id", "piece", _escape_leading_bom(F.col("line_in_piece") == 1))
        .write.mode("append")
        .partitionBy("file_id", "piece")
        .text(folder)
    )


def with_source_position(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the original ``file_id`` and ``line_no`` to records read from restored files."""
    pattern = r"/file_id=(-?\d+)/piece=(-?\d+)/[^/]*$"
    keyed_records = records.withColumnRenamed("line_no", "line_in_piece").withColumns(
        {
            "file_id": F.regexp_extract("source_file", pattern, 1).cast("bigint"),
            "piece": F.regexp_extract("source_file", pattern, 2),
        }
    )
    line_numbers = _with_file_chunks(lines.select("file_id", "line_no"))
    return keyed_records.join(line_numbers, ["file_id", "piece", "line_in_piece"])


def _with_file_chunks(lines: DataFrame) -> DataFrame:
    chunk_id = F.format_string("%019d", floor_div(F.col("line_no"), _LINES_PER_FILE))
    line_in_chunk = F.row_number().over(
        Window.partitionBy("file_id", "piece").orderBy("line_no")
    )
    return lines.withColumn("piece", chunk_id).withColumn(
        "line_in_piece", line_in_chunk
    )


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Double a byte order mark at the start of a file, because readers strip the first one."""
    needs_bom = is_first_line & F.col("line_text").startswith(_BYTE_ORDER_MARK)
    return F.concat(
        F.when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "line_text"
    ).alias("text")
