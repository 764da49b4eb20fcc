"""Run the detectors over stored traffic. A rerun overwrites the previous output."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.epoch import timestamp_lit, utc_date
from botsieve.functions.wire import TimeUnit
from botsieve.operators.decode import filter_valid_records, decode_lines, rejected
from botsieve.operators.detectors import trailing_detections, windowed_detections
from botsieve.operators.events import filter_complete_events, is_future
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.sources.tables import ARCHIVE_SCHEMA, read_validated_parquet
from botsieve.sources.text_files import read_lines
from botsieve.workspace import materialize

_ARRIVALS_SCHEMA = """
    ip STRING, ts TIMESTAMP, category_id INT, event_type STRING, arrival_ts TIMESTAMP
"""


def backfill_windowed(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
    unit: TimeUnit = TimeUnit.SECONDS,
) -> DataFrame:
    """Run the windowed detector on event files at time ``as_of``; return the stored detections."""
    decoded = decode_lines(read_lines(spark, input_path).drop("split_start"), unit)
    # Parsing dominates the cost, so materialize it once, keeping raw text only for invalid lines.
    invalid_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    decoded = materialize(decoded.withColumn("line_text", invalid_text), "decoded")
    SnapshotTable(spark, quarantine_path).replace(rejected(decoded))
    events = filter_valid_records(decoded).filter(~is_future(timestamp_lit(as_of)))
    return SnapshotTable(spark, output_path).replace(
        windowed_detections(events, thresholds, timing)
    )


def backfill_archived_day(
    spark: SparkSession,
    archive_path: str,
    day: date,
    output_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Evaluate the windows that end on one UTC day, reading only the date partitions they overlap."""
    first_day = (
        datetime.combine(day, time.min) - timedelta(seconds=timing.window_s)
    ).date()
    events = BatchLog(spark, archive_path, ARCHIVE_SCHEMA).read()
    events = events.filter(F.col("event_date").between(first_day, day))
    detections = windowed_detections(events, thresholds, timing)
    return SnapshotTable(spark, output_path).replace(
        detections.filter(utc_date("window_end") == day)
    )


def backfill_trailing(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Replay every trailing-detector tick over landed events; return the stored detections."""
    events = filter_complete_events(
        read_validated_parquet(spark, input_path, _ARRIVALS_SCHEMA)
    )
    return SnapshotTable(spark, output_path).replace(
        trailing_detections(events, thresholds, timing)
    )
