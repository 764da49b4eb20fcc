"""Generate synthetic traffic for load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.wire import TimeUnit
from botsieve.sinks.tables import SnapshotTable
from botsieve.sinks.wire_files import append_wire_lines
from botsieve.sources.synthetic import Load, generate_traffic


def write_synthetic_events(
    spark: SparkSession,
    config: Load,
    output_dir: str,
    labelled_table: str | None = None,
    unit: TimeUnit = TimeUnit.SECONDS,
) -> DataFrame:
    """Append synthetic events to a directory of event files and return them with their labels.

    If ``labelled_table`` is set, the labelled rows are also written there as ground truth for
    evaluating detections.
    """
    traffic = generate_traffic(spark, config)
    events = traffic.withColumn("ts", F.timestamp_seconds("unix_time"))
    append_wire_lines(events, output_dir, unit)
    return (
        SnapshotTable(spark, labelled_table).replace(traffic)
        if labelled_table
        else traffic
    )
