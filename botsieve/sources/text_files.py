"""Read directories of event files with one event per line.

Spark picks up new files, but not lines appended to a file it has already seen, so collectors must
rotate their output and move each finished file into the directory. For files that grow in place,
use :mod:`botsieve.sources.growing_files`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.operators.joins import broadcast_if_small
from botsieve.workspace import materialize

# By default Spark silently skips a new file that is a week older than the newest it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650000d"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as ``source_file``, ``split_start`` and ``line_text``."""
    return _with_file_metadata(
        spark.read.option("recursiveFileLookup", True).text(folder)
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = 10_000
) -> DataFrame:
    """Streaming version of :func:`read_lines`, with at most ``max_files`` per micro-batch."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _with_file_metadata(reader.text(folder))


def number_lines(lines: DataFrame) -> tuple[DataFrame, int]:
    """Number the lines of a file scan without shuffling them; return them and their count.

    ``line_no`` is 1-based within each file, and ``position`` is 0-based across all files in name
    order. A scan reads each file split in order, so only per-split line counts need to be
    shuffled. Lines from any other reader must include a ``line_in_split`` column.
    """
    split_keys = ["source_file", "split_start"]
    is_file_scan = "line_in_split" not in lines.columns
    row_id = F.monotonically_increasing_id() if is_file_scan else F.col("line_in_split")
    indexed = lines.withColumn("_row", row_id)
    split_stats = materialize(
        indexed.groupBy(*split_keys).agg(
            F.count("*").alias("size"), F.max("_row").alias("last_row")
        ),
        "splits",
    )
    file_cumsum = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    global_cumsum = F.sum("size").over(Window.orderBy(*split_keys))
    offsets = split_stats.select(
        *split_keys,
        (file_cumsum - F.col("last_row")).alias("to_line_no"),
        (global_cumsum - F.col("last_row") - 1).alias("to_position"),
    )
    numbered = indexed.join(broadcast_if_small(offsets), split_keys).select(
        *lines.columns,
        (F.col("_row") + F.col("to_line_no")).alias("line_no"),
        (F.col("_row") + F.col("to_position")).alias("position"),
    )
    return numbered, split_stats.agg(F.sum("size")).first()[0] or 0


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
