"""A persistent log of per-tick metrics for the trailing detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.epoch import step_to_timestamp
from botsieve.settings import DEFAULT_TIMING, Timing
from botsieve.sinks.detections import DetectorSink
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.streaming.trailing import BatchResult

_COUNT_COLUMNS = ("read_count", "rejected_count", "late_count", "blocked_count")


class PendingTickCounts:
    """Buffers rows until their ``tick`` is finalized, since its records may span several batches."""

    def __init__(self, path: str):
        self._path = path

    def release(self, counts: DataFrame, result: BatchResult) -> DataFrame:
        """Buffer a batch's counts, and return all pending rows whose tick is now finalized."""
        counts = counts.withColumn("is_due", F.lit(False))
        table = SnapshotTable(counts.sparkSession, self._path, counts.schema)
        pending = (
            table.read(before=result.batch_id)
            .filter(~F.col("is_due"))
            .unionByName(counts)
        )
        flagged = pending.withColumn("is_due", F.col("tick") <= result.done_tick)
        return table.replace(flagged, result.batch_id).filter("is_due").drop("is_due")


class TickLog:
    """Logs one row per tick that has any read, rejected or late records, or blocked IPs."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        sink: DetectorSink,
        timing: Timing = DEFAULT_TIMING,
    ):
        schema = ", ".join(
            ["tick TIMESTAMP", *(f"{name} BIGINT" for name in _COUNT_COLUMNS)]
        )
        self._log = BatchLog(spark, f"{base_dir}/ticks", schema)
        self._waiting = PendingTickCounts(f"{base_dir}/open-ticks")
        self._sink = sink
        self._timing = timing

    def record(self, result: BatchResult) -> None:
        """Log the ticks that a batch finalized. Pass this as a detector ``after_batch`` callback."""
        counts = result.records.groupBy(F.col("first_tick").alias("tick")).agg(
            F.count("*").alias("read_count"),
            F.count("reason").alias("rejected_count"),
            F.count_if("is_stale").alias("late_count"),
        )
        due_counts = self._waiting.release(counts, result)
        block_writes = self._sink.audit.read_batch(result.batch_id)
        combined = due_counts.withColumn(
            "tick", step_to_timestamp(F.col("tick"), self._timing.slide_s)
        ).unionByName(
            block_writes.select(
                F.col("window_end").alias("tick"), F.lit(1).alias("blocked_count")
            ),
            allowMissingColumns=True,
        )
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS
        )
        self._log.append(combined.groupBy("tick").agg(*totals), result.batch_id)

    def read(self) -> DataFrame:
        return self._log.read().drop("batch_id")
