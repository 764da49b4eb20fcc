"""Clock sources, exposed as streams with a single ``now`` column.

Merging a clock into a job's input triggers a micro-batch even when no data arrives, and ensures
that a retried batch sees the same time as the first attempt.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.epoch import timestamp_lit
from botsieve.sinks.tables import BatchLog

# End-of-stream sentinel: a timestamp in the year 11476.
_END_MICROS = 3 * 10**17


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per micro-batch, holding the time the batch was planned."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().select(F.current_timestamp().alias("now"))


class ManualClock:
    """A manually advanced clock for running a job over recorded traffic."""

    def __init__(self, spark: SparkSession, path: str):
        self._readings = BatchLog(spark, path, "now TIMESTAMP")

    def advance_to(self, ts: datetime | None) -> None:
        """Advance the clock to ``ts``, or past every possible event time if it is None."""
        now = (
            F.timestamp_micros(F.lit(_END_MICROS)) if ts is None else timestamp_lit(ts)
        )
        one_row = self._readings.spark.range(1, numPartitions=1)
        self._readings.append(one_row.select(now.alias("now")))

    def has_ended(self) -> bool:
        if not self._readings.batch_ids():
            return False
        return (
            self._readings.read().agg(F.max(F.unix_micros("now"))).first()[0]
            == _END_MICROS
        )

    def stream(self) -> DataFrame:
        return self._readings.stream()
