"""Start, await and stop streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve.session import default_settings
from botsieve.workspace import scratch_scope

Trigger = Mapping[str, str | bool]

# Process all currently available data, then stop.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_MIN_TIMESTAMP_MICROS = -(2**62)

_STATE_SETTINGS = {
    # Each stateful job is a single aggregation in update mode, so state eviction can wait for the
    # next batch with data, and a new watermark can already apply to that batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Keep state off-heap in RocksDB, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def processing_time_trigger(seconds: int) -> Trigger:
    """Return a trigger that runs a batch every ``seconds`` (back to back if 0) until stopped."""
    return {"processingTime": f"{seconds} seconds"}


@dataclass(frozen=True)
class Job:
    """A group of streaming queries managed together. ``a + b`` combines two jobs into one."""

    queries: tuple[StreamingQuery, ...]

    def __add__(self, other: "Job") -> "Job":
        return Job(self.queries + other.queries)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop_when_idle(self) -> None:
        """Wait for each query in turn to process all available input, then stop them all."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> Job:
    """Call ``on_batch`` with each batch and its id. The last batch may be replayed on restart."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            on_batch(batch, batch_id)

    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        return Job((writer.option("checkpointLocation", checkpoint).start(),))


def max_timestamps(df: DataFrame, *columns: str) -> list[Column]:
    """Return each timestamp column's maximum as a literal, or a minimum sentinel if it has none."""
    max_micros = df.agg(*(F.max(F.unix_micros(name)) for name in columns)).first()
    return [
        F.timestamp_micros(F.lit(_MIN_TIMESTAMP_MICROS if micros is None else micros))
        for micros in max_micros
    ]
