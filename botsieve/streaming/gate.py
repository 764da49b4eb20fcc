"""Enforce the rules inline: refuse a blocked IP's events until its block expires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import add_seconds
from botsieve.operators.enforcement import enforce_limits
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, max_timestamps, start
from botsieve.workspace import cached


def start_inline_blocking(
    events: DataFrame,
    admitted_log: BatchLog,
    refused_log: BatchLog,
    checkpoint: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Route complete events, which must be in arrival order, to the admitted or refused log.

    An admitted event has ``starts_block`` set if it was the one that violated a rule. The state
    between batches holds the events admitted within the last block TTL, only a few per IP.
    """
    schema = events.withColumn("starts_block", F.lit(False)).schema
    state_table = SnapshotTable(events.sparkSession, f"{checkpoint}/recent", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = state_table.read(before=batch_id)
        with cached(enforce_limits(batch, history, thresholds, timing)) as evaluated:
            admitted = evaluated.filter(~F.col("refused")).drop("refused")
            admitted_log.append(admitted, batch_id)
            refused_log.append(
                evaluated.filter("refused").select(*batch.columns), batch_id
            )
            (max_arrival_ts,) = max_timestamps(
                history.unionByName(admitted), "arrival_ts"
            )
        history = history.unionByName(admitted_log.read_batch(batch_id))
        cutoff = add_seconds(max_arrival_ts, -timing.block_ttl_s)
        state_table.replace(history.filter(F.col("arrival_ts") > cutoff), batch_id)

    return start(events, process_batch, f"{checkpoint}/progress", trigger)


def inline_blocking_totals(admitted: DataFrame, refused: DataFrame) -> DataFrame:
    """Count admitted events, refused events and blocks for each IP that was ever blocked."""
    starts_block = F.col("starts_block")
    return (
        admitted.unionByName(refused, allowMissingColumns=True)
        .groupBy("ip")
        .agg(
            F.count(starts_block).alias("admitted_events"),
            F.count_if(starts_block.isNull()).alias("refused_events"),
            F.count_if(starts_block).alias("block_count"),
            F.min(F.when(starts_block, F.col("arrival_ts"))).alias("first_blocked_at"),
        )
        .filter(F.col("block_count") > 0)
    )
