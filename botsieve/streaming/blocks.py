"""Streaming jobs that consume blocklist writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import add_seconds
from botsieve.operators.islands import sessionize
from botsieve.settings import DEFAULT_TTL_S
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, max_timestamps, start
from botsieve.workspace import materialize

_ACTIVE_BLOCKS_SCHEMA = "ip STRING, blocked_at TIMESTAMP"


def start_blocklist_upserts(
    writes: DataFrame,
    blocklist: TableBlocklist,
    checkpoint: str,
    until: Column | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Upsert possibly out-of-order writes into the blocklist, ignoring any after ``until``."""
    filtered_writes = (
        writes if until is None else writes.filter(F.col("blocked_at") <= until)
    )
    return start(
        filtered_writes, lambda batch, _: blocklist.upsert(batch), checkpoint, trigger
    )


def start_alerts(
    writes: DataFrame,
    output: BatchLog,
    checkpoint: str,
    ttl_s: int = DEFAULT_TTL_S,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Emit a 'blocked' alert when an IP's block starts and a 'released' alert when it expires.

    Writes must arrive in ``blocked_at`` order; the latest value acts as the watermark. The only
    state kept between batches is the last write for each IP that is still blocked.
    """
    state = SnapshotTable(
        writes.sparkSession, f"{checkpoint}/running", _ACTIVE_BLOCKS_SCHEMA
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        active_blocks = state.read(before=batch_id).withColumn("announced", F.lit(True))
        new_writes = batch.select("ip", "blocked_at", F.lit(False).alias("announced"))
        announced = F.bool_or("announced").alias("announced")
        periods = materialize(
            sessionize(
                active_blocks.unionByName(new_writes),
                "ip",
                "blocked_at",
                ttl_s,
                announced,
            )
            .groupBy("ip", "island")
            .agg(
                F.min("first_at").alias("began"),
                F.max("last_at").alias("blocked_at"),
                announced,
            ),
            "periods",
        )
        (watermark,) = max_timestamps(periods, "blocked_at")
        expires_at = add_seconds("blocked_at", ttl_s)
        started = periods.filter(~F.col("announced")).select(
            "ip", "began", F.lit("blocked")
        )
        expired = periods.filter(expires_at < watermark).select(
            "ip", expires_at, F.lit("released")
        )
        output.append(started.union(expired).toDF("ip", "alert_ts", "alert"), batch_id)
        state.replace(
            periods.filter(expires_at >= watermark).select("ip", "blocked_at"), batch_id
        )

    return start(writes, emit_alerts, f"{checkpoint}/progress", trigger)
