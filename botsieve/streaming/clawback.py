"""Invalidate the clicks that an IP made shortly before it was blocked.

Spark's stream-stream join would pair each click of a high-volume IP with each of its many blocklist
writes. Only the first write after a click matters, so the two streams are unioned and each batch
runs an as-of join, together with the rows of earlier batches that can still match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import add_seconds
from botsieve.functions.rules import is_click
from botsieve.operators.asof import as_of_join
from botsieve.settings import DEFAULT_TIMING
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, max_timestamps, start
from botsieve.workspace import materialize

_CLICK_COLUMNS = ["event_id", "ip", "category_id", "arrival_ts"]
_STATE_SCHEMA = """
    event_id BIGINT, ip STRING, category_id INT, arrival_ts TIMESTAMP, settled BOOLEAN,
    blocked_at TIMESTAMP
"""


def start_clawback(
    events: DataFrame,
    block_writes: DataFrame,
    output: BatchLog,
    checkpoint: str,
    within_s: int = DEFAULT_TIMING.window_s,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Append each click followed by a block in under ``within_s``, once, with its ``voided_at``.

    Events must be complete and in arrival order, and blocklist writes in ``blocked_at`` order, but
    either stream may run ahead of the other by any amount.
    """
    state_table = SnapshotTable(
        events.sparkSession, f"{checkpoint}/waiting", _STATE_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        grouped = (
            state_table.read(before=batch_id)
            .unionByName(batch)
            .groupBy(*_CLICK_COLUMNS, "blocked_at")
        )
        # The join reads its input several times, and Spark fails to plan a union that contains
        # the same batch of unioned streams twice.
        deduped = materialize(
            grouped.agg(F.bool_or("settled").alias("settled")), "clawback"
        )
        watermarks = max_timestamps(deduped, "arrival_ts", "blocked_at")
        blocks = deduped.filter(F.col("blocked_at").isNotNull()).select(
            "ip", "blocked_at"
        )
        joined = as_of_join(
            deduped.filter(F.col("blocked_at").isNull()).drop("blocked_at"),
            blocks.withColumn("voided_at", F.col("blocked_at")),
            "ip",
            left_time="arrival_ts",
            right_time="blocked_at",
            value="voided_at",
            within_s=within_s,
            forward=True,
        )
        joined = materialize(joined, "clawback")
        is_newly_voided = F.col("voided_at").isNotNull() & ~F.col("settled")
        output.append(joined.filter(is_newly_voided).drop("settled"), batch_id)
        state_table.replace(
            _prune_state(joined, blocks, *watermarks, within_s), batch_id
        )

    clicks = events.filter(is_click()).select(
        *_CLICK_COLUMNS, F.lit(False).alias("settled")
    )
    combined = clicks.unionByName(
        block_writes.select("ip", "blocked_at"), allowMissingColumns=True
    )
    return start(combined, process_batch, f"{checkpoint}/progress", trigger)


def _prune_state(
    joined: DataFrame,
    blocks: DataFrame,
    click_watermark: Column,
    block_watermark: Column,
    within_s: int,
) -> DataFrame:
    """Return the clicks and blocks to retain in state, given each stream's watermark."""
    clicks = joined.withColumn(
        "settled", F.col("settled") | F.col("voided_at").isNotNull()
    )
    may_match = ~F.col("settled") & (
        add_seconds("arrival_ts", within_s) > block_watermark
    )
    # Retain the latest clicks even when settled, since the next batch may contain duplicates.
    may_repeat = F.col("arrival_ts") >= click_watermark
    retained_clicks = clicks.filter(may_match | may_repeat).drop("voided_at")
    retained_blocks = blocks.filter(F.col("blocked_at") >= click_watermark)
    return retained_clicks.unionByName(retained_blocks, allowMissingColumns=True)
