"""State that a sliding-window job persists between batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.profiles import merge_count_aggs
from botsieve.sinks.tables import SnapshotTable

_CELL_KEYS = ("ip", "category_id", "first_tick", "last_tick")
_CELL_SCHEMA = """
    ip STRING, category_id INT, first_tick BIGINT, last_tick BIGINT,
    request_count BIGINT, click_count BIGINT, view_count BIGINT, fresh INT
"""
_MIN_TICK = -(2**62)


class TickProgress(NamedTuple):
    """A job's progress after a batch.

    Attributes:
        done_tick: the last finalized tick, which no later event can change.
        clock_tick: the last tick that the job's clock has passed.
        records: the total number of records read so far.
        missed: how many of those arrived after a tick that should have included them.
    """

    done_tick: int = _MIN_TICK
    clock_tick: int = _MIN_TICK
    records: int = 0
    missed: int = 0


class LookbackState:
    """A job's progress and the cells (partial aggregates) that later ticks still need.

    Each batch persists its state version next to the checkpoint before writing any other output,
    and then works from the persisted version. This makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._table = SnapshotTable(spark, f"{checkpoint}/look-back", _CELL_SCHEMA)

    def progress(self, before: int | None = None) -> TickProgress:
        return TickProgress(**self._table.notes(self._table.version(before)))

    def restore(self, batch_id: int) -> tuple[DataFrame, int]:
        """Return the cells and the last finalized tick as of the previous batch."""
        done_tick = self.progress(batch_id).done_tick
        return clip_after_tick(self._table.read(before=batch_id), done_tick), done_tick

    def advance(
        self, batch_id: int, new_cells: DataFrame, progress: TickProgress
    ) -> tuple[DataFrame, TickProgress]:
        """Persist and return all cells of the ticks that were open, marking new ones ``fresh``."""
        previous_cells, done_tick = self.restore(batch_id)
        cells = (
            previous_cells.groupBy(*_CELL_KEYS)
            .agg(*merge_count_aggs(), F.lit(0).alias("fresh"))
            .unionByName(
                clip_after_tick(new_cells, done_tick).withColumn("fresh", F.lit(1))
            )
        )
        return (
            self._table.replace(cells, batch_id, notes=progress._asdict()),
            self.progress(),
        )


def clip_after_tick(cells: DataFrame, tick: int) -> DataFrame:
    """Clip cells to the ticks after ``tick``."""
    unexpired = cells.filter(F.col("last_tick") > tick)
    return unexpired.withColumn("first_tick", F.greatest("first_tick", F.lit(tick + 1)))


def clip_through_tick(cells: DataFrame, tick: int) -> DataFrame:
    """Clip cells to the ticks up to and including ``tick``."""
    return cells.withColumn("last_tick", F.least("last_tick", F.lit(tick)))
