"""Distributed ``row_number`` for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.joins import broadcast_if_small
from botsieve.workspace import materialize


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add unique 1-based row numbers within each group of non-null ``keys``, by ``order_by``.

    Rows are range-partitioned and sorted, so a large group spans many partitions even if its rows
    are identical. Each partition numbers its rows locally, then adds the group's row count in the
    preceding partitions as an offset.
    """
    # Materialize both steps: generated IDs and sampled range bounds are non-deterministic.
    indexed_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "numbering"
    )
    sort_key = [*keys, *order_by, "_row"]
    sorted_df = materialize(
        indexed_df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        "numbering",
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_piece")
    offsets = (
        sorted_df.groupBy(*keys, "_piece")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            *keys,
            "_piece",
            (F.sum("size").over(cumulative_window) - F.col("last_row")).alias("_shift")
        )
    )
    return sorted_df.join(broadcast_if_small(offsets), [*keys, "_piece"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )
