"""Encode sets of ticks as bitmasks to turn a range join into a one-to-one equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.integers import floor_div, bit_mask

TICKS_PER_WORD = 62


def with_masks(ranges_df: DataFrame) -> DataFrame:
    """Split each tick range into one row per ``word``, with the clipped range encoded as ``mask``."""
    word_indices = F.sequence(
        word_index(F.col("first_tick")), word_index(F.col("last_tick"))
    )
    word_start = F.col("word") * TICKS_PER_WORD
    first = F.greatest("first_tick", word_start)
    last = F.least("last_tick", word_start + (TICKS_PER_WORD - 1))
    mask = bit_mask(last + 1 - word_start) - bit_mask(first - word_start)
    return ranges_df.withColumn("word", F.explode(word_indices)).withColumns(
        {"first_tick": first, "last_tick": last, "mask": mask}
    )


def union_masks(ranges_df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return one row per key and word, with the bitwise OR of its masks in ``output_col``."""
    return (
        with_masks(ranges_df)
        .groupBy(key, "word")
        .agg(F.bit_or("mask").alias(output_col))
    )


def word_index(tick: Column) -> Column:
    return floor_div(tick, TICKS_PER_WORD)


def has_tick(mask: Column, tick: Column) -> Column:
    """Check whether the tick's bit is set in its word's mask. A null mask is treated as empty."""
    return F.bit_get(mask, F.pmod(tick, F.lit(TICKS_PER_WORD)).cast("int")).eqNullSafe(
        1
    )
