"""Partition ordered groups into contiguous shards, minimizing the size of the largest shard.

Spark computes a running total of sizes, so each group ends at a *boundary*: a byte offset where a
cut is allowed. A binary search then finds the minimum capacity at which greedy packing succeeds.

The search runs on a coarse index of boundary ranges and assumes it can cut anywhere within a range,
which gives a lower bound on the capacity. Spark then refines the ranges around the cuts and the
search repeats until every cut is an actual boundary, which proves the cuts optimal. The index grows
with the number of shards and the logarithm of the data size, not with the number of groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.columns import count_at_most, long_array
from botsieve.llm.frames import add_running_totals
from botsieve.workspace import materialize

# Each pass splits ranges within about _NEARBY_GROUPS groups of a cut into 2**_REFINEMENT_BITS bins.
_REFINEMENT_BITS = 8
_NEARBY_GROUPS = 32


def assign_shards(
    df: DataFrame, shard_count: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position within its shard.

    Rows are sorted by ``group`` and then ``order``, and groups are never split across shards. Among
    the cuts that achieve the minimum capacity, those closest to an even split are chosen. Shards
    may be empty if groups are few or very large. Null is treated as a regular group, a null or
    negative size counts as 0, and tied rows, including duplicates, get consecutive slots. All
    columns are sorted and materialized, so pass a narrow DataFrame.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    items = df.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        group.alias("group"),
        order.alias("order"),
        F.monotonically_increasing_id().alias("tie"),
    )
    increments = {"offset": F.col("size"), "number": F.lit(1)}
    offsets_df = add_running_totals(
        materialize(items, "sizes"), ["group", "order", "tie"], increments
    )
    offsets_df = materialize(offsets_df.drop("order", "tie"), "offsets")
    groups = offsets_df.groupBy("group").agg(
        F.max(F.col("offset") + F.col("size")).alias("end"),
        (F.max("number") + 1).alias("rows"),
    )
    groups = materialize(groups.drop("group"), "boundaries")

    cuts = _find_minimax_cuts(groups, shard_count)
    cut_row_counts = (
        groups.filter(F.col("end").isin(cuts)).groupBy("end").agg(F.max("rows"))
    )
    rows_before_cut = dict(cut_row_counts.collect())
    shard_starts = [0, *(rows_before_cut.get(cut, 0) for cut in cuts)]
    shard = count_at_most(shard_starts, F.col("number")) - 1
    slot = F.col("number") - F.get(long_array(shard_starts), F.col("shard"))
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        offsets_df.withColumn("shard", shard)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, id_col: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard and sorted by slot. ``path`` must not already exist.

    ``assignments`` is the output of ``assign_shards``, and ids must not be null. A large shard is
    written by multiple tasks, to files whose names sort in slot order.
    """
    sharded_df = docs.drop("shard", "slot").dropDuplicates([id_col])
    sharded_df = sharded_df.join(assignments.select(id_col, "shard", "slot"), id_col)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _BoundaryRange(NamedTuple):
    """Two boundaries differing only in their lowest ``bits``, with unresolved ones in between."""

    first: int
    last: int
    bits: int = 0


class _BoundaryIndex:
    """Sorted ranges covering all boundaries. Any offset within a range is treated as a boundary."""

    def __init__(self, ranges: Iterable[_BoundaryRange]):
        self.stretches = sorted(ranges)
        self.total = self.stretches[-1].last

    def floor(self, offset: int) -> int:
        i = bisect_right(self.stretches, offset, key=attrgetter("first")) - 1
        return min(offset, self.stretches[i].last)

    def ceiling(self, offset: int) -> int:
        i = bisect_left(self.stretches, offset, key=attrgetter("last"))
        return max(offset, self.stretches[i].first)

    def unknown_near(self, cuts: list[int], margin: int) -> set[_BoundaryRange]:
        unresolved = set()
        for cut in cuts:
            low = bisect_right(self.stretches, cut - margin, key=attrgetter("last"))
            high = bisect_left(self.stretches, cut + margin, key=attrgetter("first"))
            unresolved.update(r for r in self.stretches[low:high] if r.bits)
        return unresolved

    def best_cuts(self, shard_count: int) -> list[int]:
        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(shard_count):
                offset = self.floor(offset + capacity)
            return offset == self.total

        capacity = bisect_left(range(self.total), True, key=is_feasible)
        # Greedy packing from the end gives the earliest feasible offset for each cut.
        earliest = [self.total]
        for _ in range(shard_count - 1):
            earliest.append(self.ceiling(earliest[-1] - capacity))
        cuts = [0]
        for shards_left in range(shard_count, 1, -1):
            start = cuts[-1]
            target = start + -(-(self.total - start) // shards_left)
            below = self.floor(target)
            above = self.ceiling(target)
            nearest = (
                below if below > start and target - below <= above - target else above
            )
            cuts.append(
                min(
                    max(nearest, earliest[shards_left - 1]),
                    self.floor(start + capacity),
                )
            )
        return cuts[1:]


def _find_minimax_cuts(groups: DataFrame, shard_count: int) -> list[int]:
    total_size, group_count = groups.agg(F.max("end"), F.count("*")).first()
    if not total_size:
        return [0] * (shard_count - 1)
    full_range = _BoundaryRange(0, total_size, total_size.bit_length())
    index = _BoundaryIndex(
        {_BoundaryRange(0, 0), *_refine_ranges(groups, {full_range})}
    )
    while index.unknown_near(cuts := index.best_cuts(shard_count), margin=0):
        unresolved = index.unknown_near(
            cuts, margin=_NEARBY_GROUPS * total_size // group_count
        )
        index = _BoundaryIndex(
            set(index.stretches) - unresolved | _refine_ranges(groups, unresolved)
        )
    return cuts


def _refine_ranges(
    groups: DataFrame, ranges: set[_BoundaryRange]
) -> set[_BoundaryRange]:
    """Split ``ranges`` into finer boundary ranges using a single aggregation."""
    bin_exprs = []
    for bits, level_ranges in groupby(
        sorted(ranges, key=attrgetter("bits")), attrgetter("bits")
    ):
        new_bits = max(bits - _REFINEMENT_BITS, 0)
        in_range = F.shiftright("end", bits).isin(
            [r.last >> bits for r in level_ranges]
        )
        bin_key = F.struct(
            F.lit(new_bits).alias("bits"), F.shiftright("end", new_bits).alias("prefix")
        )
        bin_exprs.append(F.when(in_range, bin_key))
    binned_df = (
        groups.filter(F.col("end") > 0)
        .select("end", F.coalesce(*bin_exprs).alias("cell"))
        .dropna()
    )
    bin_stats = binned_df.groupBy("cell").agg(F.min("end"), F.max("end"), F.count("*"))
    refined = set()
    for bin_key, first, last, count in bin_stats.collect():
        if count > 2 and first < last:
            refined.add(_BoundaryRange(first, last, bin_key.bits))
        else:
            refined.update([_BoundaryRange(first, first), _BoundaryRange(last, last)])
    return refined
