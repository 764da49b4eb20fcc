"""Exact medians for arbitrarily large groups, using iterative histogram refinement.

Spark's ``median`` holds every distinct value of a group in one task's memory. Here a task only
processes the group's histogram. The bin containing a median rank is subdivided until that rank is
a bin's minimum or maximum value. This typically takes one or two passes, and never more than five.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.integers import int_div
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

_BINS_PER_OCTAVE = 256
_BINS_PER_SPLIT = 65_536


def exact_median(
    df: DataFrame, key: str, value: Column, weight: Column | int = 1
) -> DataFrame:
    """Return the ``median`` of integer values per ``key``, counting each value ``weight`` times.

    For an even count, the median is the mean of the two middle values. Nulls are ignored.
    """
    values = df.select(key, value.alias("value"), F.lit(weight).alias("weight")).filter(
        F.col("value").isNotNull() & (F.col("weight") > 0)
    )
    median_bins = materialize(_find_initial_bins(values, key), "median")
    pass_results = [median_bins]
    while not (
        unresolved_bins := median_bins.filter(F.col("found").isNull())
    ).isEmpty():
        median_bins = materialize(_refine_bins(values, key, unresolved_bins), "median")
        pass_results.append(median_bins)
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy(key)
        .agg(F.avg("found").alias("median"))
    )


def _find_initial_bins(values: DataFrame, key: str) -> DataFrame:
    magnitude = F.log2(F.abs(F.col("value").cast("double")) + 1)
    bin_index = F.floor(F.signum("value") * magnitude * _BINS_PER_OCTAVE)
    group_window = (
        Window.partitionBy(key)
        .orderBy("least")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    total = F.col("total")
    median_ranks = F.sequence(int_div(total + 1, 2), int_div(total, 2) + 1)
    bins = (
        _build_histogram(values, key, bin_index)
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn("middle", F.explode(median_ranks))
        .withColumn("rank", F.col("middle"))
    )
    return _select_bin_by_rank(bins, key)


def _refine_bins(values: DataFrame, key: str, unresolved_bins: DataFrame) -> DataFrame:
    bin_width = int_div(F.col("greatest") - F.col("least"), _BINS_PER_SPLIT) + 1
    values_in_bin = (
        skew_aware_join(values, unresolved_bins, [key])
        .filter(F.col("value").between(F.col("least"), F.col("greatest")))
        .withColumn("search", F.struct(key, "middle", "rank"))
    )
    bins = _build_histogram(
        values_in_bin, "search", int_div(F.col("value") - F.col("least"), bin_width)
    )
    return _select_bin_by_rank(
        bins.select("search.*", "least", "greatest", "size", "before"), key
    )


def _build_histogram(values: DataFrame, group_col: str, bin_index: Column) -> DataFrame:
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("least")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        values.groupBy(group_col, bin_index.alias("bin_no"))
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.sum("weight").alias("size"),
        )
        .withColumn(
            "before", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
        )
    )


def _select_bin_by_rank(bins: DataFrame, key: str) -> DataFrame:
    rank = F.col("rank") - F.col("before")
    bin_min = F.col("least")
    bin_max = F.col("greatest")
    resolved_value = F.when((rank == 1) | (bin_min == bin_max), bin_min).when(
        rank == F.col("size"), bin_max
    )
    return bins.filter(rank.between(1, F.col("size"))).select(
        key,
        "middle",
        rank.alias("rank"),
        bin_min,
        bin_max,
        resolved_value.alias("found"),
    )
