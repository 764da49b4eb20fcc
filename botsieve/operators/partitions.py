"""Repartitioning and aggregation with partition counts that scale with input size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.folders import get_file_size

# About 150,000 events in Parquet.
_INPUT_BYTES_PER_TASK = 2 * 2**20
# An aggregation holds each row at most once, so its tasks can handle more input.
_AGGREGATED_BYTES_PER_TASK = 4 * 2**20
_MAX_TASKS = 20_000
_FILES_MEASURED = 200
# A top-k sketch of this size detects every key that accounts for at least 0.5% of the rows.
_KEYS_TRACKED = 1_000


def repartition_by_key(rows: DataFrame, key: Column | str) -> DataFrame:
    """Repartition by ``key`` ahead of a step that explodes and then sorts the rows.

    Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes and cannot account for
    downstream row expansion. Here the partition count scales with the input file size, so task
    size stays stable. Small or non-file inputs use the session's settings.
    """
    num_partitions = _task_count(rows, _INPUT_BYTES_PER_TASK)
    return (
        rows.repartition(key)
        if num_partitions is None
        else rows.repartition(num_partitions, key)
    )


def copartition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition two DataFrames for a sort-merge join on ``keys``, sized by their input files.

    Small inputs are returned unchanged. The join keys must not be skewed.
    """
    num_partitions = _task_count(
        left.select(*keys).union(right.select(*keys)), _INPUT_BYTES_PER_TASK
    )
    if num_partitions is None:
        return left, right
    return left.repartition(num_partitions, *keys), right.repartition(
        num_partitions, *keys
    )


def aggregate_by(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    merge_aggs: Sequence[Column],
    handle_skew: bool = True,
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, where there may be nearly as many groups as rows.

    A plain ``groupBy`` uses the session's shuffle partition count, however low. Here the count
    scales with the input, as in :func:`repartition_by_key`. Each group is first aggregated per
    input split so that a hot key cannot overload one task. ``merge_aggs`` then combine the partial
    ``aggregates`` under the same column names. This costs a second shuffle, which callers can skip
    by disabling ``handle_skew`` (see :func:`has_skewed_group`). The result is the same either way.
    """
    num_partitions = _task_count(rows, _AGGREGATED_BYTES_PER_TASK)
    if num_partitions is None:
        return rows.groupBy(*keys).agg(*aggregates)
    if not handle_skew:
        return rows.repartition(num_partitions, *keys).groupBy(*keys).agg(*aggregates)
    salted_keys = ["_split", *keys]
    salted_df = rows.withColumn("_split", F.spark_partition_id()).repartition(
        num_partitions, *salted_keys
    )
    partial_df = salted_df.groupBy(*salted_keys).agg(*aggregates)
    return partial_df.repartition(num_partitions, *keys).groupBy(*keys).agg(*merge_aggs)


def has_skewed_group(rows: DataFrame, *groupings: Sequence[Column | str]) -> bool:
    """Return whether any grouping has a group larger than one aggregation task's share of rows.

    Costs one scan and shuffles only sketches. Small inputs are not scanned.
    """
    num_partitions = _task_count(rows, _AGGREGATED_BYTES_PER_TASK)
    if num_partitions is None:
        return False
    hash_cols = {f"_code_{i}": F.xxhash64(*keys) for i, keys in enumerate(groupings)}
    top_count_aggs = (
        F.call_function("approx_top_k", hash_col, F.lit(1), F.lit(_KEYS_TRACKED))[
            "count"
        ]
        for hash_col in hash_cols
    )
    total_rows, top_counts = (
        rows.withColumns(hash_cols).agg(F.count("*"), F.concat(*top_count_aggs)).first()
    )
    return max(top_counts, default=0) > total_rows / num_partitions


def _task_count(rows: DataFrame, bytes_per_task: float) -> int | None:
    """Return the task count for the input file size, or None if one task per core is enough."""
    spark = rows.sparkSession
    num_tasks = min(math.ceil(_estimate_input_bytes(rows) / bytes_per_task), _MAX_TASKS)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _estimate_input_bytes(rows: DataFrame) -> float:
    """Return the total input file size, estimated from an evenly spaced sample for many files."""
    files = sorted(rows.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _FILES_MEASURED)]
    return (
        sum(get_file_size(rows.sparkSession, uri) for uri in sampled_files)
        * len(files)
        / len(sampled_files)
    )
