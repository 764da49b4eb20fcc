"""Check physical plan properties that query results on small tables cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from botsieve.operators.profiles import windowed_spans
from botsieve.plans import blocklist, detection, rules, traffic
from botsieve.session import default_settings
from tests.support.rows import collect_sorted_tuples


def get_physical_plan(df):
    with default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        detection.landed_events_bots,
        traffic.window_profiles,
        rules.detector_disagreement,
    ],
)
def test_sliding_windows_use_two_shuffles_and_no_object_aggregates_or_udfs(
    spark, awkward_dir, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan
    assert not re.search(
        "Expand|ObjectHashAggregate|Python|SinglePartition|event_id", plan
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (detection.tick_snapshot_verdicts, "arrival_ts"),
        (blocklist.blocklist_active, "blocked_at"),
    ],
)
def test_point_in_time_query_pushes_down_time_range_filter(
    spark, awkward_dir, query, column
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert f"GreaterThan({column}," in plan
    assert f"LessThanOrEqual({column}," in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(traffic.top_ips_per_hour(spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_hot_ip_is_distributed_across_partitions(spark):
    events_df = spark.range(300_000).select(
        F.lit("busy").alias("ip"),
        F.timestamp_seconds("id").alias("ts"),
        (F.col("id") % 7).cast("int").alias("category_id"),
        F.lit("view").alias("event_type"),
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts_df = (
            windowed_spans(events_df).groupBy(F.spark_partition_id()).count()
        )
        sizes = [
            size for (size,) in collect_sorted_tuples(partition_counts_df, "count")
        ]
    assert max(sizes) < 0.4 * sum(sizes)
