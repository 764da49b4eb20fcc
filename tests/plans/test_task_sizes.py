"""Check that task count, not task size, grows with input, regardless of session partition count."""

import os
import re

import pytest
from pyspark.sql import functions as F

from botsieve.analysis.verdicts import find_first_violations
from botsieve.jobs import corrections
from botsieve.operators import partitions
from botsieve.operators.detectors import windowed_detections
from botsieve.plans import detection, detection_sql, rules, rules_sql
from botsieve.plans.inputs import read_events
from botsieve.session import default_settings
from botsieve.sinks.tables import SnapshotTable
from botsieve.sources.tables import table_path
from tests.plans.test_plan_shapes import get_physical_plan
from tests.support.rows import (
    assert_same_rows,
    from_spark,
    from_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def tasks(spark, awkward_dir, monkeypatch):
    """Set input bytes per task so the events need more tasks than cores; return the task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 5
    input_bytes = os.path.getsize(table_path(awkward_dir, "ad_events"))
    monkeypatch.setattr(
        partitions, "_INPUT_BYTES_PER_TASK", input_bytes / (num_tasks - 0.5)
    )
    return num_tasks


@pytest.fixture
def counting_tasks(spark, awkward_dir, monkeypatch):
    """Like `tasks`, but for the pre-aggregation stage and with a different task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 4
    input_bytes = os.path.getsize(table_path(awkward_dir, "ad_events"))
    monkeypatch.setattr(
        partitions, "_AGGREGATED_BYTES_PER_TASK", input_bytes / (num_tasks - 0.5)
    )
    return num_tasks


def fixed_partition_counts(df):
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def test_doubling_input_files_doubles_task_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "_INPUT_BYTES_PER_TASK", 1)
    monkeypatch.setattr(partitions, "_FILES_MEASURED", 1)
    path = str(tmp_path / "odd name, 100%")
    counts = []
    for _ in range(2):
        spark.range(100, numPartitions=1).write.mode("append").parquet(path)
        counts += fixed_partition_counts(
            partitions.repartition_by_key(spark.read.parquet(path), "id")
        )
    assert counts[1] == 2 * counts[0]


def test_both_subnet_swarm_window_stages_scale_with_input(spark, awkward_dir, tasks):
    swarms_df = rules.subnet_swarms(spark, awkward_dir)
    assert fixed_partition_counts(swarms_df) == [tasks, tasks]
    assert_same_rows(
        from_spark(swarms_df), from_sql(awkward_dir, rules_sql.SUBNET_SWARMS)
    )


def test_disagreement_window_stage_scales_with_input(spark, awkward_dir, tasks):
    verdicts_df = rules.detector_disagreement(spark, awkward_dir)
    assert fixed_partition_counts(verdicts_df) == [tasks]
    assert_same_rows(
        from_spark(verdicts_df), from_sql(awkward_dir, rules_sql.DETECTOR_DISAGREEMENT)
    )


def test_corrections_window_stage_scales_with_input(
    spark, awkward_dir, tasks, monkeypatch
):
    materialized_dfs = []
    original_materialize = corrections.materialize
    monkeypatch.setattr(
        corrections,
        "materialize",
        lambda df, name: materialized_dfs.append(df) or original_materialize(df, name),
    )
    corrections_df = detection.late_data_corrections(spark, awkward_dir)
    assert fixed_partition_counts(materialized_dfs[0]) == [tasks]
    assert_same_rows(
        from_spark(corrections_df),
        from_sql(awkward_dir, detection_sql.LATE_DATA_CORRECTIONS),
    )


def test_first_violation_ranking_and_window_stages_scale_with_input(
    spark, awkward_dir, tasks
):
    violations_df = rules.first_rule_breach(spark, awkward_dir)
    assert fixed_partition_counts(violations_df) == [tasks, tasks]
    assert_same_rows(
        from_spark(violations_df), from_sql(awkward_dir, rules_sql.FIRST_RULE_BREACH)
    )


def test_partial_ranking_preserves_first_violation_of_hot_key(spark):
    hot_key_df = spark.range(20_000).selectExpr(
        "'flood' ip", "timestamp_millis(id) ts", "1 category_id", "'view' event_type"
    )
    assert collect_sorted_tuples(
        find_first_violations(hot_key_df), "breach_ts", "request_count"
    ) == [(20_000, 21)]


def test_disagreement_pre_aggregation_scales_with_input(
    spark, awkward_dir, tasks, counting_tasks
):
    verdicts_df = rules.detector_disagreement(spark, awkward_dir)
    assert fixed_partition_counts(verdicts_df) == [
        tasks,
        counting_tasks,
        counting_tasks,
    ]
    assert not re.search("ENSURE_REQUIREMENTS|event_id", get_physical_plan(verdicts_df))
    assert_same_rows(
        from_spark(verdicts_df), from_sql(awkward_dir, rules_sql.DETECTOR_DISAGREEMENT)
    )


@pytest.mark.parametrize(
    "name", ["subnet_swarms", "window_length_sweep", "first_rule_breach"]
)
def test_report_pre_aggregation_scales_with_input(
    spark, awkward_dir, counting_tasks, name
):
    report_df = getattr(rules, name)(spark, awkward_dir)
    assert set(fixed_partition_counts(report_df)) == {counting_tasks}
    assert_same_rows(
        from_spark(report_df), from_sql(awkward_dir, getattr(rules_sql, name.upper()))
    )


def test_hot_key_is_aggregated_across_multiple_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "flood")
    spark.range(8_000, numPartitions=8).selectExpr("'flood' ip").write.parquet(path)
    monkeypatch.setattr(partitions, "_task_count", lambda df, bytes_per_task: 16)
    partial_agg = F.count("*").alias("size")
    merge_aggs = [F.sum("size").alias("size"), F.max("size").alias("largest_part")]
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        counts_df = partitions.aggregate_by(
            spark.read.parquet(path), ["ip"], [partial_agg], merge_aggs
        )
        assert re.search(
            r"hashpartitioning\(_split#\d+, ip#\d+, 16\)", get_physical_plan(counts_df)
        )
        assert collect_sorted_tuples(counts_df, "size", "largest_part") == [
            (8_000, 1_000)
        ]


def test_corrections_merge_scales_with_both_inputs(
    spark, awkward_dir, counting_tasks, tmp_path, monkeypatch
):
    events_df = read_events(spark, awkward_dir)
    table = SnapshotTable(spark, str(tmp_path))
    provisional_df, corrections_df = corrections.compute_detections_and_corrections(
        events_df
    )
    input_bytes = sum(
        map(
            partitions._estimate_input_bytes,
            (table.replace(provisional_df), corrections_df),
        )
    )
    num_tasks = counting_tasks + 2
    monkeypatch.setattr(
        partitions, "_INPUT_BYTES_PER_TASK", input_bytes / (num_tasks - 0.5)
    )
    merged_dfs, original_replace = [], table.replace
    monkeypatch.setattr(
        table, "replace", lambda df: merged_dfs.append(df) or original_replace(df)
    )
    corrections.apply_corrections(table, corrections_df)
    shuffle_partitions = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(merged_dfs[0])
    )
    assert shuffle_partitions == [str(num_tasks), str(num_tasks)]
    assert_same_rows(
        from_spark(table.read()), from_spark(windowed_detections(events_df))
    )
