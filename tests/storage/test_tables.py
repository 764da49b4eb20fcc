import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from botsieve.sinks.tables import BatchLog, SnapshotTable, UpsertTable
from botsieve.sources.tables import read_validated_parquet
from botsieve.workspace import materialize, new_scratch_path, scratch_scope
from tests.support.rows import to_spark, collect_sorted_tuples


def test_batch_log_ignores_duplicate_batch_id(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id BIGINT")
    assert collect_sorted_tuples(log.read(), "id", "batch_id") == []
    for value, batch_id in ((1, 0), (2, 1), (3, 1)):
        log.append(spark.range(value, value + 1), batch_id)
    assert collect_sorted_tuples(log.read(), "id", "batch_id") == [(1, 0), (2, 1)]


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "disk full").isNull())
        )
    assert collect_sorted_tuples(table.read(), "id") == [(0,), (1,)]


def test_snapshot_table_deletes_only_versions_it_wrote(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path))
    for row_count in range(1, 6):
        table.replace(spark.range(row_count))
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["0", "3", "4", "5"]
    assert (table.read().count(), table.read(before=5).count()) == (5, 4)


@pytest.mark.parametrize("time_key", [None, "hour"])
def test_latest_upsert_replaces_entire_row(spark, tmp_path, time_key):
    table = UpsertTable(spark, str(tmp_path), ["hour", "ip"], time_key=time_key)
    schema = "hour INT, ip STRING, value INT"
    table.upsert(to_spark(spark, schema, [(1, "a", 1), (2, "a", 2), (2, "b", 3)]), 0)
    table.upsert(to_spark(spark, schema, [(2, "a", None), (3, "a", 5)]), 1)
    expected = [(1, "a", 1), (2, "a", None), (2, "b", 3), (3, "a", 5)]
    assert collect_sorted_tuples(table.read(), "hour", "ip", "value") == expected


def test_compacted_table_does_not_read_superseded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "_BATCHES_PER_COMPACTION", 2)
    table = UpsertTable(spark, str(tmp_path), ["ip"])
    for batch_id, ips in enumerate(["abc", "bc", "c"]):
        table.upsert(
            to_spark(spark, "ip STRING, n INT", [(ip, batch_id) for ip in ips]),
            batch_id,
        )
    assert [Path(path).name for path in table.superseded()] == [
        "batch_id=0",
        "batch_id=1",
    ]
    for path in table.superseded():
        shutil.rmtree(path)
    assert collect_sorted_tuples(table.read(), "ip", "n", "batch_id") == [
        ("a", 0, 0),
        ("b", 1, 1),
        ("c", 2, 2),
    ]


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/table")
    with pytest.raises(
        ValueError,
        match="id must be int but is bigint; ip must be string but is missing",
    ):
        read_validated_parquet(spark, f"{tmp_path}/table", "id INT, ip STRING")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        materialize(outer_df, "inner")
        assert list(checkpoint_dir.glob("inner-*"))
    assert not list(checkpoint_dir.glob("inner-*"))
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
