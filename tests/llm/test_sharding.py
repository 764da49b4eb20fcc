import random
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, has_its_extras
from tests.support.rows import index_by_key, from_spark, from_table

SCHEMA = "doc_id BIGINT, weight BIGINT, kind INT"


def min_shard_capacity(sizes, shard_count):
    def count_required_shards(capacity):
        count, remaining = 1, capacity
        for size in sizes:
            count, remaining = (
                (count, remaining - size)
                if size <= remaining
                else (count + 1, capacity - size)
            )
        return count

    capacity = max(*sizes, sum(sizes) // shard_count)
    while count_required_shards(capacity) > shard_count:
        capacity += 1
    return capacity


def run_assign_shards(spark, rows, shard_count):
    columns = map(F.col, ("weight", "kind", "doc_id"))
    return from_spark(
        assign_shards(documents(spark, rows, SCHEMA), shard_count, *columns)
    )


@pytest.mark.parametrize("hot_rows", [0, 1500])
def test_minimizes_largest_shard_without_splitting_groups(spark, hot_rows):
    rng = random.Random(hot_rows)
    group_keys = [*(rng.randrange(4000) for _ in range(3000)), *[2000] * hot_rows]
    rows = [
        (n, rng.randint(1, 200), group_key) for n, group_key in enumerate(group_keys)
    ]
    rows += [rows[0], (None, 9, 5), (-1, None, 4001), (-2, 7, None), (-3, 7, None)]
    assignments = sorted(
        run_assign_shards(spark, rows, 12), key=lambda row: (row["shard"], row["slot"])
    )
    assert len(assignments) == len(rows) and all(map(has_its_extras, assignments))

    group_sizes = Counter()
    shard_sizes = Counter()
    row_counts = Counter()
    shard_by_group = {}
    for row in assignments:
        group_key = -1 if row["kind"] is None else row["kind"]
        assert shard_by_group.setdefault(group_key, row["shard"]) == row["shard"]
        assert row["slot"] == row_counts[row["shard"]]
        row_counts[row["shard"]] += 1
        group_sizes[group_key] += row["weight"] or 0
        shard_sizes[row["shard"]] += row["weight"] or 0
    assert list(group_sizes) == sorted(group_sizes) and list(shard_sizes) == list(
        range(12)
    )
    assert max(shard_sizes.values()) == min_shard_capacity(
        list(group_sizes.values()), 12
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_groups_than_shards(spark, count):
    assignments = run_assign_shards(spark, [(n, 10, n) for n in range(count)], 5)
    assert sorted(row["shard"] for row in assignments) == list(range(count))


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(n, str(n)) for n in range(20)])
    assignments_df = docs.selectExpr(
        "doc_id", "doc_id % 2 AS shard", "9 - doc_id div 2 AS slot"
    )
    write_shards(docs, assignments_df, f"{tmp_path}/out")
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert ids == list(range(19, 0, -2))


def test_query_fills_all_shards_and_colocates_identical_texts(spark, recorded_dir):
    assignments = index_by_key(
        from_spark(queries.balanced_shards(spark, recorded_dir)), "doc_id"
    )
    shard_by_text = {}
    group_sizes = Counter()
    shard_sizes = Counter()
    for document in from_table(recorded_dir, "documents"):
        row = assignments[document["doc_id"],]
        text_bytes = (document["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            crc32(text_bytes),
        )
        assert shard_by_text.setdefault(text_bytes, row["shard"]) == row["shard"]
        group_sizes[text_bytes] += row["size"]
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(40))
    assert max(
        abs(size - shard_sizes.total() / 40) for size in shard_sizes.values()
    ) <= max(group_sizes.values())
