import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from botsieve.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    plan_source_mix,
    permute,
)
from tests.llm.support import documents, has_its_extras, words
from tests.support.rows import index_by_key, from_spark, to_spark, collect_sorted_tuples

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = {"B": 5, "a": 2, "empty": 1, "hot": 5, "é": 2, None: 1}


def expected_source_targets(sizes):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            WEIGHTS[s] for s in uncapped
        )
        if not (
            capped := {
                s: 2 * sizes[s] for s in uncapped if scale * WEIGHTS[s] > 2 * sizes[s]
            }
        ):
            return targets | {source: scale * WEIGHTS[source] for source in uncapped}
        targets |= capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["B", "a", "hot", "é", None], [1, 3, 8, 4, 6], k=200)
    lengths = [3000, *(rng.randrange(60) for _ in sources[1:])]
    texts = [
        "\n".join(f"{doc_id}.{n}" for n in range(length))
        for doc_id, length in enumerate(lengths)
    ]
    return [*zip(range(200), texts, sources), (200, None, "empty"), (201, " ", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, [*rows, rows[0], (None, "no id", "a")], SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    settings = MixSettings(block_tokens=16, shard_blocks=100)
    return plan_source_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), settings)


def test_each_source_meets_token_target_within_two_epochs(mix, rows):
    usage = {
        key[0]: row
        for key, row in index_by_key(from_spark(mix.usage()), "doc_id").items()
    }
    assert usage[None]["taken"] == 0
    sizes, sampled_tokens = Counter(), Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(words(text))
        sampled_tokens[source] += usage[doc_id]["taken"]
    targets = expected_source_targets(sizes)
    for doc_id, text, source in rows:
        row = usage[doc_id]
        assert (row["size"], row["source_size"]) == (len(words(text)), sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] <= 2 * row["size"] and sampled_tokens[source] == math.floor(
            row["target"]
        )


def test_blocks_fill_shards_with_same_tokens_as_rows(mix, docs, rows):
    blocks = from_spark(mix.blocks(docs))
    mixed_rows = from_spark(mix.rows(docs))
    assert sorted(index_by_key(blocks, "shard", "slot")) == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    assert sum(len(block["tokens"]) != 16 for block in blocks) <= 2 * 5
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    assert token_counts == Counter(
        word for row in mixed_rows for word in words(row["text"])
    )
    assert max(token_counts.values()) == 2 and all(map(has_its_extras, mixed_rows))
    first_shard_ids = {
        int(block["tokens"][0].split(".")[0]) for block in blocks if block["shard"] == 0
    }
    assert len({rows[doc_id][2] for doc_id in first_shard_ids}) == 5


def test_plan_uses_sort_merge_join_for_slots_and_no_python_udfs(mix, capsys):
    mix.segments.explain()
    plan = capsys.readouterr().out
    [join] = [line for line in plan.splitlines() if "Join" in line and "block#" in line]
    assert "SortMergeJoin" in join and "Python" not in plan and "Arrow" not in plan


def test_permute_is_a_bijection_determined_by_key(spark):
    cases_df = to_spark(
        spark, "count INT, n INT", [(c, n) for c in (1, 2, 97) for n in range(c)]
    )
    permuted_cols = {
        f"by_{n}": permute(F.col("n"), F.col("count"), F.lit(n // 2)) for n in range(3)
    }
    count, n, permuted, same_key, other_key = zip(
        *collect_sorted_tuples(
            cases_df.withColumns(permuted_cols), "count", "n", *permuted_cols
        )
    )
    assert (
        sorted(zip(count, permuted))
        == sorted(zip(count, other_key))
        == list(zip(count, n))
    )
    assert n != permuted == same_key != other_key


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SCHEMA)
    assert (
        from_spark(plan_source_mix(docs, assign_cyclic_weights(docs, (1,))).usage())
        == []
    )
