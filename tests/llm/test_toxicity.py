"""Tests for toxicity scoring. The toxic words are invented placeholders."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

from botsieve.llm import queries
from botsieve.llm.toxicity import (
    ExtremeValueLaw,
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import documents, has_its_extras, random_text
from tests.support.rows import from_spark, from_table, to_spark, collect_sorted_tuples

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ["grobnik", "snarvel", "plonkard"]


def max_scoring_segments(scores, low, high):
    """Find the highest-scoring segment by brute force, then recurse to its left and right."""
    spans = combinations(range(low, high + 1), 2)
    total, start, end = max(
        ((scores[a:b].sum(), a, b) for a, b in spans), default=(0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *max_scoring_segments(scores, low, start),
        (start, end),
        *max_scoring_segments(scores, end, high),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_maximal_segments_match_brute_force(seed):
    scores = np.random.default_rng(seed).normal(-0.2, 1, 60)
    assert [
        segment[:2] for segment in find_maximal_segments(scores)
    ] == max_scoring_segments(scores, 0, 60)


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(1)
    lengths = rng.integers(10, 5000, 20_000)
    distribution = ExtremeValueLaw.fit(
        rng.gumbel((np.log(lengths) - 3) / 2, 1 / 2), lengths
    )
    assert (distribution.decay, distribution.log_rate) == pytest.approx(
        (2, -3), abs=0.06
    )


def test_classifies_held_out_texts_and_locates_toxic_passages(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 40, 500)} {' '.join(rng.choices(TOXIC_WORDS, k=2 * (n % 8 == 0)))} "
        + random_text(rng, rng.randrange(200), 500)
        for n in range(600)
    ]
    filler = random_text(rng, 20_000, 500)
    edge_cases = {
        -1: f"{filler} Grobnik, snarvel! {filler} plonkards snarvelish",
        -2: filler,
        -3: None,
        -4: "",
        None: "grobnik grobnik",
    }
    docs = documents(spark, [*enumerate(texts), *edge_cases.items(), (0, texts[0])])
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (-3, 1),
        (-4, 1),
        (None, 1),
        (401, None),
    ]
    model = train_toxicity_model(docs, to_spark(spark, LABELS_SCHEMA, labels))
    scored = {row["doc_id"]: row for row in from_spark(score_toxicity(docs, model))}

    assert all((scored[n]["toxicity"] >= 0.5) == (n % 8 == 0) for n in range(400, 600))
    passages = [
        (passage["start"], passage["end"]) for passage in scored[-1]["toxic_passages"]
    ]
    assert passages == [(20_000, 20_002), (40_002, 40_004)]
    assert (
        scored[-2]["toxicity"]
        < 0.5
        < min(scored[-1]["toxicity"], scored[None]["toxicity"])
    )
    assert scored[-3]["toxicity"] == scored[-4]["toxicity"] == 0
    assert all(map(has_its_extras, scored.values()))


def test_model_trained_on_empty_input_scores_zero(spark):
    model = train_toxicity_model(
        documents(spark, []), to_spark(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_tuples(
        score_toxicity(documents(spark, [(1, "grobnik")]), model), "toxicity"
    ) == [(0,)]
    assert from_spark(score_toxicity(documents(spark, []), model)) == []


def test_query_classifies_held_out_documents(spark, recorded_dir):
    larger_dir = str(Path(recorded_dir).with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in from_table(larger_dir, "labels")}
    rows = from_spark(queries.toxicity_scores(spark, larger_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 99 * confusion[0, 1]
    )
