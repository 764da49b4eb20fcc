import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from botsieve.llm import fingerprints
from botsieve.llm.fingerprints import add_fingerprints, build_lexicon, likeness
from tests.llm.support import documents, has_its_extras, random_text, words
from tests.support.rows import from_spark, to_spark, collect_sorted_tuples

TEXTS = [f"the and {random_text(random.Random(n), 200, 20_000)}" for n in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate([*TEXTS, None, ""])))


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(word for text in TEXTS for word in set(words(text)))
    expected = [
        (n,) for n in doc_freqs.values() if n > 1 and 2 <= math.log(302 / n) <= 9
    ]
    assert collect_sorted_tuples(lexicon, "documents") == sorted(expected)


def test_fingerprint_depends_only_on_lexicon_term_set_with_or_without_broadcast(
    spark, lexicon, monkeypatch
):
    text = TEXTS[0]
    reversed_text = " ".join(reversed(words(text)))
    variants = [
        text,
        reversed_text.upper(),
        f"{text}, the unheard-of",
        f"{text} " * 300,
    ]
    rows = [
        *enumerate([*variants, TEXTS[1], "few words", "other words", None, "", "?!"]),
        (0, text),
    ]
    docs = documents(spark, rows)
    result = from_spark(add_fingerprints(docs, lexicon))
    signatures = [row["fingerprint"] for row in result]
    assert [signatures.index(value) for value in signatures] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        7,
        7,
        7,
        0,
    ]
    assert signatures[7] == ":" * 47 and all(map(has_its_extras, result))

    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    joined = collect_sorted_tuples(
        add_fingerprints(docs, lexicon), "doc_id", "fingerprint"
    )
    assert joined == sorted((row["doc_id"], row["fingerprint"]) for row in result)


def test_likeness_approximates_jaccard_similarity(spark, lexicon):
    rows = [
        (swapped, text, " ".join(words(text)[swapped:] + words(other)[:swapped]))
        for swapped in (0, 20, 100, 202)
        for text, other in zip(TEXTS[:60], TEXTS[60:])
    ]
    pairs_df = to_spark(spark, "swapped INT, text STRING, edited STRING", rows)
    fingerprinted_df = add_fingerprints(pairs_df, lexicon, {"a": "text", "b": "edited"})
    scores = collect_sorted_tuples(
        fingerprinted_df.withColumn("near", likeness(F.col("a"), F.col("b"))),
        "swapped",
        "near",
    )
    for swapped in (0, 20, 100, 202):
        estimate = mean(similarity for count, similarity in scores if count == swapped)
        assert estimate == pytest.approx((202 - swapped) / (202 + swapped), abs=0.08)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert from_spark(add_fingerprints(docs, build_lexicon(docs))) == []
