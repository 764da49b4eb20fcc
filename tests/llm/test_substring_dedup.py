import random
from collections import Counter

import numpy as np
import pytest

from botsieve.llm import queries, queries_sql, substring_dedup
from botsieve.llm.fm_index import FMIndex, WaveletTree
from botsieve.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import documents, has_its_extras, random_text, words
from tests.support.rows import assert_same_rows, from_spark, from_sql


def expected_kept_words(texts, ngram_size):
    tokenized = [words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*(tokens[offset:] for offset in range(ngram_size))))
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for tokens, ngrams in zip(tokenized, ngrams_by_doc):
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(ngram_size)}
        yield [word for i, word in enumerate(tokens) if i not in removed]


def test_wavelet_tree_rank_matches_prefix_counts():
    skewed = np.random.default_rng(1).zipf(1.6, 640)
    symbols = np.unique(skewed, return_inverse=True)[1]
    alphabet = np.arange(symbols.max() + 1)
    expected = np.cumulative_sum(
        symbols[:, None] == alphabet, axis=0, include_initial=True
    )
    positions = np.repeat(np.arange(641)[:, None], len(alphabet), axis=1)
    assert (WaveletTree(symbols).rank(alphabet, positions) == expected).all()


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    alphabet = list(range(1, rng.randint(2, 6)))
    passages = [
        alphabet,
        *(rng.choices(alphabet, k=rng.randint(1, 25)) for _ in range(seed)),
    ]
    min_counts = [rng.randint(1, 3) for _ in passages]
    substring_counts = Counter(
        tuple(p[a:b]) for p in passages for b in range(len(p) + 1) for a in range(b)
    )
    expected = [
        max(
            (
                b - a
                for b in range(a, len(p) + 1)
                if substring_counts[tuple(p[a:b])] >= min_count
            ),
            default=0,
        )
        for p, min_count in zip(passages, min_counts)
        for a in range(len(p) + 1)
    ]
    text = np.array([symbol for passage in passages for symbol in (*passage, 0)])
    assert (
        FMIndex(text).matching_statistics(text, np.array(min_counts)).tolist()
        == expected
    )


@pytest.mark.parametrize(("min_words", "shard_words"), [(35, 400_000), (6, 1200)])
def test_repeated_substring_removal_matches_brute_force(
    spark, monkeypatch, min_words, shard_words
):
    monkeypatch.setattr(substring_dedup, "_ROWS_PER_SALT", 7)
    rng = random.Random(min_words)
    long_span = random_text(rng, min_words)
    short_span = random_text(rng, min_words - 1)
    texts = [
        f"{random_text(rng, 9)} {long_span} {random_text(rng, n % 4, 2)}"
        for n in range(60)
    ]
    texts += [
        f"{random_text(rng, 2, 9)} {short_span} {random_text(rng, 5)}"
        for _ in range(90)
    ]
    texts += [random_text(rng, rng.randrange(80), 4) for _ in range(40)]
    texts += [
        long_span.replace(" ", "\t\n"),
        long_span.upper(),
        long_span.replace(" ", "\u00a0"),
        short_span,
    ]
    texts += [
        "la " * 500,
        "di " * min_words,
        f"{random_text(rng, 40_000)} {long_span}",
        "",
        " ",
        None,
    ]
    for period in (1, 2, 5):
        texts.append(
            " ".join((words(random_text(rng, period)) * 40)[: min_words + period])
        )
    rows = [*enumerate(texts), *[(-1, random_text(rng, 50))] * 2]

    docs = documents(spark, [*rows, (None, long_span)])
    result = from_spark(remove_repeated_substrings(docs, min_words, shard_words))
    ids, all_texts = zip(*rows)
    expected = dict(zip(ids, expected_kept_words(all_texts, min_words))) | {
        None: words(long_span)
    }
    assert len(result) == len(rows) + 1 and all(map(has_its_extras, result))
    assert {row["doc_id"]: words(row["text"]) for row in result} == expected


def test_empty_input_returns_no_rows(spark):
    assert from_spark(remove_repeated_substrings(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, recorded_dir):
    expected = from_sql(recorded_dir, queries_sql.SUBSTRING_DEDUP)
    assert_same_rows(from_spark(queries.substring_dedup(spark, recorded_dir)), expected)
