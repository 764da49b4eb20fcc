"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from botsieve.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.support import documents, has_its_extras
from tests.support.rows import from_spark

SCHEMA = "url STRING, blocked BOOLEAN"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.net", "/tie"),
    UrlRule(BLOCK, "example.net", "/tie"),
]
ALLOWED_SPAM_URL = "http://casino.example.org/poker"
EXPECTED_VERDICTS = {
    "https://WWW.Example.ORG/es/1?a=/b#c": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://no-example.org/es/": ("no-example.org", "/es/", "org/", ALLOW),
    "http://example.org?to=http://example.org/es/": ("example.org", "", None, ALLOW),
    "http://example.net/ties": ("example.net", "/ties", "example.net/tie", BLOCK),
    "x://Ü.example:80/a\nb#/c": ("Ü.example:80", "/a\nb", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def labelled(rng, count):
    for _ in range(count):
        blocked = rng.random() < 0.3
        topic = rng.choice(
            ["casino", "pills", "poker"] if blocked else ["news", "wiki", "food"]
        )
        noise = "".join(rng.choices("abcdefghijklmnop", k=6))
        site, page = (topic + noise, "home") if rng.random() < 0.5 else (noise, topic)
        yield f"https://{site}.example/{page}/{rng.randrange(999)}", blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [*labelled(random.Random(1), 600), (None, True), ("http://a.example", None)]
    return train_url_model(documents(spark, rows * 2, SCHEMA), max_rows=400)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    classified = from_spark(
        classify_urls(
            documents(spark, zip(EXPECTED_VERDICTS), "url STRING"), None, RULES
        )
    )
    columns = ("host", "path", "rule", "verdict")
    assert {
        row["url"]: tuple(row[name] for name in columns) for row in classified
    } == EXPECTED_VERDICTS


def test_model_classifies_unseen_urls_unless_a_rule_matches(spark, model):
    unseen = list(labelled(random.Random(2), 300))
    edge_cases = [
        (url, None)
        for url in (None, f"http://a.example/{'é' * 100_000}", ALLOWED_SPAM_URL)
    ]
    classified = from_spark(
        classify_urls(documents(spark, unseen + edge_cases, SCHEMA), model, RULES)
    )
    assert sum(
        (row["verdict"] == BLOCK) == row["blocked"] for row in classified
    ) >= 0.97 * len(unseen)
    assert all(
        0 <= row["block_score"] <= 1 and has_its_extras(row) for row in classified
    )
    assert classified[-1]["block_score"] > 0.5 and classified[-1]["verdict"] == ALLOW


def test_empty_input_returns_no_model_and_no_rows(spark, model):
    empty_df = documents(spark, [], SCHEMA)
    assert (
        train_url_model(empty_df) is None
        and from_spark(classify_urls(empty_df, model)) == []
    )
