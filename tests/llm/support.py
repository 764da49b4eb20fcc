"""Small test corpora and plain-Python reference implementations. All texts here are synthetic."""

import re
from collections import Counter

from tests.support.rows import to_spark

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = "doc spans start end wanted size node row scan digest repeat uses first features".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(rng, word_count, vocab_size=100_000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def documents(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Create a DataFrame from ``rows``, with an extra column for each of ``CONFLICTING_COLUMNS``."""
    extra_cols = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return to_spark(spark, schema, list(rows)).selectExpr("*", *extra_cols)


def has_its_extras(row):
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def expected_components(ids, edges):
    """Return sorted ``(id, degree, minimum id in component)`` rows. Edges are row index pairs."""
    degrees = Counter(node for edge in edges for node in edge)
    labels = list(ids)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    rows = [(ids[node], degrees[node], labels[node]) for node in range(len(ids))]
    return sorted(rows, key=lambda row: (row[0] is not None, row))
