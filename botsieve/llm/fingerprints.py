"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains the terms with mid-range IDF. A *signature* is the hash of a text's sorted
distinct terms within one subset of the lexicon, so edits to terms outside that subset do not change
it. A fingerprint is the colon-separated list of hex-encoded signatures, with an empty field for
each subset that contains none of the text's terms.

The first subset is the full lexicon, and the rest are random samples at decreasing rates. Dense
subsets provide join keys for finding near-duplicates. Sparse subsets tolerate larger edits and are
used to estimate similarity.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.frames import unique_column_name
from botsieve.llm.tokens import (
    iter_chunk_slices,
    find_sorted,
    hash_spans,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    split_terms,
    iter_text_chunks,
)
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

SUBSETS = 48
SUBSETS_PER_HALVING = 4

# Texts with fewer lexicon terms than this fall back to all of their terms, to avoid false matches.
MIN_TERMS = 5

# Equivalent to 32 MB of term hashes. Larger lexicons are joined instead of broadcast.
MAX_BROADCAST_TERMS = 4_000_000


def build_lexicon(
    docs: DataFrame, min_idf: float = 2, max_idf: float = 9, text_col: str = "text"
) -> DataFrame:
    """Return the hash (``term``) and document frequency (``documents``) of terms in the IDF range.

    IDF is ln(rows / documents), where the row count includes duplicate and empty rows. Terms that
    occur in only one document are always excluded.
    """

    def count_terms(batches):
        for chunk in iter_text_chunks(batches):
            terms = _hash_distinct_terms(chunk["text"]).values.to_numpy()
            yield pa.record_batch(
                list(np.unique(terms, return_counts=True)), ["term", "documents"]
            )

    corpus = docs.select(F.col(text_col).alias("text"))
    idf = F.log(corpus.count() / F.col("documents"))
    return materialize(
        corpus.mapInArrow(count_terms, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .filter((F.col("documents") > 1) & idf.between(min_idf, max_idf)),
        "lexicon",
    )


def add_fingerprints(
    docs: DataFrame, lexicon: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a fingerprint column for each ``{output column: text column}`` entry in ``columns``.

    By default, adds ``fingerprint`` for ``text``. A fingerprint depends only on the text and the
    lexicon, so identical texts have identical fingerprints. Texts with no terms, including nulls,
    all get the fingerprint in which every field is empty.
    """
    columns = columns or {"fingerprint": "text"}
    if lexicon.count() > MAX_BROADCAST_TERMS:
        for name, text_col in columns.items():
            docs = _add_fingerprint_by_join(docs, lexicon, name, text_col)
        return docs
    lexicon_terms = np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon_terms)

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        term_chunks = (
            _hash_distinct_terms(texts[rows]) for rows in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [
                _compute_fingerprints(terms, broadcast_lexicon.value)
                for terms in term_chunks
            ]
        )

    return docs.withColumns(
        {name: fingerprint_udf(text_col) for name, text_col in columns.items()}
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of the terms of two fingerprints, or 1 if they are equal.

    Regardless of text length, a similarity of s gives an average of log2(1 / (1 - s)) *
    ``SUBSETS_PER_HALVING`` matching signatures. These come from subsets sparse enough to exclude
    every differing term while still containing a shared one.
    """
    matches = F.zip_with(
        F.split(left, ":"), F.split(right, ":"), lambda a, b: (a == b) & (a != "")
    )
    halvings = (
        F.size(F.filter(matches, lambda is_equal: is_equal)) / SUBSETS_PER_HALVING
    )
    return F.when(left == right, 1.0).when(left != right, 1 - F.pow(0.5, halvings))


def _hash_distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the sorted hashes of each text's distinct terms."""
    tokens = split_terms(texts)
    hashes, ranks = np.unique(
        hash_strings(tokens.vocabulary).view(np.int64), return_inverse=True
    )
    doc_term_pairs = np.sort(tokens.owners() << 32 | ranks[tokens.codes])
    doc_term_pairs = doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) > 0]
    offsets = lengths_to_offsets(
        np.bincount(doc_term_pairs >> 32, minlength=len(texts))
    )
    return pa.ListArray.from_arrays(offsets, hashes[doc_term_pairs & 0xFFFFFFFF])


def _compute_fingerprints(term_lists: pa.ListArray, lexicon: np.ndarray) -> pa.Array:
    """Compute each text's fingerprint from its sorted term hashes."""
    doc_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
    )
    unique_terms, codes = np.unique(
        term_lists.flatten().to_numpy(), return_inverse=True
    )
    in_lexicon = (find_sorted(lexicon, unique_terms) >= 0)[codes]
    is_used = (
        in_lexicon
        | (np.bincount(doc_indices, in_lexicon, len(term_lists)) < MIN_TERMS)[
            doc_indices
        ]
    )
    doc_indices = doc_indices[is_used]
    codes = codes[is_used]
    unique_terms = unique_terms.view(np.uint64)
    signatures = np.empty((len(term_lists), SUBSETS), ">u8")
    for subset, salt in enumerate(splitmix64(np.arange(SUBSETS, dtype=np.uint64))):
        sample_rate = 0.5 ** (subset / SUBSETS_PER_HALVING)
        sampled = np.flatnonzero(
            (splitmix64(unique_terms ^ salt) >> 32 < int(sample_rate * 2**32))[codes]
        )
        offsets = np.searchsorted(doc_indices[sampled], np.arange(len(term_lists) + 1))
        signatures[:, subset] = hash_spans(
            unique_terms[codes[sampled]], offsets[:-1], offsets[1:]
        )
    hex_strings = (
        row.tobytes().hex(":", 8).replace("0" * 16, "") for row in signatures
    )
    return pa.array(hex_strings, pa.string())


def _add_fingerprint_by_join(
    docs: DataFrame, lexicon: DataFrame, name: str, text_col: str
) -> DataFrame:
    """Add a fingerprint column by joining each distinct text's terms to the lexicon.

    Produces the same fingerprints as the broadcast path.
    """

    @F.arrow_udf("array<long>")
    def hash_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_hash_distinct_terms(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    @F.arrow_udf("string")
    def fingerprint_udf(terms: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        return _compute_fingerprints(terms, np.sort(lexicon_terms.flatten().to_numpy()))

    join_key = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "signed")
    keyed_docs = docs.withColumn(join_key, F.md5(F.coalesce(text_col, F.lit(""))))
    texts = (
        keyed_docs.select(join_key, hash_terms_udf(text_col))
        .toDF("digest", "terms")
        .distinct()
    )
    texts = materialize(texts, "terms")
    terms = texts.select("digest", F.explode("terms").alias("term"))
    matched_terms = skew_aware_join(terms, lexicon, ["term"], "semi", "documents")
    lexicon_terms = matched_terms.groupBy("digest").agg(
        F.collect_list("term").alias("known")
    )
    fingerprints = texts.join(lexicon_terms, "digest", "left").select(
        "digest", fingerprint_udf("terms", "known")
    )
    joined = skew_aware_join(
        keyed_docs,
        materialize(fingerprints.toDF(join_key, result_col), "fingerprints"),
        [join_key],
    )
    return joined.withColumn(name, F.col(result_col)).drop(join_key, result_col)
