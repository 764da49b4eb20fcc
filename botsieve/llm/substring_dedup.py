"""Exact substring deduplication of long word sequences, using one FM-index per shard.

Querying every document against every shard would be quadratic, so the data is sharded by content.
A window's *anchor* is its minimizer, the minimum hash of its word n-grams, so identical windows
share an anchor. Consecutive windows with the same anchor form a *passage*, and passages are sharded
by anchor. All occurrences of a window thus land in one index, and each passage queries only that.

Only hashes are shuffled until an anchor is known to repeat, and identical passages are indexed
once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.columns import let, split_words_with_whitespace, exclude_spans, words
from botsieve.llm.fm_index import FMIndex
from botsieve.llm.frames import remove_spans, get_sql_type, unique_column_name
from botsieve.llm.tokens import (
    find_sorted,
    hash_spans,
    lengths_to_offsets,
    ranges,
    split_words,
    iter_text_chunks,
)
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

_PASSAGE = ["anchor", "digest"]
_ROWS_PER_SALT = 10_000

# Caps the broadcast at 32 MB. Skewed anchors beyond this limit only result in larger shards.
_MAX_SPLIT_ANCHORS = 4_000_000


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 400_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected on
    the original input. Words must match exactly, but the whitespace between them is ignored.
    ``shard_words`` controls the index size and does not affect the result.

    Returns every row with its deduplicated text and ``removed_words``, the merged spans of
    zero-based word indices. Remaining words keep their trailing whitespace. Null texts, short texts
    and rows with a null id are unchanged. A duplicate row counts as another occurrence.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    corpus = docs.select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text")
    ).dropna()
    occurrences = _filter_repeated_anchors(_extract_passages(corpus, min_words))
    occurrences = _split_skewed_anchors(
        corpus, occurrences, min_words, shard_words // 4
    )
    passages = materialize(
        occurrences.groupBy(*_PASSAGE, "length")
        .agg(
            F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("copies")
        )
        .select(*_PASSAGE, "length", "copies", "first.*"),
        "passages",
    )
    total_words = passages.agg(F.sum("length")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    shard_id = F.pmod(
        F.xxhash64("anchor"),
        F.lit(max(math.ceil(total_words / shard_words), parallelism)),
    )
    matches = (
        _attach_passage_text(passages, docs, id_col, text_col)
        .withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, min_words),
            "anchor long, digest long, copies long, offset int, matched int",
        )
    )
    spans = _map_matches_to_spans(matches, occurrences, passages)
    return remove_spans(
        docs, spans, _remove_word_spans, id_col, text_col, "removed_words"
    )


def _extract_passages(
    corpus: DataFrame, min_words: int, split: np.ndarray | None = None
) -> DataFrame:
    """Extract all passages, or only the individual windows of the sorted anchors in ``split``."""
    split_broadcast = corpus.sparkSession.sparkContext.broadcast(split)
    ngram_size = min_words // 3 + 1
    ngrams_per_window = min_words - ngram_size + 1

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = split_words(chunk["text"])
            window_counts = (np.diff(tokens.offsets) - min_words + 1).clip(0)
            if not window_counts.any():
                continue
            starts = ranges(tokens.offsets[:-1], window_counts)
            hashes = tokens.hashes()
            doc_indices = np.repeat(np.arange(len(chunk)), window_counts)
            ngram_starts = np.arange(len(hashes) - ngram_size + 1)
            ngram_hashes = hash_spans(
                hashes, ngram_starts, ngram_starts + ngram_size
            ).view(np.int64)
            anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]
            if split_broadcast.value is None:
                first, last = _passage_bounds(anchors, doc_indices, ngrams_per_window)
            else:
                first = last = np.flatnonzero(
                    find_sorted(split_broadcast.value, anchors) >= 0
                )
            begin = starts[first]
            end = starts[last] + min_words
            ngram_counts = end - begin - ngram_size + 1
            is_anchor = ngram_hashes[ranges(begin, ngram_counts)] == anchors[
                first
            ].repeat(ngram_counts)
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(doc_indices[first]),
                    "start": (begin - tokens.offsets[doc_indices[first]]).astype(
                        np.int32
                    ),
                    "length": (end - begin).astype(np.int32),
                    "anchor": anchors[first],
                    "anchor_count": np.diff(
                        lengths_to_offsets(is_anchor)[lengths_to_offsets(ngram_counts)]
                    ),
                    "digest": hash_spans(hashes, begin, end).view(np.int64),
                }
            )

    schema = f"""doc {get_sql_type(corpus, "doc")}, start int, length int,
        anchor long, anchor_count long, digest long"""
    return materialize(corpus.mapInArrow(extract_partition, schema), "passage-hashes")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _passage_bounds(
    anchors: np.ndarray, doc_indices: np.ndarray, max_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's first and last window, splitting periodic text at ``max_windows``."""
    indices = np.arange(len(anchors))
    is_start = np.r_[
        True, (anchors[1:] != anchors[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    ]
    first = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_start)) % max_windows == 0
    )
    return first, np.append(first[1:], len(anchors)) - 1


def _filter_repeated_anchors(occurrences: DataFrame) -> DataFrame:
    """Keep occurrences whose anchor appears more than once.

    Repeats within a passage count too, since a window can recur within one in periodic text.
    """
    counts = occurrences.groupBy("anchor").agg(F.sum("anchor_count").alias("count"))
    repeated = materialize(counts.filter(F.col("count") > 1), "repeated-anchors")
    return materialize(
        skew_aware_join(occurrences, repeated, ["anchor"], "semi", "count"),
        "occurrences",
    )


def _split_skewed_anchors(
    corpus: DataFrame, occurrences: DataFrame, min_words: int, max_words: int
) -> DataFrame:
    """Split the passages of skewed anchors into single windows, each keyed by its own hash.

    Skew arises when a common phrase is the anchor of many distinct passages.
    """
    distinct_passages = occurrences.select(*_PASSAGE, "length").distinct()
    anchor_sizes = distinct_passages.groupBy("anchor").agg(
        F.sum("length").alias("words")
    )
    skewed_df = anchor_sizes.filter(F.col("words") > max_words).orderBy(F.desc("words"))
    skewed_df = materialize(
        skewed_df.limit(_MAX_SPLIT_ANCHORS).select("anchor"), "crowded-anchors"
    )
    skewed_anchors = np.sort(skewed_df.toArrow()["anchor"].to_numpy())
    if not len(skewed_anchors):
        return occurrences
    windows = _extract_passages(corpus, min_words, split=skewed_anchors)
    windows = windows.withColumn("anchor", F.xxhash64(*_PASSAGE))
    unskewed_df = occurrences.join(F.broadcast(skewed_df), "anchor", "anti")
    return unskewed_df.unionByName(_filter_repeated_anchors(windows))


def _attach_passage_text(
    passages: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Look up each passage's text in the document containing its first occurrence."""
    join_key = unique_column_name(docs, "doc")
    passages_col = unique_column_name(docs, "wanted")
    passages_by_doc = passages.groupBy(F.col("doc").alias(join_key)).agg(
        F.collect_list(F.struct(*_PASSAGE, "copies", "start", "length")).alias(
            passages_col
        )
    )

    def slice_passages(doc_words: Column) -> Column:
        def add_text(passage: Column) -> Column:
            text = F.array_join(
                F.slice(doc_words, passage["start"] + 1, passage["length"]), " "
            )
            return passage.dropFields("start", "length").withField("text", text)

        return F.transform(passages_col, add_text)

    # The final span removal uses the same join condition, so Spark can reuse the text shuffle.
    joined_df = docs.join(passages_by_doc, F.col(id_col).eqNullSafe(F.col(join_key)))
    return joined_df.select(F.inline(let(words(F.col(text_col)), slice_passages)))


def _search_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Index a shard and return its passages' maximal matches of at least ``min_words`` words."""
    tokens = split_words(shard["text"].combine_chunks())
    text = np.insert(tokens.codes + 1, tokens.offsets[1:], 0)
    passage_starts = tokens.offsets[:-1] + np.arange(len(shard))
    # A passage always matches itself, which only counts as a duplicate if it has multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FMIndex(text).matching_statistics(text, min_occurrences)
    match_starts = np.flatnonzero(
        (match_lengths >= min_words) & (match_lengths >= np.roll(match_lengths, 1))
    )
    row_indices = np.searchsorted(passage_starts, match_starts, side="right") - 1
    return (
        shard.select([*_PASSAGE, "copies"])
        .take(row_indices)
        .append_column(
            "offset", pa.array(match_starts - passage_starts[row_indices], pa.int32())
        )
        .append_column("matched", pa.array(match_lengths[match_starts]))
    )


def _map_matches_to_spans(
    matches: DataFrame, occurrences: DataFrame, passages: DataFrame
) -> DataFrame:
    """Convert passage matches to document spans, salting the join for frequent passages."""
    salt_count = F.ceil(F.coalesce("copies", F.lit(1)) / _ROWS_PER_SALT)
    hot_passages = passages.filter(F.col("copies") > _ROWS_PER_SALT).select(
        *_PASSAGE, "copies"
    )
    salted_occurrences = skew_aware_join(
        occurrences, hot_passages, _PASSAGE, "left", "copies"
    ).select(
        *_PASSAGE,
        "doc",
        "start",
        F.pmod(F.xxhash64("doc", "start"), salt_count).alias("salt"),
    )
    replicated_matches = matches.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    start = F.col("start") + F.col("offset")
    return salted_occurrences.join(replicated_matches, [*_PASSAGE, "salt"]).select(
        "doc", start.alias("start"), (start + F.col("matched")).alias("end")
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    return F.array_join(exclude_spans(split_words_with_whitespace(text), spans), "")
