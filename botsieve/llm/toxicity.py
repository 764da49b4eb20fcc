"""Detect toxic passages in documents of any length.

Each term is scored by its log-odds of appearing in toxic text, minus a penalty that gives ordinary
text a negative expected score. A single pass finds all maximal-scoring segments (Ruzzo and Tompa,
1999). The best segment score of a clean text follows an extreme value distribution whose location
depends on text length (Karlin and Altschul, 1990). This distribution gives each segment's
significance and surprise (negative log E-value), and Platt scaling converts the total surprise to a
probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.frames import unique_column_name
from botsieve.llm.tokens import (
    Tokens,
    iter_chunk_slices,
    find_sorted,
    hash_strings,
    split_terms,
    iter_text_chunks,
)
from botsieve.workspace import materialize

# A term's Dirichlet prior is centered on the odds of its stem, so unseen forms also get a score.
_STEM_LENGTHS = (4, 6)
_PRIOR_STRENGTH = 10

# Cap each term's count per document, so a document's topic is not mistaken for a toxicity signal.
_MAX_VOTES = 3
_TOKEN_PENALTY = 2.0

# A segment is significant if its E-value, the expected number of segments scoring at least as high
# in a clean text of the same length, is below this threshold.
_MAX_E_VALUE = 0.05

_SEGMENT_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
)
_SCAN_SCHEMA = "terms long, segments array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores in clean text.

    A text of n terms is expected to have ``n * exp(log_rate - decay * s)`` segments scoring >= s.
    """

    decay: float = 1.0
    log_rate: float = 0.0

    @classmethod
    def fit(cls, best_scores: np.ndarray, lengths: np.ndarray) -> "ExtremeValueLaw":
        """Fit a Gumbel distribution to the best scores of clean texts by maximum likelihood."""
        if len(np.unique(best_scores)) < 2:
            return cls()
        excess = best_scores - best_scores.min()
        low = 0.01
        high = 100.0
        for _ in range(50):
            decay = math.sqrt(low * high)
            weights = lengths * np.exp(-decay * excess)
            is_too_low = 1 / decay > excess.mean() - np.average(excess, weights=weights)
            low, high = (decay, high) if is_too_low else (low, decay)
        return cls(decay, float(decay * best_scores.min() - np.log(weights.mean())))

    def surprise(self, score: Column, scan: Column) -> Column:
        return self.decay * score - self.log_rate - F.log(scan["terms"])

    def passages(self, scan: Column) -> Column:
        """Return the significant segments, each with its ``surprise`` (negative log E-value)."""
        segments = F.transform(
            scan["segments"],
            lambda segment: segment.withField(
                "surprise", self.surprise(segment["score"], scan)
            ),
        )
        return F.filter(
            segments, lambda segment: segment["surprise"] > -math.log(_MAX_E_VALUE)
        )

    def evidence(self, scan: Column) -> Column:
        """Return the asinh of the passages' total surprise, falling back to the best segment's."""
        total = F.aggregate(
            self.passages(scan)["surprise"], F.lit(0.0), lambda acc, x: acc + x
        )
        best = self.surprise(F.array_max(scan["segments"]["score"]), scan)
        return F.asinh(F.coalesce(F.nullif(total, F.lit(0.0)), best))


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters learned by ``train_toxicity_model``.

    Attributes:
        votes: three rows: sorted term and stem hashes, their toxic counts, and their total counts.
        toxic_share: the prior probability that a text is toxic.
        slope, intercept: the Platt scaling parameters that map evidence to a probability.
    """

    votes: np.ndarray
    toxic_share: float
    law: ExtremeValueLaw
    slope: float
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_terms: int = 300_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on up to ``max_labelled`` hash-sampled labels, keeping the top ``max_terms`` terms.

    Terms are ranked by frequency. Rows with a null id, text or label are skipped, and examples are
    deduplicated by text and label. Calibration uses leave-one-out scores, which exclude each text's
    own counts. A model trained without toxic examples scores everything 0.
    """
    corpus = docs.select(id_col, text_col).toDF("doc", "text").dropna()
    sample = (
        labels.select(id_col, F.col(label_col).cast("boolean"))
        .toDF("doc", "toxic")
        .dropna()
    )
    sample = sample.orderBy(F.xxhash64("doc"), "toxic").limit(max_labelled)
    deduped_labels = materialize(
        corpus.join(F.broadcast(sample), "doc")
        .groupBy(F.xxhash64("text"), "toxic")
        .agg(F.min("doc").alias("doc"))
        .select("doc", "toxic"),
        "examples",
    )
    examples = corpus.join(F.broadcast(deduped_labels), "doc").select("text", "toxic")
    toxic_count, total_count = deduped_labels.agg(
        F.count_if("toxic"), F.count("*")
    ).first()
    toxic_prior = (toxic_count + 1) / (total_count + 2)
    term_counts = _count_votes(examples, max_terms)

    counts_broadcast = docs.sparkSession.sparkContext.broadcast(term_counts)
    scan = _scan_segments(
        F.col("text"), counts_broadcast, toxic_prior, own_label=F.col("toxic")
    )
    scans = materialize(examples.select("toxic", scan.alias("scan")), "scans")
    scans = scans.filter(F.col("scan.terms") > 0)
    clean_scores = scans.filter(~F.col("toxic")).select(
        F.array_max("scan.segments.score"), "scan.terms"
    )
    distribution = ExtremeValueLaw.fit(*_collect_sorted_columns(clean_scores))
    calibration = _fit_logistic(
        *_collect_sorted_columns(
            scans.select(distribution.evidence(F.col("scan")), "toxic")
        )
    )
    return ToxicityModel(term_counts, toxic_prior, distribution, *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity``, a probability, and ``toxic_passages``, the significant segments.

    Each passage has zero-based ``start`` and ``end`` term offsets, a ``score`` and a ``surprise``.
    Only the text column is used. A text with no terms has toxicity 0.
    """
    scan_col = unique_column_name(docs, "scan")
    scan = F.col(scan_col)
    counts_broadcast = docs.sparkSession.sparkContext.broadcast(model.votes)
    probability = 1 / (
        1 + F.exp(-model.slope * model.law.evidence(scan) - model.intercept)
    )
    return (
        docs.withColumn(
            scan_col,
            _scan_segments(F.col(text_col), counts_broadcast, model.toxic_share),
        )
        .withColumn("toxicity", F.when(scan["terms"] > 0, probability).otherwise(0.0))
        .withColumn("toxic_passages", model.law.passages(scan))
        .drop(scan_col)
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for all maximal-scoring segments, in linear time."""
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    # Each entry stores a segment's bounds, the prefix sums before and after it, and a link to the
    # nearest earlier entry with a lower starting sum.
    stack = []
    for pos in positive_indices.tolist():
        start, low, high, link = (
            pos,
            prefix_sums[pos],
            prefix_sums[pos + 1],
            len(stack) - 1,
        )
        while link >= 0:
            prev_start, _, prev_low, prev_high, prev_link = stack[link]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[link:]
            link = prev_link
        stack.append((start, pos + 1, low, high, link))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _iter_stems(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(hashes, token positions, codes)`` for each stem length and then for whole terms.

    Each level includes only the tokens longer than the previous stem length.
    """
    lengths = pc.utf8_length(tokens.vocabulary).to_numpy()[tokens.codes]
    for prev_length, length in pairwise((0, *_STEM_LENGTHS, None)):
        stems = pc.utf8_slice_codeunits(
            tokens.vocabulary, 0, length
        ).dictionary_encode()
        hashes = hash_strings(stems.dictionary).view(np.int64) ^ prev_length
        positions = np.flatnonzero(lengths > prev_length)
        yield hashes, positions, stems.indices.to_numpy()[tokens.codes[positions]]


def _count_votes(examples: DataFrame, max_terms: int) -> np.ndarray:
    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = split_terms(chunk["text"])
            doc_indices = tokens.owners()
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            for hashes, positions, codes in _iter_stems(tokens):
                pairs, pair_counts = np.unique(
                    doc_indices[positions] << 32 | codes, return_counts=True
                )
                stems = pairs & 0xFFFFFFFF
                capped_counts = pair_counts.clip(max=_MAX_VOTES)
                toxic = np.bincount(
                    stems, capped_counts * is_toxic[pairs >> 32], len(hashes)
                )
                total = np.bincount(stems, capped_counts, len(hashes))
                columns = {
                    "stem": hashes,
                    "toxic": toxic.astype(int),
                    "total": total.astype(int),
                }
                yield pa.record_batch(columns).filter(total > 0)

    return _collect_sorted_columns(
        examples.mapInArrow(count_stems, "stem long, toxic long, total long")
        .groupBy("stem")
        .agg(F.sum("toxic"), F.sum("total").alias("total"))
        .filter(F.col("total") > 1)
        .orderBy(F.desc("total"), "stem")
        .limit(max_terms)
    )


def _log_odds(
    tokens: Tokens,
    term_counts: np.ndarray,
    toxic_prior: float,
    own_labels: np.ndarray | None,
) -> np.ndarray:
    """Return each token's log-odds relative to the prior.

    If ``own_labels`` is given, each text's own counts are excluded (leave-one-out).
    """
    probs = np.full(len(tokens.codes), toxic_prior)
    doc_indices = tokens.owners()
    # Unknown stems map to index -1, which selects this extra column of zero counts.
    counts = np.pad(term_counts[1:], ((0, 0), (0, 1)))
    for hashes, positions, codes in _iter_stems(tokens):
        toxic, total = counts[:, find_sorted(term_counts[0], hashes)].take(
            codes, axis=1
        )
        if own_labels is not None:
            pairs = doc_indices[positions] << 32 | codes
            _, inverse, pair_counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            own_counts = np.minimum(pair_counts.clip(max=_MAX_VOTES)[inverse], total)
            toxic = toxic - own_counts * own_labels[doc_indices[positions]]
            total = total - own_counts
        probs[positions] = (toxic + _PRIOR_STRENGTH * probs[positions]) / (
            total + _PRIOR_STRENGTH
        )
    probs = probs.clip(1e-12, 1 - 1e-12)
    return np.log(probs / (1 - probs) * (1 - toxic_prior) / toxic_prior)


def _scan_segments(
    text: Column,
    counts_broadcast: Broadcast,
    toxic_prior: float,
    own_label: Column | None = None,
) -> Column:
    """Return a struct of the text's term count (``terms``) and maximal-scoring ``segments``.

    If no term has a positive score, the highest-scoring term is returned as the only segment.
    """
    is_labelled = own_label is not None

    def find_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
        if not len(scores):
            return []
        best = scores.argmax()
        return (
            find_maximal_segments(scores)
            if scores[best] > 0
            else [(best, best + 1, scores[best])]
        )

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, labels in batches:
            for chunk_slice in iter_chunk_slices(texts):
                tokens = split_terms(texts[chunk_slice])
                own_labels = (
                    labels[chunk_slice].to_numpy(zero_copy_only=False)
                    if is_labelled
                    else None
                )
                scores = (
                    _log_odds(tokens, counts_broadcast.value, toxic_prior, own_labels)
                    - _TOKEN_PENALTY
                )
                segments = [
                    find_segments(scores[start:end])
                    for start, end in pairwise(tokens.offsets)
                ]
                columns = [
                    pa.array(np.diff(tokens.offsets)),
                    pa.array(segments, pa.list_(_SEGMENT_TYPE)),
                ]
                yield pa.StructArray.from_arrays(columns, ["terms", "segments"])

    # Mark as nondeterministic so that predicate pushdown does not evaluate the UDF a second time.
    return scan.asNondeterministic()(text, own_label if is_labelled else F.lit(False))


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Label smoothing keeps them finite (Platt, 1999)."""
    toxic_count = is_toxic.sum()
    clean_count = len(is_toxic) - is_toxic.sum()
    if not toxic_count:
        return 0.0, -math.inf
    targets = np.where(
        is_toxic, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    features = np.stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(weights @ features / 2)) / 2
        hessian = (features * probs * (1 - probs)) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (targets - probs))
        weights += step / max(1, np.linalg.norm(step))
    return float(weights[0]), float(weights[1])


def _collect_sorted_columns(bounded_df: DataFrame) -> np.ndarray:
    """Collect a DataFrame into an array with one row per column, sorted for reproducible sums."""
    columns = np.stack([column.to_numpy() for column in bounded_df.toArrow().columns])
    return columns.take(np.lexsort(columns[::-1]), axis=1)
