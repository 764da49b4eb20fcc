"""Near-duplicate text detection using the Jaccard similarity of word shingles.

Candidate pairs share an LSH band of their MinHash signatures. Signatures are compared
incrementally, and a pair is pruned once it is unlikely to reach the threshold. The remaining pairs
are verified exactly (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).

Pairs are never materialized as rows. Texts with candidates are packed into size-bounded *blocks*
that co-locate likely matches. Each task processes a *tile*: one block, or the texts of two blocks
that share a band. Each pair belongs to exactly one tile, and a large bucket spans many tiles.

Counting links (matching pairs) requires every tile, but clustering alone does not. In a *hot
bucket*, one that spans many blocks, each block is first compared with itself and its neighbours.
Only the *outliers* left outside the bucket's largest cluster are then compared with the whole
bucket. This produces the same clusters in roughly linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.frames import add_running_totals, get_sql_type, unique_column_name
from botsieve.llm.links import (
    assign_duplicate_classes,
    summarize_links,
    link_summary_schema,
)
from botsieve.llm.tokens import (
    hash_spans,
    lengths_to_offsets,
    ranges,
    splitmix64,
    split_words,
    iter_text_chunks,
)
from botsieve.operators.graphs import connected_components
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

_TILE = ["low_block", "high_block"]
_VALUES_PER_STEP = 24
_SHINGLES_PER_PASS = 1024
_MAX_BLOCK_TEXTS = 1000

# Collision probability of two different MinHash values, since each is truncated to one byte.
_CHANCE = 1 / 256


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: minimum Jaccard similarity for two texts to be linked.
        shingle_words: number of words per shingle.
        bands, band_values: number of LSH bands and MinHash values per band. A pair with similarity
            s is missed with probability ``(1 - s ** band_values) ** bands``, which is 5 in a
            million at 0.8 with the defaults.
        tolerance: a pair is pruned when its probability of reaching the threshold is below this.
        block_bytes: bytes of text per block. Bounds task memory without affecting the result.
        crowd_blocks: a bucket spanning more blocks than this is hot. Affects performance only.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 6
    tolerance: float = 1e-6
    block_bytes: int = 2_500_000
    crowd_blocks: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (1 - self.threshold**self.band_values) ** self.bands > 0.01:
            raise ValueError("these bands would miss links; use more or shorter ones")

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def least_agreements(self, num_compared: int) -> int:
        """Return the minimum matches out of ``num_compared`` to keep a pair, under a uniform prior."""
        bin_edges = np.linspace(0, 1, 2001)
        match_prob = _CHANCE + (1 - _CHANCE) * (bin_edges[:-1] + bin_edges[1:]) / 2
        matches = np.arange(num_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            num_compared - matches
        ) * np.log1p(-match_prob)
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        tail_prob = posterior[:, bin_edges[1:] >= self.threshold].sum(
            axis=1
        ) / posterior.sum(axis=1)
        return int(np.argmax(tail_prob >= self.tolerance))


DEFAULT_JACCARD = JaccardSettings()


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = DEFAULT_JACCARD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, near-duplicate count ``n_links``, and cluster ``class_id``.

    ``class_id`` is the minimum id in the row's connected component. Words are matched exactly, and
    a text shorter than a shingle forms a single shingle. The threshold is inclusive. Texts without
    words and rows with a null id are never linked. Repeated rows count as ordinary duplicates.
    """
    search = _Search.over(docs.select(id_col, text_col).toDF("id", "text"), settings)
    assignments = search.place()
    summaries = search.compare(_find_candidate_blocks(assignments, assignments))
    return assign_duplicate_classes(
        search.sketches, search.nodes, summaries
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = DEFAULT_JACCARD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum id, plus all rows with a null id."""
    search = _Search.over(docs.select(id_col, text_col).toDF("id", "text"), settings)
    classes = assign_duplicate_classes(
        search.sketches, search.nodes, _find_spanning_links(search)
    )
    duplicate_ids = classes.filter(F.col("id") != F.col("class_id")).select(
        F.col("id").alias(id_col)
    )
    row_num_col = unique_column_name(docs, "repeat")
    return (
        docs.join(duplicate_ids, id_col, "anti")
        .withColumn(
            row_num_col, F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
        )
        .filter((F.col(row_num_col) == 1) | F.col(id_col).isNull())
        .drop(row_num_col)
    )


@dataclass(frozen=True)
class _Search:
    """LSH search state: the corpus, its MinHash sketches, and one ``node`` per distinct shingle set."""

    corpus: DataFrame
    sketches: DataFrame
    nodes: DataFrame
    settings: JaccardSettings

    @classmethod
    def over(cls, texts: DataFrame, settings: JaccardSettings) -> "_Search":
        corpus = texts.withColumn(
            "text", F.when(F.col("id").isNotNull(), F.col("text"))
        )
        sketches = materialize(
            _compute_minhash_signatures(corpus, settings), "sketches"
        )
        nodes = materialize(
            sketches.dropna()
            .groupBy("digest", "signature")
            .agg(F.min("id"), F.count("*"), F.max("bytes"))
            .toDF("digest", "signature", "node", "copies", "bytes"),
            "distinct-texts",
        )
        return cls(corpus, sketches, nodes, settings)

    def place(self) -> DataFrame:
        """Assign each ``node`` to a ``block``, with one row per LSH ``bucket`` that it shares."""
        band_width = self.settings.band_values
        band_hashes = (
            F.xxhash64(F.lit(offset), F.substring("signature", offset + 1, band_width))
            for offset in range(0, self.settings.values, band_width)
        )
        buckets = self.nodes.select(
            "node", F.explode(F.array(*band_hashes)).alias("bucket")
        )
        shared_buckets = materialize(
            buckets.groupBy("bucket")
            .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
            .filter(F.col("size") > 1),
            "shared-buckets",
        )
        collisions = materialize(
            skew_aware_join(buckets, shared_buckets, ["bucket"], busyness="size"),
            "collisions",
        )
        blocks = self.pack(collisions)
        return materialize(
            collisions.select("node", "bucket").join(blocks, "node"), "placed"
        )

    def pack(self, members: DataFrame) -> DataFrame:
        """Assign each ``node`` to a ``block``, co-locating nodes with the same minimum ``leader``."""
        leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
        leaders = leaders.join(self.nodes.select("node", "bytes"), "node")
        weight = F.greatest(
            "bytes", F.lit(self.settings.block_bytes // _MAX_BLOCK_TEXTS)
        )
        return add_running_totals(
            leaders, ["leader", "node"], {"before": weight}
        ).select(
            "node", F.floor(F.col("before") / self.settings.block_bytes).alias("block")
        )

    def compare(self, candidate_blocks: DataFrame) -> DataFrame:
        """Group nodes into tiles by ``block`` and ``other``, and summarize the links in each tile."""
        settings = self.settings
        prefix_lengths = range(_VALUES_PER_STEP, settings.values + 1, _VALUES_PER_STEP)
        min_matches = [
            settings.least_agreements(num_compared) for num_compared in prefix_lengths
        ]
        candidates = (
            candidate_blocks.withColumn("low_block", F.least("block", "other"))
            .withColumn("high_block", F.greatest("block", "other"))
            .drop("other")
            .join(self.nodes.select("node", "copies", "signature"), "node")
            .groupBy(*_TILE)
            .applyInArrow(
                lambda tile: _prune_candidates(tile, settings, min_matches),
                f"""low_block long, high_block long, node {get_sql_type(self.nodes, "node")},
                copies long, seat long, partners binary""",
            )
        )
        return (
            candidates.join(self.corpus.withColumnRenamed("id", "node"), "node")
            .groupBy(*_TILE)
            .applyInArrow(
                lambda tile: _verify_candidates(tile, settings),
                link_summary_schema(self.nodes),
            )
        )


def _find_spanning_links(search: _Search) -> DataFrame:
    """Summarize enough links to connect every cluster. A link may be counted twice."""
    assignments = search.place()
    block_counts = assignments.groupBy("bucket").agg(
        F.count_distinct("block").alias("blocks")
    )
    hot_buckets = materialize(
        block_counts.filter(F.col("blocks") > search.settings.crowd_blocks), "crowds"
    )
    if hot_buckets.isEmpty():
        return search.compare(_find_candidate_blocks(assignments, assignments))

    hot_df, cold_df = (
        skew_aware_join(assignments, hot_buckets, ["bucket"], how, "blocks")
        for how in ("semi", "anti")
    )
    first_pass = (
        _find_candidate_blocks(cold_df, cold_df)
        .unionByName(_neighbour_meetings(hot_df))
        .distinct()
    )
    links = materialize(search.compare(first_pass), "link-summaries")
    members = _isolate_outliers(
        search, hot_df, connected_components(links, "node", "root")
    )
    outliers = members.filter("is_stray")
    second_pass = (
        _find_candidate_blocks(outliers, members)
        .unionByName(_find_candidate_blocks(members, outliers))
        .distinct()
    )
    return links.unionByName(search.compare(second_pass))


def _isolate_outliers(
    search: _Search, hot_df: DataFrame, classes: DataFrame
) -> DataFrame:
    """Flag outliers with ``is_stray`` and repack them into their own blocks with negative ids."""
    members = hot_df.join(classes, "node", "left")
    members = materialize(
        members.withColumn("leader", F.coalesce("component", "node")), "members"
    )
    largest_clusters = (
        members.groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "leader")).alias("largest"),
            F.sum("count").alias("size"),
        )
    )
    members = skew_aware_join(
        members, materialize(largest_clusters, "largest"), ["bucket"], busyness="size"
    )
    members = members.withColumn("is_stray", F.col("leader") != F.col("largest.leader"))
    outlier_blocks = search.pack(members.filter("is_stray")).withColumnRenamed(
        "block", "stray_block"
    )
    block = F.coalesce(-1 - F.col("stray_block"), "block").alias("block")
    reassigned = members.join(outlier_blocks, "node", "left").select(
        "node", "bucket", block, "is_stray"
    )
    return materialize(reassigned, "members")


def _find_candidate_blocks(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Pair each node in ``probe_df`` with every block of ``index_df`` that shares one of its buckets."""
    bucket_blocks = index_df.groupBy("bucket").agg(
        F.sort_array(F.collect_set("block")).alias("blocks"), F.count("*").alias("size")
    )
    skew_col = "size" if probe_df is index_df else None
    return (
        skew_aware_join(
            probe_df, materialize(bucket_blocks, "reach"), ["bucket"], busyness=skew_col
        )
        .groupBy("node", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"))
        .select("node", "block", F.explode("blocks").alias("other"))
    )


def _neighbour_meetings(assignments: DataFrame) -> DataFrame:
    """Pair each node with its own block and the previous and next block in each of its buckets."""
    neighbour_window = Window.partitionBy("bucket").orderBy("block").rowsBetween(-1, 1)
    blocks = assignments.select("bucket", "block").distinct()
    adjacent_blocks = blocks.withColumn(
        "blocks", F.collect_list("block").over(neighbour_window)
    )
    return assignments.join(adjacent_blocks, ["bucket", "block"]).select(
        "node", "block", F.explode("blocks").alias("other")
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    tokens = split_words(texts)
    lengths = np.diff(tokens.offsets)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = ranges(tokens.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_words), counts)
    shingles = hash_spans(tokens.hashes(), starts, ends)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def _compute_minhash_signatures(
    corpus: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Compute each text's byte length, shingle set digest and MinHash signature."""
    multipliers = (
        splitmix64(np.arange(1, settings.values + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        keys = shingles.astype(np.uint32)[:, None] | 1
        offsets = range(0, len(keys), _SHINGLES_PER_PASS)
        minima = [
            (keys[offset : offset + _SHINGLES_PER_PASS] * multipliers).min(axis=0)
            for offset in offsets
        ]
        return (np.minimum.reduce(minima) >> 1).astype(np.uint8).tobytes()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = _build_shingle_sets(chunk["text"], settings.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ]
            signatures = [
                compute_signature(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "bytes": pc.binary_length(chunk["text"]).cast(pa.int32()),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )

    schema = (
        f"id {get_sql_type(corpus, 'id')}, bytes int, digest binary, signature binary"
    )
    return corpus.mapInArrow(sketch_batches, schema)


def _prune_candidates(
    tile: pa.Table, settings: JaccardSettings, min_matches: list[int]
) -> pa.Table:
    """Prune unlikely pairs by signature and return the nodes that still have a candidate.

    Each node gets an index (``seat``) and a bitmap of its higher-indexed candidates (``partners``).
    """
    # Sort so that a retried task assigns the same indices regardless of input row order.
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    num_rows = len(tile)
    blocks = tile["block"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(num_rows, -1)
    bands = signatures.view(f"V{settings.band_values}")
    bands = np.unique(bands, return_inverse=True)[1].astype(np.int32).T.copy()
    high_block_start = np.searchsorted(blocks, blocks[-1])
    is_candidate = np.zeros((num_rows, num_rows), bool)
    for row in range(high_block_start or num_rows):
        start = high_block_start or row + 1
        candidates = start + np.flatnonzero(
            (bands[:, start:] == bands[:, [row]]).any(axis=0)
        )
        matches = np.zeros(len(candidates), int)
        for step, cutoff in enumerate(min_matches):
            step_slice = slice(step * _VALUES_PER_STEP, (step + 1) * _VALUES_PER_STEP)
            matches += (
                signatures[candidates, step_slice] == signatures[row, step_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= cutoff]
            matches = matches[matches >= cutoff]
        is_candidate[row, candidates] = True
    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    bitmaps = np.packbits(is_candidate[np.ix_(candidate_rows, candidate_rows)], axis=1)
    return (
        tile.select([*_TILE, "node", "copies"])
        .take(candidate_rows)
        .append_column("seat", pa.array(np.arange(len(candidate_rows))))
        .append_column(
            "partners", pa.array([bits.tobytes() for bits in bitmaps], pa.binary())
        )
    )


def _verify_candidates(tile: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Compute the exact Jaccard similarity of the remaining pairs and summarize the links."""
    tile = tile.take(np.unique(tile["seat"].to_numpy(), return_index=True)[1])
    shingle_sets = _build_shingle_sets(
        tile["text"].combine_chunks(), settings.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_sets = np.split(codes, np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(vocabulary), bool)
    is_linked = np.zeros((len(tile), len(tile)), bool)
    for row, bitmap in enumerate(tile["partners"].to_pylist()):
        candidates = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        if not len(candidates := candidates[sizes[candidates] > 0]):
            continue
        shingle_mask[shingle_sets[row]] = True
        hits = shingle_mask.take(
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        )
        shingle_mask[shingle_sets[row]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int32
        )
        is_linked[row, candidates] = (
            overlap / (sizes[row] + sizes[candidates] - overlap) >= settings.threshold
        )
    return summarize_links(tile, [np.nonzero(is_linked)])
