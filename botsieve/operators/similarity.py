"""An exact set-similarity join that avoids a self-join on individual items.

Each owner has a set of items, and two owners are similar if their sets overlap enough. A frequent
item may have millions of owners, so candidates are matched on *pairs* of items, which unrelated
owners rarely share.

Enumerating every item pair in a set would also be quadratic. Instead, items are hashed into fewer
buckets (``classes``) than the required overlap, so by the pigeonhole principle two shared items
fall into the same bucket (Wang et al., "Local Similarity Search for Unstructured Text", 2016). The
bucket count is a power of two that grows with the larger set. This leaves about ten items per
bucket and makes the number of *signatures* linear in the input size. A larger set's buckets only
subdivide those of a smaller set, so one set of signatures per owner covers all of its matches.

Any slack in the required overlap is used for prefix filtering: each owner drops that many of its
most frequent items. An owner is excluded from a role (smaller or larger set) if too few of its
items occur in other sets. No step introduces false negatives, and every candidate pair is verified
by counting its overlap.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.integers import ceil_div, int_div, bit_mask
from botsieve.operators.graphs import connected_components
from botsieve.operators.joins import broadcast_if_small, skew_aware_join
from botsieve.workspace import materialize

# Items and signatures with more owners than this are treated as hot keys.
_CROWD = 64
# Maximum number of frequent items the prefix filter drops per owner; keeps the ranking a top-k.
_MOST_LEFT_OUT = 500
# Owners per salt bucket when joining on a signature, to distribute the work across tasks.
_TILE = 1_000
# Sets of up to _MOST_LISTED items are shuffled as one array row, to cells of about _CELL sets each.
_MOST_LISTED = 5_000
_CELL = 256


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum overlap (``min_shared``) and Jaccard similarity (``min_similarity``) for a match."""

    min_shared: int = 3
    min_similarity: Fraction = Fraction(1, 5)

    def __post_init__(self) -> None:
        if self.min_shared < 3 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "min_shared must be 3 or more, and min_similarity within (0, 1]"
            )

    def least_shared(self, size: Column, fraction: Fraction) -> Column:
        proportional_overlap = ceil_div(size * fraction.numerator, fraction.denominator)
        return F.greatest(F.lit(self.min_shared), proportional_overlap)

    def needed_as_larger(self, size: Column) -> Column:
        return self.least_shared(size, self.min_similarity)

    def needed_as_smaller(self, size: Column) -> Column:
        return self.least_shared(
            size, 2 * self.min_similarity / (1 + self.min_similarity)
        )

    def largest_partner(self, size: Column) -> Column:
        return int_div(
            size * self.min_similarity.denominator, self.min_similarity.numerator
        )


def find_similar_pairs(
    owner_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return all similar pairs: ``small``, ``large``, ``shared`` count and Jaccard ``similarity``.

    ``owner_items`` must have distinct rows of ``owner`` and ``item`` and should be cheap to rescan.
    """
    shared_items = _filter_shared_items(owner_items, thresholds)
    return _find_matches(
        _build_signatures(shared_items, thresholds), shared_items, thresholds
    )


def find_similar_groups(
    owner_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return the connected components of :func:`find_similar_pairs`.

    To avoid enumerating all pairs in a large group, the owners of a hot signature are first
    compared with just two pivot owners. After that, only owners in different components still need
    to be compared.
    """
    shared_items = _filter_shared_items(owner_items, thresholds)
    signatures = _build_signatures(shared_items, thresholds)
    edges = _find_matches(
        signatures.filter(F.col("holders") <= _CROWD), shared_items, thresholds
    )
    hot_signatures = signatures.filter(F.col("holders") > _CROWD)
    if hot_signatures.isEmpty():
        return connected_components(edges, "small", "large")

    hot_owners = materialize(hot_signatures.select("owner").distinct(), "crowds")
    hot_owner_items = materialize(
        skew_aware_join(shared_items, hot_owners, ["owner"], "left_semi"), "holdings"
    )
    initial_edges = edges.unionByName(
        _verify_candidates(
            _pivot_candidate_pairs(hot_signatures), hot_owner_items, thresholds
        )
    )
    components = connected_components(initial_edges, "small", "large")
    cross_edges = _verify_candidates(
        _cross_component_candidates(hot_signatures, components),
        hot_owner_items,
        thresholds,
    )
    edges = components.union(cross_edges.select("small", "large"))
    return connected_components(edges, "node", "component")


def _filter_shared_items(
    owner_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return the owner-item rows that can contribute to a match.

    Each row includes the item's frequency (``holders``), the set's ``size``, and the number of the
    set's items that also occur in another set (``sharable``).
    """
    item_counts = (
        owner_items.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    common_items = skew_aware_join(
        owner_items, materialize(item_counts, "holders"), ["item"], busyness="holders"
    )
    common_items = materialize(common_items, "holdings")
    eligible_owners = (
        owner_items.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .join(
            common_items.groupBy("owner").agg(F.count("*").alias("sharable")), "owner"
        )
        .filter(F.col("sharable") >= thresholds.needed_as_larger(F.col("size")))
    )
    shared_items = skew_aware_join(
        common_items,
        materialize(eligible_owners, "sizes"),
        ["owner"],
        busyness="sharable",
    )
    return materialize(shared_items, "holdings")


def _build_signatures(
    shared_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return signatures shared by multiple owners, with each owner's larger/smaller role flags."""
    first, second = F.col("first"), F.col("second")
    sorted_items = F.sort_array(F.collect_list(F.struct("code", "place")))
    buckets = (
        _bucket_prefix_items(shared_items, thresholds)
        .groupBy("owner", "size", "sharable", "class_no")
        .agg(sorted_items.alias("items"))
        .filter(F.size("items") > 1)
    )
    # Two items stay in one bucket for as many bucket-count doublings as their hashes share low bits.
    differing_bits = (
        first["code"].bitwiseXOR(second["code"]).bitwiseOR(F.col("most_classes"))
    )
    max_colliding_buckets = differing_bits.bitwiseAND(-differing_bits)
    signatures = (
        materialize(buckets.drop("class_no"), "classes")
        .withColumns(_bucket_counts(thresholds))
        .select("*", F.posexplode("items").alias("earlier", "second"))
        .withColumn("first", F.explode(F.slice("items", 1, F.col("earlier"))))
        .select(
            F.xxhash64(first["code"], second["code"]).alias("signature"),
            "owner",
            "size",
            *_prefix_filter_flags(
                F.least(first["place"], second["place"]),
                max_colliding_buckets,
                thresholds,
            ),
        )
        .filter(F.col("as_larger") | F.col("as_smaller"))
    )
    signature_counts = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"),
        (F.bool_or("as_larger") & F.bool_or("as_smaller")).alias("pairs_up"),
    )
    matchable_signatures = materialize(
        signature_counts.filter("holders > 1 AND pairs_up").drop("pairs_up"), "holders"
    )
    return materialize(
        skew_aware_join(
            signatures, matchable_signatures, ["signature"], busyness="holders"
        ),
        "signatures",
    )


def _bucket_counts(thresholds: SimilarityThresholds) -> dict[str, Column]:
    """Return a set's bucket count (``classes``) and the maximum for a match (``most_classes``)."""

    def num_buckets(larger_size: Column) -> Column:
        return bit_mask(
            F.length(F.bin(thresholds.needed_as_larger(larger_size) - 2)) - 1
        )

    size = F.col("size")
    return {
        "classes": num_buckets(size),
        "most_classes": num_buckets(thresholds.largest_partner(size)),
    }


def _prefix_filter_flags(
    frequency_rank: Column, partner_buckets: Column, thresholds: SimilarityThresholds
) -> list[Column]:
    """Flag whether the item at ``frequency_rank`` passes the prefix filter in each role."""

    def is_in_prefix(min_overlap: Column, num_buckets: Column) -> Column:
        slack = F.greatest(min_overlap - num_buckets - 1, F.lit(1))
        return (frequency_rank.isNull() | (frequency_rank > slack)) & (
            F.col("sharable") >= min_overlap
        )

    size = F.col("size")
    return [
        is_in_prefix(thresholds.needed_as_larger(size), F.col("classes")).alias(
            "as_larger"
        ),
        is_in_prefix(thresholds.needed_as_smaller(size), partner_buckets).alias(
            "as_smaller"
        ),
    ]


def _bucket_prefix_items(
    shared_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Hash each item that passes the prefix filter in either role into its owner's buckets."""
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("holders"), "item")
    frequent_items = (
        shared_items.filter(F.col("holders") > _CROWD)
        .select("owner", "item", F.row_number().over(frequency_window).alias("place"))
        .filter(F.col("place") <= _MOST_LEFT_OUT)
    )
    frequent_items = broadcast_if_small(materialize(frequent_items, "popular"))
    item_hash = F.xxhash64("item")
    return (
        shared_items.join(frequent_items, ["owner", "item"], "left")
        .withColumns(_bucket_counts(thresholds))
        .select(
            "*",
            *_prefix_filter_flags(F.col("place"), F.col("most_classes"), thresholds),
        )
        .filter(F.col("as_larger") | F.col("as_smaller"))
        .withColumns(
            {"code": item_hash, "class_no": F.pmod(item_hash, F.col("classes"))}
        )
    )


def _find_matches(
    signatures: DataFrame, shared_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return distinct similar pairs, including all that share a signature in opposite roles."""
    may_match_large = _may_match_large_set(thresholds)
    large_set_matches = _verify_candidates(
        _candidate_pairs(signatures.filter(may_match_large)),
        shared_items.filter(may_match_large),
        thresholds,
    )
    short_set_signatures = signatures.filter(F.col("size") <= _MOST_LISTED)
    return _match_short_sets(
        short_set_signatures, shared_items, thresholds
    ).unionByName(large_set_matches)


def _may_match_large_set(thresholds: SimilarityThresholds) -> Column:
    return thresholds.largest_partner(F.col("size")) > _MOST_LISTED


def _match_short_sets(
    signatures: DataFrame, shared_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Find the matches whose smaller set is short, without shuffling candidate pairs.

    Each short set is assigned to one partition key (``cell``) based on its most frequent signature,
    so a bot ring occupies only a few cells. Each larger set is replicated once to every cell that
    contains one of its signatures.
    """
    is_assignable = F.col("as_smaller") & ~_may_match_large_set(thresholds)
    top_signature = F.max(F.when(is_assignable, F.struct("holders", "signature")))
    salt = F.pmod(F.xxhash64("owner"), ceil_div(top_signature["holders"], _CELL))
    cell = F.when(
        top_signature.isNotNull(), F.xxhash64(top_signature["signature"], salt)
    ).alias("cell")
    owner_cells = broadcast_if_small(
        materialize(signatures.groupBy("owner").agg(cell), "cells")
    )
    item_sets = shared_items.join(owner_cells, "owner").groupBy("cell", "owner", "size")
    item_sets = materialize(
        item_sets.agg(F.collect_list("item").alias("items")), "sets"
    )

    signature_cells = (
        signatures.filter(is_assignable)
        .join(owner_cells, "owner")
        .select("signature", "cell")
    )
    signature_cells = materialize(signature_cells.distinct(), "cells")
    probe_cells = skew_aware_join(
        signatures.filter("as_larger"), signature_cells, ["signature"]
    ).select("cell", "owner")
    # Force a sort-merge join: a ring's sets compress so well they look small enough to broadcast.
    replicated_sets = (
        probe_cells.distinct()
        .join(item_sets.drop("cell").hint("merge"), "owner")
        .select(*item_sets.columns)
    )
    small, large = (
        df.toDF("cell", side, f"{side}_size", f"{side}_items")
        for df, side in ((item_sets, "small"), (replicated_sets, "large"))
    )
    overlap = F.size(F.array_intersect("small_items", "large_items")).cast("bigint")
    candidates = large.join(small.hint("merge"), "cell").filter(
        _passes_size_filter(thresholds)
    )
    return _filter_by_similarity(candidates.withColumn("shared", overlap), thresholds)


def _split_by_role(signatures: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """Split signatures into small and large sides, prefixing the ``more`` columns with the side."""
    small, large = (
        signatures.filter(role).select(
            "signature",
            F.col("owner").alias(side),
            *(F.col(name).alias(f"{side}_{name}") for name in ("size", *more)),
        )
        for role, side in (("as_smaller", "small"), ("as_larger", "large"))
    )
    return small, large


def _select_pair_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select("small", "small_size", "large", "large_size")


def _candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return the pairs of owners that share a signature in opposite roles."""
    return _select_pair_columns(_salted_signature_join(signatures))


def _salted_signature_join(signatures: DataFrame) -> DataFrame:
    with_salt_counts = signatures.withColumn("tiles", ceil_div(F.col("holders"), _TILE))
    small, large = _split_by_role(with_salt_counts, "tiles")
    small = small.withColumn("tile", F.pmod(F.xxhash64("small"), F.col("small_tiles")))
    large = large.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("large_tiles") - 1))
    )
    return small.join(large, ["signature", "tile"])


def _pivot_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each owner of a signature with two pivots: that signature's smallest and largest set."""
    small, large = _split_by_role(signatures)
    smallest = small.groupBy("signature").agg(
        F.min(F.struct("small_size", "small")).alias("pivot")
    )
    largest = large.groupBy("signature").agg(
        F.max(F.struct("large_size", "large")).alias("pivot")
    )
    return _select_pair_columns(
        smallest.select("signature", "pivot.*").join(large, "signature")
    ).union(
        _select_pair_columns(
            largest.select("signature", "pivot.*").join(small, "signature")
        )
    )


def _cross_component_candidates(
    signatures: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the pairs of owners that share a signature but belong to different components."""
    labelled = signatures.join(
        components, F.col("owner") == F.col("node"), "left"
    ).withColumn("component", F.coalesce("component", "owner"))
    labelled = materialize(labelled, "signatures")
    # Treat each component as a single owner so that component pairs also use the salted join.
    component_signatures = labelled.groupBy(
        "signature", "holders", F.col("component").alias("owner")
    ).agg(*(F.max(name).alias(name) for name in ("size", "as_larger", "as_smaller")))
    component_pairs = (
        _salted_signature_join(component_signatures)
        .filter(F.col("small") != F.col("large"))
        .select("signature", "small", "large")
        .toDF("signature", "small_component", "large_component")
    )
    small, large = _split_by_role(labelled, "component")
    with_small = component_pairs.join(small, ["signature", "small_component"])
    return _select_pair_columns(
        with_small.join(large, ["signature", "large_component"])
    )


def _verify_candidates(
    candidates: DataFrame, shared_items: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Count each pair's overlap by semi-joining the smaller set to the larger, and keep matches."""
    overlap_counts = (
        candidates.filter(_passes_size_filter(thresholds))
        .distinct()
        .join(shared_items.select(F.col("owner").alias("small"), "item"), "small")
        .join(
            shared_items.select(F.col("owner").alias("large"), "item"),
            ["large", "item"],
            "left_semi",
        )
        .groupBy("small", "small_size", "large", "large_size")
        .agg(F.count("*").alias("shared"))
    )
    return _filter_by_similarity(overlap_counts, thresholds)


def _passes_size_filter(thresholds: SimilarityThresholds) -> Column:
    """Return whether ``small`` sorts before ``large`` and their set sizes allow a match."""
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (F.col("small") < F.col("large"))
    )
    return is_ordered & (large_size <= thresholds.largest_partner(small_size))


def _filter_by_similarity(
    overlap_counts: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Keep the pairs whose ``shared`` count meets the thresholds and add their ``similarity``."""
    overlap = F.col("shared")
    union_size = F.col("small_size") + F.col("large_size") - overlap
    matches = overlap_counts.filter(
        overlap >= thresholds.least_shared(union_size, thresholds.min_similarity)
    )
    return matches.select(
        "small", "large", "shared", (overlap / union_size).alias("similarity")
    )
