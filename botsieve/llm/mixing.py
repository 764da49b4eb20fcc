"""Mix sources to target weights in blocks of tokens, using only DataFrame functions.

1. Each source's documents are concatenated in random order and split into blocks.
2. Each output shard samples how many of its slots each source fills. The counts are multinomial,
   conditioned on the source totals: independent draws would miss targets and exceed the epoch cap.
3. The n-th slot filled by a source gets the n-th block of a random permutation of that source.
   Each epoch uses a new permutation.
4. Slots and blocks are joined on the block number.

All randomness comes from seeded hashes, so reruns and task retries are deterministic. Tokens are
words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.integers import ceil_div, int_div
from botsieve.llm.columns import (
    let,
    merge_spans,
    split_words_with_whitespace,
    total_span_length,
    words,
)
from botsieve.llm.frames import add_running_totals, unique_column_name
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 1024


@dataclass(frozen=True)
class MixSettings:
    """Token budget and output layout of a mix.

    Attributes:
        total_share: token budget of the mix, as a multiple of the corpus token count.
        max_epochs: maximum passes over a source. Any shortfall is redistributed to other sources.
        block_tokens: tokens per block. Only the last block of an epoch or target may be shorter.
        shard_blocks: number of block slots per output shard.
    """

    total_share: float = 1.5
    max_epochs: float = 2
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.total_share, self.max_epochs, self.block_tokens, self.shard_blocks)
            <= 0
        ):
            raise ValueError("shares, epochs and lengths must be positive")


DEFAULT_MIX_SETTINGS = MixSettings()


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that references tokens by offset, so building it shuffles no text.

    Attributes:
        sources: ``source_key, source_size, target`` for each source.
        documents: ``doc, source_key, size`` for each document.
        segments: token ranges ``[start, end)`` of each ``doc``, with their ``epoch`` and their
            destination ``shard``, ``slot`` and ``position`` within the slot.
    """

    sources: DataFrame
    documents: DataFrame
    segments: DataFrame
    id_col: str
    text_col: str

    def usage(self) -> DataFrame:
        """Return each document's size, source size, source target and sampled tokens (``taken``)."""
        length = F.col("end") - F.col("start")
        sampled_counts = self.segments.groupBy("doc").agg(F.sum(length).alias("taken"))
        documents = skew_aware_join(
            self.documents, self.sources, ["source_key"], busyness="source_size"
        )
        return documents.join(sampled_counts, "doc", "left").select(
            F.col("doc").alias(self.id_col),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the training blocks as ``shard``, ``slot`` and ``tokens``."""

        def populate_segments(tokens: Column) -> Column:
            def attach_tokens(segment: Column) -> Column:
                return segment.withField("tokens", _slice(tokens, segment))

            return F.transform("runs", attach_tokens)

        doc_segments = F.collect_list(
            F.struct("shard", "slot", "position", "start", "end")
        )
        texts = (
            docs.select(self.id_col, self.text_col)
            .toDF("doc", "text")
            .dropDuplicates(["doc"])
        )
        sorted_segments = F.sort_array(F.collect_list(F.struct("position", "tokens")))
        return (
            texts.join(
                self.segments.groupBy("doc").agg(doc_segments.alias("runs")), "doc"
            )
            .select(F.inline(let(words(F.col("text")), populate_segments)))
            .groupBy("shard", "slot")
            .agg(F.flatten(sorted_segments["tokens"]).alias("tokens"))
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of ``docs``, one per document and epoch in which it is sampled.

        If an epoch samples only part of a document, the text is reduced to the sampled spans.
        """
        key_col, samples_col, row_num_col = (
            unique_column_name(docs, name) for name in ("doc", "uses", "repeat")
        )
        spans = merge_spans(F.collect_list(F.struct("start", "end")))
        samples_by_doc = (
            self.segments.repartition("doc")
            .groupBy("doc", "epoch", "size")
            .agg(spans.alias("spans"))
            .groupBy(F.col("doc").alias(key_col))
            .agg(F.collect_list(F.struct("spans", "size")).alias(samples_col))
        )
        text = F.col(self.text_col)
        sample = F.col(samples_col)

        def extract_sampled_text(tokens: Column) -> Column:
            token_slices = F.transform(
                sample["spans"], lambda span: _slice(tokens, span)
            )
            return F.array_join(F.flatten(token_slices), "")

        full_text = F.when(total_span_length(sample["spans"]) == sample["size"], text)
        id_window = Window.partitionBy(self.id_col).orderBy(self.id_col)
        return (
            docs.withColumn(row_num_col, F.row_number().over(id_window))
            .filter(F.col(row_num_col) == 1)
            .join(samples_by_doc, F.col(self.id_col) == F.col(key_col))
            .withColumn(samples_col, F.explode(samples_col))
            .withColumn(
                self.text_col,
                full_text.otherwise(
                    let(split_words_with_whitespace(text), extract_sampled_text)
                ),
            )
            .drop(key_col, samples_col, row_num_col)
        )


def plan_source_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = DEFAULT_MIX_SETTINGS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix in which each source contributes its target token count, rounded down.

    ``weights`` must have ``source_col`` and ``weight`` columns. Null is a valid source. Sources
    without a positive weight are not sampled. Texts without words and rows with a null id have size
    0 and are not sampled either. Duplicate rows count as one document.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col(source_col).alias("name")).alias("source_key")
    size = F.size(words(F.when(F.col(id_col).isNotNull(), F.col(text_col)))).cast(
        "long"
    )
    documents = docs.select(F.col(id_col).alias("doc"), source_key, size.alias("size"))
    documents = materialize(documents.distinct(), "document-sizes")
    sources = _compute_token_targets(
        documents, weights.select(source_key, "weight"), settings
    )

    block_start = F.col("block") * settings.block_tokens
    segment_start = F.greatest("offset", block_start)
    segment_end = F.least(
        F.col("offset") + F.col("size"), block_start + F.col("length")
    )
    # Force a sort-merge join: Spark estimates the slots' size before the explode and would broadcast.
    slots = _sample_blocks(sources, settings).hint("merge")
    segments = (
        _pack_documents(documents, settings)
        .join(slots, ["source_key", "block"])
        .filter(segment_start < segment_end)
        .select(
            *("shard", "slot", "source_key", "epoch", "doc", "size"),
            (segment_start - block_start).cast("int").alias("position"),
            (segment_start - F.col("offset")).cast("int").alias("start"),
            (segment_end - F.col("offset")).cast("int").alias("end"),
        )
    )
    return MixPlan(sources, documents, segments, id_col, text_col)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    source_names = docs.select(F.col(source_col).alias("name")).distinct()
    ranked = add_running_totals(
        source_names, [F.asc_nulls_last("name")], {"rank": F.lit(1)}
    )
    weight = F.get(
        F.lit([float(w) for w in pattern]), (F.col("rank") % len(pattern)).cast("int")
    )
    return ranked.select(F.col("name").alias(source_col), weight.alias("weight"))


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, count)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no table or sort.
    """

    def swap_or_not(value: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), count) - value, count)
        swap_hash = F.xxhash64(key, round_index, F.greatest(value, partner))
        return F.when(swap_hash < 0, partner).otherwise(value)

    return F.aggregate(
        F.lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not
    )


def _compute_token_targets(
    documents: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's epoch cap.

    This is water-filling: sources reach their caps in ascending order of size per weight. For each
    source, compute the tokens per unit of weight assuming that only the sources before it are
    capped. The actual rate is the maximum of these candidates.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    source_sizes = documents.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    weights = (
        weights.filter(weight > 0)
        .groupBy("source_key")
        .agg(F.sum(weight).alias("weight"))
    )
    sources = materialize(
        source_sizes.join(weights, "source_key", "left"), "source-sizes"
    )
    totals = sources.agg(F.sum(size), F.sum(F.when(weight > 0, size))).first()
    total_tokens, eligible_tokens = (total or 0 for total in totals)

    sort_keys = [F.desc(size / weight), "source_key"]
    uncapped_totals = add_running_totals(
        sources.filter(weight > 0), sort_keys, {"sizes": size, "weights": weight}
    )
    capped_tokens = settings.max_epochs * (eligible_tokens - F.col("sizes") - size)
    candidate_rates = (settings.total_share * total_tokens - capped_tokens) / (
        F.col("weights") + weight
    )
    tokens_per_weight = uncapped_totals.agg(F.max(candidate_rates)).first()[0] or 0
    target = F.least(
        settings.max_epochs * size, tokens_per_weight * F.coalesce(weight, F.lit(0))
    )
    return sources.select("source_key", size, target.cast("double").alias("target"))


def _pack_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each document's token ``offset`` in its source, with one row per ``block`` it overlaps."""
    sort_keys = [F.xxhash64(F.lit(settings.seed), "doc"), "doc"]
    offset, size = F.col("offset"), F.col("size")
    with_offsets = add_running_totals(
        documents.filter(size > 0), sort_keys, {"offset": size}, ["source_key"]
    )
    first_block, last_block = (
        int_div(position, settings.block_tokens)
        for position in (offset, offset + size - 1)
    )
    return with_offsets.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )


def _sample_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample a source, ``epoch``, ``block`` and ``length`` for every ``shard`` and ``slot``."""
    block_tokens = settings.block_tokens
    size = F.col("source_size")
    quota = F.floor("target")
    full_blocks = int_div(size, block_tokens)
    blocks_per_epoch = ceil_div(size, block_tokens)
    num_draws = int_div(quota, size) * blocks_per_epoch + ceil_div(
        quota % size, block_tokens
    )
    shard_counts = _compute_shard_counts(
        sources.filter(quota > 0).withColumn("draws", num_draws), settings
    )
    slots = _assign_slots(shard_counts, settings)

    epoch = int_div(F.col("draw"), blocks_per_epoch)
    index = F.col("draw") % blocks_per_epoch
    permutation_key = F.xxhash64(F.lit(settings.seed), "source_key", epoch)
    # Keep a source's partial block last, so the tokens sampled so far can be derived from the index.
    block = F.when(
        index < full_blocks, permute(index, full_blocks, permutation_key)
    ).otherwise(index)
    length = F.least(F.lit(block_tokens), quota - epoch * size - index * block_tokens)
    return slots.select(
        *("shard", "slot", "source_key"),
        epoch.alias("epoch"),
        block.alias("block"),
        length.alias("length"),
    )


def _compute_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the block ``count`` per ``shard`` and source by sampling without replacement."""
    num_draws = F.col("draws")
    chunk_start = F.col("low")
    total_draws = sources.agg(F.sum(num_draws)).first()[0] or 1
    chunk_starts = F.sequence(F.lit(0), num_draws - 1, F.lit(_TICKETS_PER_ROW))
    draw_indices = F.sequence(
        chunk_start, F.least(chunk_start + _TICKETS_PER_ROW, num_draws) - 1
    )
    permuted_index = permute(
        F.col("first") + F.col("ticket"), F.lit(total_draws), F.lit(settings.seed)
    )
    return materialize(
        add_running_totals(sources, ["source_key"], {"first": num_draws})
        .withColumn("low", F.explode(chunk_starts))
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source_key", "low"
        )
        .withColumn("ticket", F.explode(draw_indices))
        .withColumn("shard", int_div(permuted_index, settings.shard_blocks))
        .groupBy("shard", "source_key", "source_size", "target")
        .count(),
        "shard-counts",
    )


def _assign_slots(shard_counts: DataFrame, settings: MixSettings) -> DataFrame:
    """Explode counts into rows with a random ``slot`` in the shard and a per-source ``draw`` index."""
    count = F.col("count")
    local_index = F.col("nth")
    shard_window = Window.partitionBy("shard")
    permutation_key = F.xxhash64(F.lit(settings.seed), "shard")
    return (
        add_running_totals(shard_counts, ["shard"], {"drawn": count}, ["source_key"])
        .repartition(shard_counts.sparkSession.sparkContext.defaultParallelism, "shard")
        .withColumn(
            "filled", F.sum(count).over(shard_window.orderBy("source_key")) - count
        )
        .withColumn("slots", F.sum(count).over(shard_window))
        .withColumn("nth", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumn("draw", F.col("drawn") + local_index)
        .withColumn(
            "slot",
            permute(F.col("filled") + local_index, F.col("slots"), permutation_key),
        )
    )


def _slice(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, span["start"] + 1, span["end"] - span["start"])
