"""Predefined queries over a stored corpus, each with the signature ``query(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.columns import total_span_length, words
from botsieve.llm.embedding_dedup import find_near_duplicate_vectors
from botsieve.llm.jaccard_join import cluster_near_duplicates
from botsieve.llm.line_dedup import remove_repeated_lines
from botsieve.llm.mixing import MixPlan, assign_cyclic_weights, plan_source_mix
from botsieve.llm.piece_model import PieceModel
from botsieve.llm.sentence_pieces import round_trip
from botsieve.llm.sharding import assign_shards
from botsieve.llm.substring_dedup import remove_repeated_substrings
from botsieve.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from botsieve.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_COUNT = 40
ROW_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.5
PIECE_MODEL_FILE = "piece_bpe_32k.model"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_IS_HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def spread(docs: DataFrame) -> DataFrame:
    """Prepare a corpus for Python UDFs, repartitioning it if it has fewer partitions than cores.

    Also sets the session's Arrow batch size limit if it is unset, because each task holds several
    copies of a batch in memory.
    """
    spark = docs.sparkSession
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, None) or "4m"
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    return plan_source_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def load_default_piece_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceModel:
    """Load the 32k SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    model_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return PieceModel.load(spark, f"{model_dir}/{PIECE_MODEL_FILE}")


def train_default_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the stored labels, excluding the 20% held-out test split."""
    labels = read(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~F.expr(_IS_HELD_OUT)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    return plan_default_mix(read(spark, data_dir, "documents")).usage()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen three-line windows removed."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "text", total_span_length(F.col("removed_lines")).alias("n_removed")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id",
        "class_id",
        "n_links",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component within its label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), group_col="label"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        words(F.col("text")).alias("kept"),
        total_span_length(F.col("removed_words")).alias("n_removed"),
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    tokenized = round_trip(F.col("text"), load_default_piece_model(spark))
    return (
        _read_texts(spark, data_dir)
        .select("doc_id", tokenized.alias("coded"))
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256),
            F.sha2("coded.decoded", 256),
        )
        .toDF("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assignments = assign_shards(
        doc_sizes, SHARD_COUNT, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    return assignments.select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, train_default_toxicity_model(docs, data_dir)).select(
        "doc_id",
        F.expr(_IS_HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents").select("doc_id", "text"))
