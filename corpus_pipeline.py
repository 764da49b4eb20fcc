"""Turn raw documents into token ids: filter toxic text, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the ``documents`` and ``labels`` tables. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.columns import WORD_PATTERN
from botsieve.llm.jaccard_join import drop_near_duplicates
from botsieve.llm.line_dedup import remove_repeated_lines
from botsieve.llm.sentence_pieces import round_trip
from botsieve.llm.toxicity import score_toxicity
from botsieve.workspace import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the stored labels and drop documents more likely toxic than not."""
    docs = queries.spread(docs)
    scored = score_toxicity(docs, queries.train_default_toxicity_model(docs, sf_dir))
    return _to_documents(scored.filter(F.col("toxicity") < queries.TOXICITY_THRESHOLD))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, and drop documents that this leaves without any words."""
    should_keep = (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    return _to_documents(remove_repeated_lines(docs).filter(should_keep))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return _to_documents(drop_near_duplicates(queries.spread(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Empty documents are never sampled."""
    return _to_documents(queries.plan_default_mix(docs).rows(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and flag whether its token ids decode back to the original text."""
    encoded = round_trip(F.col("text"), queries.load_default_piece_model(spark))
    return (
        queries.spread(docs)
        .withColumn("coded", encoded)
        .select(
            *("doc_id", "lang", "source"),
            F.size("coded.ids").cast("long").alias("n_tokens"),
            F.col("coded.ids").alias("token_ids"),
            (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias(
                "round_trips"
            ),
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared scratch directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs


def _to_documents(df: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)
