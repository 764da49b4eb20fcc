"""Classify URLs with allow and block rules, falling back to a character n-gram model."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.frames import unique_column_name

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def train_url_model(
    labelled_df: DataFrame,
    max_rows: int = 100_000,
    num_features: int = 2**16,
    reg_param: float = 1e-4,
    url_col: str = "url",
    label_col: str = "blocked",
) -> LogisticRegressionModel | None:
    """Fit a logistic regression to the hashed character n-grams of hosts and paths.

    Trains on at most ``max_rows`` distinct rows, sampled by hash. Rows with a null URL or label are
    skipped. Returns None unless the sample contains both classes.
    """
    examples = labelled_df.select(url_col, F.col(label_col).cast("double")).toDF(
        "url", "label"
    )
    examples = (
        examples.dropna().distinct().orderBy(F.xxhash64("url"), "label").limit(max_rows)
    )
    if examples.select("label").distinct().count() < 2:
        return None
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
    )
    return estimator.fit(_with_features(examples, num_features))


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` to every row.

    The longest matching rule takes precedence, with ties resolved in favor of blocking. If no rule
    matches, a score of at least ``threshold`` blocks the URL. The score is 0 if ``model`` is None.
    A URL that is null or lacks ``://`` gets an empty host and path, and is scored normally. No
    shuffle is required.
    """
    row_col = unique_column_name(pages, "row")
    urls = pages.select(F.struct("*").alias(row_col), F.col(url_col).alias("url"))
    score = F.lit(0.0)
    if model is not None:
        urls = model.transform(_with_features(urls, model.numFeatures))
        score = vector_to_array(F.col("probability"))[1]
    url = F.col("url")
    scored_df = urls.withColumns(
        {
            "host": extract_url_host(url),
            "path": extract_url_path(url),
            "block_score": score,
        }
    )
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    classified_df = scored_df.withColumn("fit", _match_best_rule(rules)).withColumns(
        {"rule": F.col("fit.name"), "verdict": F.coalesce("fit.verdict", model_verdict)}
    )
    output_row = F.col(row_col)
    for name in ("host", "path", "rule", "verdict", "block_score"):
        output_row = output_row.withField(name, F.col(name))
    return classified_df.select(output_row.alias(row_col)).select(f"{row_col}.*")


def _match_best_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), F.col("host"))
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _with_features(urls: DataFrame, num_features: int) -> DataFrame:
    def extract_ngrams(url_part: Column, prefix: str) -> Column:
        padded = F.concat(F.lit("^"), url_part, F.lit("$"))
        patterns = (F.lit(f"(?s)(?=(.{{{length}}})).") for length in _NGRAM_LENGTHS)
        ngrams = F.concat(
            *(F.regexp_extract_all(padded, pattern, 1) for pattern in patterns)
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(prefix), ngram))

    url = F.col("url")
    url_ngrams = F.concat(
        extract_ngrams(extract_url_host(url), "host:"),
        extract_ngrams(F.lower(extract_url_path(url)), "path:"),
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="grams", outputCol="hashed"
    )
    normalizer = Normalizer(inputCol="hashed", outputCol="features")
    return normalizer.transform(
        hashing_tf.transform(urls.withColumn("grams", url_ngrams))
    )
