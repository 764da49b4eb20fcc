"""Train a bot classifier on labelled addresses, to also detect bots that exceed no threshold.

The model is a logistic regression on the features and their pairwise products. Its optimum is
unique and Newton's method converges in about ten iterations, so training is reproducible
regardless of how the rows are partitioned.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.models.features import (
    aggregate_address_activity,
    address_features,
    aggregate_interval_activity,
    interval_features,
    with_label_set,
)
from botsieve.sinks.tables import SnapshotTable
from botsieve.workspace import cached, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClassificationMetrics:
    """Class counts and evaluation metrics. ``auc`` is None unless both classes are present."""

    bots: int
    others: int
    f1: float
    auc: float | None


def classify_addresses(
    events: DataFrame, labels: DataFrame, test_from: datetime, output_dir: str
) -> DataFrame:
    """Train on the labels before ``test_from``, then score every address with the saved model.

    The model and the scores are written to ``output_dir``, which must be a new directory. Test set
    metrics are logged and stored in the notes of the score table.
    """
    activity = materialize(
        with_label_set(aggregate_address_activity(events), labels, test_from),
        "activity",
    )
    train(activity, address_features(), f"{output_dir}/model")
    scored_df = score(activity, address_features(), f"{output_dir}/model").withColumn(
        "predicted_bot", F.col("score") >= 0.5
    )
    metrics = evaluate_predictions(scored_df.filter(F.col("label_set") == "test"))
    logger.info("bot classifier on held-out addresses: %s", metrics)
    return SnapshotTable(events.sparkSession, f"{output_dir}/scores").replace(
        scored_df.select("ip", "label_set", "score", "predicted_bot"),
        notes=asdict(metrics),
    )


def train_interval_model(
    events: DataFrame, labels: DataFrame, test_from: datetime, path: str
) -> None:
    """Train and save a model that scores an address per interval, for streaming inference."""
    train(
        with_label_set(aggregate_interval_activity(events), labels, test_from),
        interval_features(),
        path,
    )


def train(activity: DataFrame, features: Sequence[Column], path: str) -> None:
    """Fit ``is_bot`` on the rows of the 'train' set and save the model to a new path."""
    train_df = activity.filter(F.col("label_set") == "train").select(
        F.array(*features).alias("inputs"),
        F.col("is_bot").cast("double").alias("label"),
    )
    # A prior of one all-zero example per class keeps the fit well defined when labels are scarce.
    prior_df = activity.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)), F.col("id").cast("double")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, predictionCol="score"
    )
    with cached(train_df.union(prior_df)) as cached_df:
        estimator.fit(_with_polynomial_features(cached_df)).save(path)


def score(activity: DataFrame, features: Sequence[Column], path: str) -> DataFrame:
    """Add ``score``, the bot probability from the model at ``path`` (batch or streaming)."""
    features_df = _with_polynomial_features(
        activity.withColumn("inputs", F.array(*features))
    )
    return (
        GeneralizedLinearRegressionModel.load(path)
        .transform(features_df)
        .drop("inputs", "features")
    )


def evaluate_predictions(scored_df: DataFrame) -> ClassificationMetrics:
    """Evaluate ``score`` and ``predicted_bot`` against the ``is_bot`` label."""
    is_bot = F.col("is_bot")
    predicted = F.col("predicted_bot")
    positives, negatives, predicted_positives, true_positives = scored_df.agg(
        F.count_if(is_bot),
        F.count_if(~is_bot),
        F.count_if(predicted),
        F.count_if(is_bot & predicted),
    ).first()
    auc = None
    if positives and negatives:
        eval_df = scored_df.select("score", is_bot.cast("double").alias("label"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(eval_df)
    return ClassificationMetrics(
        positives,
        negatives,
        (
            2 * true_positives / (predicted_positives + positives)
            if true_positives
            else 0.0
        ),
        auc,
    )


def _with_polynomial_features(df: DataFrame) -> DataFrame:
    expansion = PolynomialExpansion(degree=2, inputCol="inputs", outputCol="features")
    return expansion.transform(
        df.withColumn("inputs", array_to_vector(F.col("inputs")))
    )
