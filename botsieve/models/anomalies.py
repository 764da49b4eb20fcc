"""Compute an unsupervised anomaly score for each IP address."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.models.features import aggregate_address_activity, address_features
from botsieve.operators.numbering import add_row_numbers
from botsieve.workspace import materialize

# Added to the correlation matrix's diagonal so that collinear features cannot make it singular.
_RIDGE = 0.05


def score_anomalies(
    events: DataFrame, outlier_fraction: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return each address's Mahalanobis distance from the feature means as ``anomaly_score``.

    ``is_outlier`` flags exactly the top ``outlier_fraction`` of addresses, rounded up. Ties are
    broken by ascending ``ip``.
    """
    features = {f"feature_{i}": column for i, column in enumerate(address_features())}
    features_df = materialize(
        aggregate_address_activity(events)
        .withColumns(features)
        .select("ip", "request_count", *features),
        "features",
    )
    count, means, covariance = features_df.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in features)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in features))
                for a in features
            )
        ),
    ).first()
    distance = (
        _mahalanobis(list(features), means, np.array(covariance))
        if count
        else F.lit(0.0)
    )
    scored_df = features_df.select(
        "ip", "request_count", distance.alias("anomaly_score")
    )
    ranked_df = add_row_numbers(scored_df, [], [F.desc("anomaly_score"), "ip"], "place")
    outlier_count = math.ceil(count * outlier_fraction)
    return ranked_df.select(
        *scored_df.columns, (F.col("place") <= outlier_count).alias("is_outlier")
    )


def _mahalanobis(
    feature_cols: list[str], means: list[float], covariance: np.ndarray
) -> Column:
    variances = np.maximum(np.diag(covariance), 1e-12)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.diag(variances))
    )
    centred = [F.col(name) - mean for name, mean in zip(feature_cols, means)]
    whitened = (
        sum(deviation * weight for deviation, weight in zip(centred, weights[: i + 1]))
        for i, weights in enumerate(whitening.tolist())
    )
    return F.sqrt(sum(F.pow(component, 2) for component in whitened))
