"""Cluster IP addresses by behaviour using k-means."""

from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.profiles import ip_profiles
from botsieve.sinks.tables import SnapshotTable
from botsieve.workspace import cached, materialize

FEATURES = ("log_requests", "log_categories", "click_share")

_POINTS_PER_TASK = 100_000


def cluster_addresses(
    events: DataFrame,
    model_table: SnapshotTable,
    num_clusters: int = 6,
    restarts: int = 6,
) -> DataFrame:
    """Return each address's ``cluster_no`` and its ``distance`` from that cluster's centroid.

    Features are standardised and clusters are numbered in centroid order. The centroids are written
    to ``model_table``, with the scaling parameters in its notes. Most addresses have duplicate
    feature vectors, so k-means runs on weighted distinct points, which makes restarts cheap.
    """
    profiles = ip_profiles(events).select(
        "ip",
        "request_count",
        F.log("request_count").alias("log_requests"),
        F.log("categories_count").alias("log_categories"),
        (F.col("click_count") / F.col("request_count")).alias("click_share"),
    )
    scaled_df, scaling = _standardise(materialize(profiles, "profiles"))
    points = materialize(
        scaled_df.groupBy(*FEATURES).agg(F.count("*").alias("weight")), "points"
    )
    if points.isEmpty():
        return scaled_df.select("ip", "request_count").withColumns(
            {"cluster_no": F.lit(0), "distance": F.lit(0.0)}
        )

    best_model = _fit_best_kmeans(points, num_clusters, restarts)
    weight = F.col("weight")
    centroid = F.array(
        *(F.sum(F.col(name) * weight) / F.sum(weight) for name in FEATURES)
    )
    centroids = model_table.replace(
        best_model.transform(_with_feature_vector(points))
        .groupBy("prediction")
        .agg(centroid.alias("mean"))
        .agg(
            F.sort_array(F.collect_list(F.struct("mean", "prediction"))).alias(
                "clusters"
            )
        )
        .select(F.posexplode("clusters").alias("cluster_no", "cluster"))
        .select("cluster_no", "cluster.*"),
        notes=scaling,
    )
    squared_diffs = (
        F.pow(F.col(name) - F.col("mean")[i], 2) for i, name in enumerate(FEATURES)
    )
    return (
        best_model.transform(_with_feature_vector(scaled_df))
        .join(F.broadcast(centroids.limit(num_clusters)), "prediction")
        .select(
            "ip",
            "request_count",
            "cluster_no",
            F.sqrt(sum(squared_diffs)).alias("distance"),
        )
    )


def _standardise(df: DataFrame) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """Return the z-scored features (0 for a constant feature) and the scaling parameters."""

    def build_stats_agg(name: str) -> Column:
        # Rounding error can give a constant feature a non-zero stddev, so compare min and max.
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        return F.struct(F.avg(name).alias("mean"), stddev.alias("spread")).alias(name)

    scaling = df.agg(*map(build_stats_agg, FEATURES)).first().asDict(recursive=True)
    scaled_cols = {
        name: (
            (F.col(name) - stats["mean"]) / stats["spread"]
            if stats["spread"]
            else F.lit(0.0)
        )
        for name, stats in scaling.items()
    }
    return df.withColumns(scaled_cols), scaling


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, restarts: int
) -> KMeansModel:
    """Return the lowest-cost model from a fixed set of initialisations, regardless of data size."""
    point_count, mean_weight = points.agg(F.count("*"), F.avg("weight")).first()

    def prepare_vectors(df: DataFrame) -> DataFrame:
        # Seeded initialisation is only reproducible with the same partitioning and row order.
        partitioned_df = df.repartition(point_count // _POINTS_PER_TASK + 1, *FEATURES)
        return _with_feature_vector(partitioned_df.sortWithinPartitions(*FEATURES))

    def fit(seed: int, init_mode: str, vectors: DataFrame) -> KMeansModel:
        # Unlike the default solver, the row solver handles fewer than k initial centroids.
        params = {"weightCol": "weight", "solver": "row", "maxIter": 100, "tol": 1e-3}
        return KMeans(k=num_clusters, seed=seed, initMode=init_mode, **params).fit(
            vectors
        )

    # Spark ignores weights when sampling initial centroids, so replicate high-weight points.
    num_replicas = F.ceil(F.col("weight") / mean_weight)
    replica_weight = F.explode(
        F.array_repeat(F.col("weight") / num_replicas, num_replicas.cast("int"))
    )
    with cached(
        prepare_vectors(points.withColumn("weight", replica_weight))
    ) as weighted_df:
        weighted_df.count()
        init_configs = zip(range(restarts), cycle(["random", "k-means||"]))
        # With at most k distinct points, only initialising from them is guaranteed to use them all.
        runs = [
            *((*config, weighted_df) for config in init_configs),
            (restarts, "random", prepare_vectors(points)),
        ]
        with ThreadPoolExecutor() as pool:
            models = list(pool.map(lambda args: fit(*args), runs))
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))
