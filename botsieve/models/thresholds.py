"""Tune the three rule thresholds by grid search over labelled addresses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.models.features import with_label_set
from botsieve.operators.profiles import peak_window_metrics
from botsieve.settings import DEFAULT_TIMING, Thresholds, Timing

MAX_THRESHOLDS = Thresholds(max_requests=60, max_categories=20, max_ratio=10)

_METRICS = ("requests", "categories", "ratio")
_COUNT_COLUMNS = ("train_ips", "train_bots", "test_ips", "test_bots")


def learn_thresholds(
    events: DataFrame,
    labels: DataFrame,
    test_from: datetime,
    max_thresholds: Thresholds = MAX_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return one row with the integer thresholds (1 to ``max_thresholds``) of best training F1.

    Ties go to the most lenient thresholds. Each address is counted once, at the lowest thresholds
    it passes; cumulative sums along the three axes then give the passing addresses at every grid
    point. After the initial count, the cost depends only on the grid size.
    """
    # An overflow bucket above each maximum holds the addresses that fail at every threshold.
    overflow_buckets = {
        f"max_{name}": getattr(max_thresholds, f"max_{name}") + 1 for name in _METRICS
    }
    min_passing_limits = {
        limit: F.least(
            F.greatest(f"peak_{name}", F.lit(1)), F.lit(overflow_buckets[limit])
        ).cast("int")
        for name, limit in zip(_METRICS, overflow_buckets)
    }
    is_train, is_test = (F.col("label_set") == name for name in ("train", "test"))
    conditions = (
        is_train,
        is_train & F.col("is_bot"),
        is_test,
        is_test & F.col("is_bot"),
    )
    counts = (
        with_label_set(peak_window_metrics(events, timing), labels, test_from)
        .withColumns(min_passing_limits)
        .groupBy(*overflow_buckets)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            )
        )
    )

    grid = events.sparkSession.range(1, numPartitions=1).drop("id")
    for limit, end in overflow_buckets.items():
        grid = grid.withColumn(limit, F.explode(F.sequence(F.lit(1), F.lit(end))))
    passing_counts = grid.join(counts, list(overflow_buckets), "left").fillna(0)
    for limit in overflow_buckets:
        axis_window = Window.partitionBy(
            *(other for other in overflow_buckets if other != limit)
        ).orderBy(limit)
        passing_counts = passing_counts.withColumns(
            {name: F.sum(name).over(axis_window) for name in _COUNT_COLUMNS}
        )

    totals = counts.agg(
        F.struct(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    ).scalar()
    for limit, end in overflow_buckets.items():
        passing_counts = passing_counts.filter(F.col(limit) < end)
    return (
        passing_counts.withColumn("everyone", totals)
        .select(
            *overflow_buckets,
            _f1_score("train").alias("train_f1"),
            _f1_score("test").alias("test_f1"),
        )
        .orderBy(F.desc("train_f1"), *(F.desc(limit) for limit in overflow_buckets))
        .limit(1)
    )


def _f1_score(label_set: str) -> Column:
    ips_col = f"{label_set}_ips"
    bots_col = f"{label_set}_bots"
    totals = F.col("everyone")
    predicted_positives = totals[ips_col] - F.col(ips_col)
    true_positives = totals[bots_col] - F.col(bots_col)
    return F.coalesce(
        F.try_divide(2 * true_positives, predicted_positives + totals[bots_col]),
        F.lit(0.0),
    )
