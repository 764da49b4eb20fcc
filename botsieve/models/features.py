"""Behavioural features per IP address. The address string itself is never used as a feature.

All metrics come from fixed-size aggregates, so the same code serves batch training and streaming
with small state. The aggregates are integers, so they do not depend on row order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import micros_to_seconds, timestamp_lit, micros_between
from botsieve.functions.integers import bit_mask
from botsieve.functions.rules import event_count_aggs
from botsieve.operators.profiles import merge_count_aggs

INTERVAL_S = 600


def aggregate_interval_activity(events: DataFrame) -> DataFrame:
    """Aggregate complete events by address and arrival-time interval (batch or streaming)."""
    category_bit = bit_mask(F.hash("category_id"))
    return (
        events.groupBy(F.window("arrival_ts", f"{INTERVAL_S} seconds"), "ip")
        .agg(
            *event_count_aggs(),
            # Approximate distinct count via a 64-bit bitmap: accurate when low, saturates at 64.
            F.bit_count(F.bit_or(category_bit)).alias("variety"),
            micros_between(F.min("arrival_ts"), F.max("arrival_ts")).alias(
                "busy_micros"
            ),
        )
        .withColumn("interval_end", F.col("window.end"))
        .drop("window")
    )


def aggregate_address_activity(events: DataFrame) -> DataFrame:
    """Aggregate each address's full history into totals and per-interval peaks."""
    return (
        aggregate_interval_activity(events)
        .groupBy("ip")
        .agg(
            *merge_count_aggs(),
            F.sum("variety").alias("variety"),
            F.sum("busy_micros").alias("busy_micros"),
            F.count("*").alias("intervals"),
            F.max("request_count").alias("peak_requests"),
            F.max("click_count").alias("peak_clicks"),
            F.max("variety").alias("peak_variety"),
        )
    )


def interval_features() -> list[Column]:
    """Return the feature expressions for the output of :func:`aggregate_interval_activity`."""
    count_cols = ("request_count", "click_count", "view_count", "variety")
    return [
        *(F.log1p(name) for name in count_cols),
        _request_share("click_count"),
        _log_mean_gap(F.lit(1)),
    ]


def address_features() -> list[Column]:
    """Return the feature expressions for the output of :func:`aggregate_address_activity`."""
    total_cols = ("request_count", "click_count", "intervals")
    peak_cols = ("peak_requests", "peak_clicks", "peak_variety")
    return [
        *(F.log1p(name) for name in (*total_cols, *peak_cols)),
        _request_share("click_count"),
        _request_share("variety"),
        _log_mean_gap(F.col("intervals")),
    ]


def with_label_set(df: DataFrame, labels: DataFrame, test_from: datetime) -> DataFrame:
    """Add ``is_bot`` and ``label_set``: 'train' if labelled before ``test_from``, else 'test'.

    Addresses with a missing or null label are 'unlabelled'.
    """
    label_set = F.when(
        F.col("labelled_at") < timestamp_lit(test_from), "train"
    ).otherwise("test")
    known_labels = labels.filter(F.col("is_bot").isNotNull())
    joined_df = df.join(
        known_labels.select("ip", "is_bot", label_set.alias("label_set")), "ip", "left"
    )
    return joined_df.fillna("unlabelled", "label_set")


def _request_share(count_col: str) -> Column:
    return F.col(count_col) / F.col("request_count")


def _log_mean_gap(interval_count: Column) -> Column:
    gap_count = F.greatest(F.col("request_count") - interval_count, F.lit(1))
    return F.log1p(micros_to_seconds(F.col("busy_micros")) / gap_count)
