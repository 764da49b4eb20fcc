"""Per-IP behavioural metrics beyond the three detection rules. All reports take complete events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import (
    MICROS_PER_SECOND,
    floor_step,
    micros_to_seconds,
    total_seconds,
)
from botsieve.functions.integers import floor_div
from botsieve.functions.rules import Figures, event_count_aggs, is_click, is_view
from botsieve.operators.asof import forward_fill
from botsieve.operators.islands import sessionize
from botsieve.operators.median import exact_median
from botsieve.operators.profiles import merge_count_aggs
from botsieve.settings import DEFAULT_THRESHOLDS, Thresholds
from botsieve.workspace import materialize

# Session timeout: a longer period of inactivity ends the session.
VISIT_GAP_S = 600


def visits(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_gap_s: int = VISIT_GAP_S,
) -> DataFrame:
    """Sessionize each IP's events at gaps over ``max_gap_s`` and apply the rules per session."""
    session_buckets = sessionize(events, "ip", "ts", max_gap_s)
    grouped = events.groupBy(
        "ip", floor_step("ts", max_gap_s).alias("stretch"), "category_id"
    )
    requests, clicks, views = merge_count_aggs()
    return (
        grouped.agg(*event_count_aggs())
        .join(session_buckets, ["ip", "stretch"])
        .groupBy("ip", "island")
        .agg(
            F.min("first_at").alias("first_ts"),
            F.max("last_at").alias("last_ts"),
            requests,
            F.count_distinct("category_id").alias("categories_count"),
            clicks,
            views,
        )
        .withColumn("flagged", Figures.windowed().flagged(thresholds))
        .drop("island")
    )


def compute_timing_and_diversity_stats(
    events: DataFrame, max_gap_s: int = VISIT_GAP_S
) -> DataFrame:
    """Compute category entropy and inter-event timing statistics for each IP.

    Gaps are the intervals between consecutive events. Zero-length gaps are included, and gaps over
    ``max_gap_s`` are excluded.
    """
    timestamp_counts = events.groupBy("ip", F.unix_micros("ts").alias("at")).agg(
        F.count("*").alias("events")
    )
    timestamp_counts = materialize(
        forward_fill(
            timestamp_counts,
            ["ip"],
            F.lit(True),
            max_gap_s * MICROS_PER_SECOND,
            strictly_before=True,
        ).select("ip", "at", "events", F.col("distance").alias("gap")),
        "gaps",
    )
    # A timestamp with n events contributes one preceding gap and n - 1 zero-length gaps.
    gaps = timestamp_counts.select("ip", "gap", F.lit(1).alias("times")).union(
        timestamp_counts.select("ip", F.lit(0), F.col("events") - 1)
    )
    return (
        _compute_category_diversity(events)
        .join(_compute_inter_event_stats(timestamp_counts), "ip")
        .join(exact_median(gaps, "ip", F.col("gap"), F.col("times")), "ip", "left")
        .select(
            "ip",
            "request_count",
            "click_share",
            "category_entropy",
            "peak_per_second",
            micros_to_seconds(F.col("median")).alias("median_gap_s"),
            "stddev_gap_s",
        )
    )


def compute_click_latency_stats(
    events: DataFrame, lookback_s: int = VISIT_GAP_S, quick_click_s: int = 1
) -> DataFrame:
    """Match each click to the IP's latest view in that category and aggregate latency per IP.

    Humans view an advert before clicking it and take time to react, so unmatched or very quick
    clicks suggest a bot.
    """
    timeline = (
        events.filter(is_click() | is_view())
        .groupBy("ip", "category_id", F.unix_micros("ts").alias("at"))
        .agg(
            F.count_if(is_click()).alias("clicks"), F.bool_or(is_view()).alias("viewed")
        )
    )
    view_marker = F.when(F.col("viewed"), True)
    clicks = F.col("clicks")
    latency = F.col("distance")
    matched_clicks = F.sum(F.when(latency.isNotNull(), clicks))
    total_latency_s = total_seconds(latency.cast("decimal(18,0)") * clicks)
    is_quick = latency < quick_click_s * MICROS_PER_SECOND
    return (
        forward_fill(
            timeline,
            ["ip", "category_id"],
            view_marker,
            lookback_s * MICROS_PER_SECOND - 1,
        )
        .filter(clicks > 0)
        .groupBy("ip")
        .agg(
            F.sum(clicks).alias("click_count"),
            F.sum(F.when(latency.isNull(), clicks).otherwise(0)).alias(
                "unmatched_clicks"
            ),
            F.sum(F.when(is_quick, clicks).otherwise(0)).alias("quick_clicks"),
            (total_latency_s / matched_clicks).alias("mean_reaction_s"),
        )
    )


def _compute_category_diversity(events: DataFrame) -> DataFrame:
    category_requests = F.col("request_count")
    total = F.sum(category_requests)
    entropy = (
        F.log2(total) - F.sum(category_requests * F.log2(category_requests)) / total
    )
    return (
        events.groupBy("ip", "category_id")
        .agg(*event_count_aggs())
        .groupBy("ip")
        .agg(
            total.alias("request_count"),
            (F.sum("click_count") / total).alias("click_share"),
            F.when(F.count("*") > 1, entropy).otherwise(0.0).alias("category_entropy"),
        )
    )


def _compute_inter_event_stats(timestamp_counts: DataFrame) -> DataFrame:
    # Decimal arithmetic on whole microseconds keeps the variance exact: equal gaps give exactly 0.
    gap = F.col("gap")
    gap_count = F.sum("gaps")
    gap_sum = F.sum("total").cast("decimal(18,0)")
    stddev_numerator = F.sqrt(F.sum("squares") * gap_count - gap_sum * gap_sum)
    return (
        timestamp_counts.groupBy("ip", floor_div(F.col("at"), MICROS_PER_SECOND))
        .agg(
            F.sum("events").alias("events"),
            (F.sum(F.col("events") - 1) + F.count(gap)).alias("gaps"),
            F.coalesce(F.sum(gap), F.lit(0)).alias("total"),
            F.coalesce(F.sum(gap.cast("decimal(14,0)") * gap), F.lit(0)).alias(
                "squares"
            ),
        )
        .groupBy("ip")
        .agg(
            F.max("events").alias("peak_per_second"),
            micros_to_seconds(F.try_divide(stddev_numerator, gap_count)).alias(
                "stddev_gap_s"
            ),
        )
    )
