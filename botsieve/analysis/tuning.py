"""Backtests of alternative thresholds and durations. All reports take complete events."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import MICROS_PER_SECOND, floor_step, total_seconds
from botsieve.functions.integers import floor_div
from botsieve.functions.rules import Figures, exceeds_limit, is_click
from botsieve.operators.events import is_future
from botsieve.operators.islands import sessionize
from botsieve.operators.joins import cross_join_options, skew_aware_join
from botsieve.operators.profiles import (
    count_events_by_cell,
    peak_window_metrics,
    build_profile_layer,
    profile_spans,
    windowed_spans,
    windowed_tick_range,
)
from botsieve.operators.sweep import AggregateSpec, span_length
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.workspace import materialize

DURATIONS_S = (60, 300, 600, 1800, 3600)
WATERMARK_DELAYS_S = (0, 60, 300, 660, 1800, 3600)
UPPER_PER_MILLES = (500, 900, 950, 990, 999)


def score_rule_sets(
    events: DataFrame,
    rule_sets: DataFrame,
    labels: DataFrame,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Compute precision and recall on the labelled IPs for each candidate set of thresholds."""
    peak_histogram = (
        peak_window_metrics(events, timing)
        .join(labels, "ip", "left")
        .groupBy("peak_requests", "peak_categories", "peak_ratio", "is_bot")
        .agg(F.count("*").alias("ips"))
    )
    is_flagged = (
        exceeds_limit(F.col("peak_requests"), F.col("max_requests"))
        | exceeds_limit(F.col("peak_categories"), F.col("max_categories"))
        | exceeds_limit(F.col("peak_ratio"), F.col("max_ratio"))
    )
    is_bot = F.col("is_bot")
    ip_count = F.col("ips")
    true_positives = F.col("true_positives")
    confusion_counts = (
        cross_join_options(peak_histogram, rule_sets)
        .groupBy("rule_set_id")
        .agg(
            _sum_or_zero(ip_count, is_flagged).alias("flagged_ips"),
            _sum_or_zero(ip_count, is_flagged & is_bot).alias("true_positives"),
            _sum_or_zero(ip_count, is_flagged & ~is_bot).alias("false_positives"),
            _sum_or_zero(ip_count, ~is_flagged & is_bot).alias("false_negatives"),
        )
    )
    return (
        rule_sets.select("rule_set_id")
        .join(confusion_counts, "rule_set_id", "left")
        .fillna(0)
        .withColumn(
            "precision_score",
            F.try_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall_score",
            F.try_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )


def compute_metric_quantiles(
    events: DataFrame,
    per_milles: Sequence[int] = UPPER_PER_MILLES,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Compute quantiles of the three rule metrics over all window profiles, to calibrate thresholds.

    The quantiles are exact and are read from a histogram. Reaching a value of n takes at least n
    events, so the histogram grows only with the square root of the traffic volume.
    """
    metrics = Figures.windowed()
    metric_map = F.create_map(
        *(F.lit("requests"), metrics.requests),
        *(F.lit("categories"), metrics.categories),
        *(F.lit("ratio"), metrics.ratio),
    )
    metric_window = Window.partitionBy("metric")
    return (
        windowed_spans(events, timing)
        .select(
            F.explode(metric_map).alias("metric", "value"),
            span_length().alias("profiles"),
        )
        .groupBy("metric", "value")
        .agg(F.sum("profiles").alias("profiles"))
        .withColumn("reached", F.sum("profiles").over(metric_window.orderBy("value")))
        .withColumn("profile_count", F.sum("profiles").over(metric_window))
        .withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .filter(F.col("reached") * 1000 >= F.col("profile_count") * F.col("per_mille"))
        .groupBy("metric", "per_mille", "profile_count")
        .agg(F.min("value").alias("estimate"))
    )


def compare_window_lengths(
    events: DataFrame,
    lengths_s: Sequence[int] = DURATIONS_S,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Count detections per window length, and the IPs gained and lost relative to ``timing``."""
    cells = count_events_by_cell(
        events, {"first_tick": windowed_tick_range(timing)["first_tick"]}
    )
    all_lengths_s = sorted({*lengths_s, timing.window_s})
    longest_timing = replace(timing, window_s=all_lengths_s[-1])

    def build_spec(length_s: int) -> AggregateSpec:
        candidate_timing = replace(timing, window_s=length_s)
        return replace(
            build_profile_layer(),
            last_tick=F.col("first_tick") + (candidate_timing.window_ticks - 1),
        )

    def find_flagged_spans(length_s: int) -> DataFrame:
        # The longest window's tick blocks cover every shorter window, so one shuffle is reused.
        spans = profile_spans(
            cells,
            longest_timing,
            build_spec(length_s),
            reach=build_spec(longest_timing.window_s),
        )
        spans = spans.filter(Figures.windowed().flagged(thresholds))
        return spans.select(
            "ip", F.lit(length_s).alias("length"), span_length().alias("windows")
        )

    def build_detection_aggs(length_s: int) -> dict[str, Column]:
        windows = F.col(str(length_s))
        baseline_windows = F.col(str(timing.window_s))
        return {
            "detections": _sum_or_zero(windows),
            "flagged_ips": F.count_if(windows > 0),
            "gained_ips": F.count_if((windows > 0) & (baseline_windows == 0)),
            "lost_ips": F.count_if((windows == 0) & (baseline_windows > 0)),
        }

    windows_by_ip = (
        reduce(DataFrame.unionByName, map(find_flagged_spans, all_lengths_s))
        .groupBy("ip")
        .agg(
            *(
                _sum_or_zero(F.col("windows"), F.col("length") == n).alias(str(n))
                for n in all_lengths_s
            )
        )
    )
    return _aggregate_per_setting(
        windows_by_ip, "window_seconds", lengths_s, build_detection_aggs
    )


def compare_block_ttls(
    writes: DataFrame, events: DataFrame, ttls_s: Sequence[int] = DURATIONS_S
) -> DataFrame:
    """Compute the total blocked time and blocked traffic for each block TTL.

    The block periods for all TTLs derive from those of the shortest: a longer TTL extends a period
    until it merges with the next. The events are therefore joined with the periods only once.
    """
    max_ttl_micros = max(ttls_s) * MICROS_PER_SECOND
    first_write = F.col("first")
    last_write = F.col("last")
    gap_to_next = F.col("pause")
    periods = (
        sessionize(writes, "ip", "blocked_at", min(ttls_s))
        .groupBy("ip", "island")
        .agg(
            F.unix_micros(F.min("first_at")).alias("first"),
            F.unix_micros(F.max("last_at")).alias("last"),
        )
        .withColumn(
            "pause",
            F.lead(first_write).over(Window.partitionBy("ip").orderBy(first_write))
            - last_write,
        )
    )
    periods = materialize(periods, "periods")
    max_end = last_write + F.least(gap_to_next, F.lit(max_ttl_micros))
    arrival_micros = F.unix_micros("arrival_ts")
    time_buckets = F.sequence(
        floor_div(first_write, max_ttl_micros), floor_div(max_end - 1, max_ttl_micros)
    )
    candidate_events = skew_aware_join(
        events.withColumn("stretch", floor_div(arrival_micros, max_ttl_micros)),
        periods.withColumn("stretch", F.explode(time_buckets)),
        ["ip", "stretch"],
    ).filter((first_write <= arrival_micros) & (arrival_micros < max_end))

    def build_period_aggs(ttl_s: int) -> dict[str, Column]:
        ttl_micros = F.lit(ttl_s * MICROS_PER_SECOND)
        blocked_seconds = total_seconds(
            last_write - first_write + F.least(gap_to_next, ttl_micros)
        )
        return {
            "period_count": F.count_if(
                gap_to_next.isNull() | (gap_to_next > ttl_micros)
            ),
            "blocked_seconds": F.coalesce(blocked_seconds, F.lit(0.0)),
        }

    def build_traffic_aggs(ttl_s: int) -> dict[str, Column]:
        is_blocked = arrival_micros < last_write + ttl_s * MICROS_PER_SECOND
        return {
            "stopped_events": F.count_if(is_blocked),
            "stopped_clicks": F.count_if(is_blocked & is_click()),
        }

    period_stats = _aggregate_per_setting(
        periods, "lifetime_seconds", ttls_s, build_period_aggs
    )
    traffic_stats = _aggregate_per_setting(
        candidate_events, "lifetime_seconds", ttls_s, build_traffic_aggs
    )
    return period_stats.join(traffic_stats, "lifetime_seconds")


def compare_watermark_delays(
    events: DataFrame,
    delays_s: Sequence[int] = WATERMARK_DELAYS_S,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Count the late data the windowed detector would drop under each watermark delay.

    Assumes one micro-batch per slide interval.
    """
    window_ticks = timing.window_ticks
    arrivals = (
        events.filter(~is_future(F.col("arrival_ts")))
        .groupBy(
            floor_step("arrival_ts", timing.slide_s).alias("batch"),
            floor_step("ts", timing.slide_s).alias("pane"),
        )
        .agg(F.count("*").alias("events"))
    )
    # This unpartitioned window sorts one row per batch, so it scales with time range, not traffic.
    prior_batches_window = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_panes = arrivals.groupBy("batch").agg(
        F.max(F.max("pane")).over(prior_batches_window).alias("front")
    )
    lateness_ticks = F.coalesce(F.col("front") - F.col("pane"), F.lit(0))

    def build_late_data_aggs(delay_s: int) -> dict[str, Column]:
        if delay_s % timing.slide_s:
            raise ValueError(f"the delay {delay_s} s is not a multiple of the slide")
        lost_windows = F.least(
            F.greatest(lateness_ticks - delay_s // timing.slide_s, F.lit(0)),
            F.lit(window_ticks),
        )
        event_count = F.col("events")
        return {
            "intact_events": _sum_or_zero(event_count, lost_windows == 0),
            "partly_lost_events": _sum_or_zero(
                event_count, lost_windows.between(1, window_ticks - 1)
            ),
            "fully_lost_events": _sum_or_zero(
                event_count, lost_windows == window_ticks
            ),
            "lost_windows": _sum_or_zero(event_count * lost_windows),
        }

    return _aggregate_per_setting(
        arrivals.join(prior_max_panes, "batch"),
        "delay_seconds",
        delays_s,
        build_late_data_aggs,
    )


def _sum_or_zero(value: Column, condition: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``condition``, returning 0 instead of null for no rows."""
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def _aggregate_per_setting(
    df: DataFrame,
    setting_name: str,
    values: Sequence[int],
    build_aggs: Callable[[int], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate ``df`` for all values of a setting in one pass and return one row per value."""
    results = (
        F.struct(
            F.lit(value).alias(setting_name),
            *(agg.alias(name) for name, agg in build_aggs(value).items()),
        )
        for value in values
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
