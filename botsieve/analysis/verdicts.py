"""Reports on why, when and on what evidence IPs are flagged. All require complete events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import (
    MICROS_PER_SECOND,
    floor_step,
    micros_to_seconds,
    micros_between,
    step_to_timestamp,
)
from botsieve.functions.integers import floor_div
from botsieve.functions.rules import (
    Figures,
    event_count_aggs,
    is_click,
    is_view,
    whole_ratio,
)
from botsieve.operators.events import EVENT_FIELDS, is_future
from botsieve.operators.joins import skew_aware_join
from botsieve.operators.numbering import add_row_numbers
from botsieve.operators.partitions import repartition_by_key
from botsieve.operators.profiles import (
    WINDOWS_PER_BLOCK,
    count_events_by_cell,
    explode_windows,
    build_profile_layer,
    profile_spans,
    merge_count_aggs,
    trailing_spans,
    trailing_tick_range,
    windowed_spans,
    windowed_tick_range,
)
from botsieve.operators.sweep import span_length, sweep_line_aggregate
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.workspace import materialize

# Number of salts per IP and time bucket, so that pruning a hot IP is spread across tasks.
_PARTS_PER_BUCKET = 128


def count_rule_combinations(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Count window profiles and distinct IPs for each combination of violated rules."""
    violations = Figures.windowed().breaches(thresholds)
    return (
        windowed_spans(events, timing)
        .withColumns(violations)
        .groupBy(*violations)
        .agg(
            F.sum(span_length()).alias("profile_count"),
            F.count_distinct("ip").alias("ip_count"),
        )
    )


def find_detector_disagreements(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return the (tick, IP) pairs flagged by exactly one of the two detectors."""
    non_future_ticks = {
        name: F.when(~is_future(F.col("arrival_ts")), tick)
        for name, tick in windowed_tick_range(timing, "windowed_").items()
    }
    cells = count_events_by_cell(
        events, non_future_ticks | trailing_tick_range(timing, "trailing_")
    )
    windowed = Figures.windowed("windowed_")
    trailing = Figures.trailing("trailing_")
    flagged_by = F.when(windowed.flagged(thresholds), "windowed").otherwise("trailing")
    spans = (
        profile_spans(
            cells,
            timing,
            build_profile_layer("windowed_"),
            build_profile_layer("trailing_"),
        )
        .filter(windowed.flagged(thresholds) != trailing.flagged(thresholds))
        .select(
            "first_tick",
            "last_tick",
            "ip",
            flagged_by.alias("flagged_by"),
            windowed.requests.alias("windowed_requests"),
            trailing.requests.alias("trailing_requests"),
        )
    )
    return (
        explode_windows(spans, timing)
        .drop("window_start")
        .withColumnRenamed("window_end", "tick")
    )


def find_detections_caused_by_duplicates(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return the windowed detections that disappear when events are deduplicated."""
    tick_range = windowed_tick_range(timing)
    dedup_aggs = {
        "single_requests": F.count("*"),
        "single_clicks": F.count_if(is_click()),
        "single_views": F.count_if(is_view()),
    }
    cells = (
        events.groupBy(*EVENT_FIELDS)
        .agg(*event_count_aggs())
        .withColumns(tick_range)
        .groupBy("ip", "category_id", *tick_range)
        .agg(
            *merge_count_aggs(),
            *(count.alias(name) for name, count in dedup_aggs.items())
        )
    )
    raw_metrics = Figures.windowed()
    requests, clicks, views = (F.col(name) for name in dedup_aggs)
    dedup_metrics = Figures(
        requests, raw_metrics.categories, whole_ratio(clicks, views)
    )
    spans = (
        profile_spans(
            cells,
            timing,
            build_profile_layer(**{name: F.col(name) for name in dedup_aggs}),
        )
        .filter(raw_metrics.flagged(thresholds) & ~dedup_metrics.flagged(thresholds))
        .select(
            "first_tick",
            "last_tick",
            "ip",
            raw_metrics.requests.alias("raw_requests"),
            raw_metrics.ratio.alias("raw_ratio"),
            dedup_metrics.requests.alias("distinct_requests"),
            dedup_metrics.ratio.alias("distinct_ratio"),
        )
    )
    return explode_windows(spans, timing).drop("window_start")


def find_first_violations(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return the earliest event time at which each IP's trailing window violates a rule."""
    # Use two ticks per microsecond: old events leave the window on the even tick and new events
    # enter on the odd one. A span starting on an odd tick is thus the window as of an event.
    window_ticks = 2 * timing.window_s * MICROS_PER_SECOND
    first_tick = F.col("first_tick")
    cells = count_events_by_cell(events, {"first_tick": F.unix_micros("ts") * 2 + 1})
    if thresholds.max_requests is not None:
        # Prune cells preceded by over max_requests others in a window: they follow the first violation.
        time_bucket = floor_div(first_tick, window_ticks)
        salted_key = F.xxhash64(
            "ip", time_bucket, F.pmod(F.xxhash64(first_tick), F.lit(_PARTS_PER_BUCKET))
        )
        rank_window = Window.partitionBy("part", "ip", time_bucket).orderBy(first_tick)
        salted_cells = repartition_by_key(cells.withColumn("part", salted_key), "part")
        ranked = salted_cells.withColumn("place", F.rank().over(rank_window))
        cells = ranked.filter(F.col("place") <= thresholds.max_requests + 1)
    cells = cells.withColumn("last_tick", first_tick + (window_ticks - 2))
    metrics = Figures.trailing()
    breach_ts = F.timestamp_micros(floor_div(first_tick, 2)).alias("breach_ts")
    return (
        sweep_line_aggregate(
            cells, ["ip"], [build_profile_layer()], WINDOWS_PER_BLOCK * window_ticks
        )
        .filter((first_tick % 2 != 0) & metrics.flagged(thresholds))
        .groupBy("ip")
        .agg(F.min(F.struct(breach_ts, *metrics.columns())).alias("breach"))
        .select("ip", "breach.*")
    )


def compute_time_to_detection(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return each bot's trailing-detector latency and its clicks before and after detection."""
    first_detections = (
        trailing_spans(events, timing)
        .filter(Figures.trailing().flagged(thresholds))
        .groupBy("ip")
        .agg(F.min("first_tick").alias("caught"))
    )
    first_tick, last_tick = trailing_tick_range(timing).values()
    arrivals = events.groupBy(
        "ip",
        first_tick.alias("arrived"),
        F.greatest(last_tick, first_tick - 1).alias("last_seen"),
    ).agg(F.min("arrival_ts").alias("earliest"), F.count_if(is_click()).alias("clicks"))

    before_detection = F.col("arrived") <= F.col("caught")
    in_detection_window = before_detection & (F.col("caught") <= F.col("last_seen"))
    detected_at = step_to_timestamp(F.min("caught"), timing.slide_s)
    latency = micros_between(
        F.min(F.when(in_detection_window, F.col("earliest"))), detected_at
    )
    return (
        arrivals.join(first_detections, "ip")
        .groupBy("ip")
        .agg(
            detected_at.alias("first_tick"),
            micros_to_seconds(latency).alias("latency_s"),
            F.sum(F.when(before_detection, F.col("clicks")).otherwise(0)).alias(
                "clicks_before"
            ),
            F.sum(F.when(~before_detection, F.col("clicks")).otherwise(0)).alias(
                "clicks_after"
            ),
        )
    )


def evidence(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Return the events in each bot's flagged window with the most requests, numbered in order.

    Ties are broken in favor of the latest window.
    """
    peak_tick = F.max(F.struct("request_count", "last_tick"))["last_tick"]
    window_end = F.col("window_end")
    end_bucket = floor_step(window_end, timing.window_s)
    peak_windows = (
        windowed_spans(events, timing)
        .filter(Figures.windowed().flagged(thresholds))
        .groupBy("ip")
        .agg(step_to_timestamp(peak_tick, timing.slide_s).alias("window_end"))
        .withColumn("stretch", F.explode(F.array(end_bucket - 1, end_bucket)))
    )
    detail_columns = ["window_end", "event_id", "ts", "category_id", "event_type"]
    bucketed_events = events.withColumn("stretch", floor_step("ts", timing.window_s))
    peak_events = (
        skew_aware_join(
            bucketed_events, materialize(peak_windows, "strongest"), ["ip", "stretch"]
        )
        .filter(
            micros_between("ts", window_end).between(
                1, timing.window_s * MICROS_PER_SECOND
            )
        )
        .select("ip", *detail_columns)
    )
    return add_row_numbers(peak_events, ["ip"], ["ts", "event_id"], "seq").select(
        "ip", "seq", *detail_columns
    )
