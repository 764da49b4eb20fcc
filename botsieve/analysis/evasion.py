"""Reports on bots that evade the rules. All take complete events and use the windowed detector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.addresses import is_ipv4, extract_subnet
from botsieve.functions.epoch import step_to_timestamp
from botsieve.functions.rules import Figures, exceeds_limit
from botsieve.operators.islands import with_island_id
from botsieve.operators.profiles import (
    COUNT_COLUMNS,
    ticks_per_block,
    count_events_by_cell,
    explode_windows,
    profile_spans,
    windowed_spans,
    windowed_tick_range,
)
from botsieve.operators.sweep import AggregateSpec, span_length, sweep_line_aggregate
from botsieve.operators.tick_masks import has_tick, union_masks, with_masks
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing


def find_near_limit_addresses(
    events: DataFrame,
    min_requests: int = 16,
    min_windows: int = 20,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Find never-flagged IPs that reach ``min_requests`` events in at least ``min_windows`` windows."""
    candidate_spans = (
        windowed_spans(events, timing)
        .withColumn("flagged", Figures.windowed().flagged(thresholds))
        .filter(F.col("flagged") | (F.col("request_count") >= min_requests))
    )
    return (
        with_island_id(
            candidate_spans, "ip", F.col("first_tick"), F.col("last_tick"), max_gap=1
        )
        .groupBy("ip", "island")
        .agg(
            F.sum(span_length()).alias("run"),
            F.max("request_count").alias("peak"),
            F.bool_or("flagged").alias("flagged"),
        )
        .groupBy("ip")
        .agg(
            F.sum("run").alias("near_windows"),
            F.max("run").alias("longest_run"),
            F.max("peak").alias("peak_requests"),
            F.bool_or("flagged").alias("flagged"),
        )
        .filter(~F.col("flagged") & (F.col("near_windows") >= min_windows))
        .drop("flagged")
    )


def find_clicks_without_views(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Find IPs with unflagged zero-view windows that would exceed the ratio limit given one view."""
    is_flagged = Figures.windowed().flagged(thresholds)
    clicks = F.col("click_count")
    is_missed = (
        ~is_flagged
        & (F.col("view_count") == 0)
        & exceeds_limit(clicks, thresholds.max_ratio)
    )
    first_missed_tick = F.min(F.when(is_missed, F.col("first_tick")))
    return (
        windowed_spans(events, timing)
        .filter(is_flagged | is_missed)
        .groupBy("ip")
        .agg(
            F.sum(F.when(is_missed, span_length())).alias("missed_windows"),
            F.max(F.when(is_missed, clicks)).alias("peak_clicks"),
            step_to_timestamp(first_missed_tick, timing.slide_s).alias(
                "first_window_end"
            ),
            F.bool_or(is_flagged).alias("ever_flagged"),
        )
        .filter(F.col("missed_windows").isNotNull())
    )


def find_suspicious_subnets(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Find windows in which the combined traffic of a /24 subnet's unflagged IPs violates a rule."""
    cells = count_events_by_cell(
        events.filter(is_ipv4(F.col("ip"))), windowed_tick_range(timing)
    )
    metrics = Figures.windowed()
    flagged_spans = profile_spans(cells, timing).filter(metrics.flagged(thresholds))
    unflagged_cells = _exclude_span_ticks(cells, flagged_spans).withColumn(
        "subnet", extract_subnet(F.col("ip"))
    )
    subnet_spec = AggregateSpec(
        F.col("first_tick"),
        F.col("last_tick"),
        sums={name: F.col(name) for name in COUNT_COLUMNS},
        distinct={"ip_count": F.col("ip"), "categories_count": F.col("category_id")},
    )
    flagged_subnets = (
        sweep_line_aggregate(
            unflagged_cells, ["subnet"], [subnet_spec], ticks_per_block(timing)
        )
        .filter(metrics.flagged(thresholds))
        .select("first_tick", "last_tick", "subnet", "ip_count", *metrics.columns())
    )
    return explode_windows(flagged_subnets, timing).drop("window_start")


def _exclude_span_ticks(cells: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the ticks covered by each IP's spans from that IP's cells.

    Only the few cells at a span boundary overlap partially; these are exploded to one row per tick.
    """
    overlap_mask = F.col("mask").bitwiseAND(F.coalesce("taken", F.lit(0)))
    ticks_to_explode = F.when(overlap_mask != 0, F.sequence("first_tick", "last_tick"))
    tick = F.col("tick")
    return (
        with_masks(cells)
        .join(union_masks(spans, "ip", "taken"), ["ip", "word"], "left")
        .filter(overlap_mask != F.col("mask"))
        .withColumn("tick", F.explode_outer(ticks_to_explode))
        .filter(~has_tick(F.col("taken"), tick))
        .withColumns(
            {name: F.coalesce(tick, name) for name in ("first_tick", "last_tick")}
        )
    )
