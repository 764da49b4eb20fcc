"""Per-IP profiles: counts of requests, distinct categories, clicks and views.

Sliding-window profiles are built in two steps. Events are first aggregated into *cells*, one per
IP, category and range of ticks in which the events are visible. Each input split is pre-aggregated
before merging, and the number of cells per IP, category and tick is bounded regardless of traffic.
A sweep-line aggregation then turns the cells into *spans*, tick ranges over which the profile is
constant (see :mod:`botsieve.operators.sweep`).

A tick is the number of slide intervals since the epoch. A window is identified by its end tick.
All functions in this module expect complete events.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import (
    ceil_step,
    floor_step,
    add_seconds,
    step_to_timestamp,
)
from botsieve.functions.rules import Figures, event_count_aggs
from botsieve.operators.partitions import aggregate_by, has_skewed_group
from botsieve.operators.sweep import AggregateSpec, explode_ticks, sweep_line_aggregate
from botsieve.settings import DEFAULT_TIMING, Timing

COUNT_COLUMNS = ("request_count", "click_count", "view_count")
PROFILE_COLUMNS = ("request_count", "categories_count", "click_count", "view_count")

# At this block length, about one cell in six is duplicated across a block boundary.
WINDOWS_PER_BLOCK = 6

# Number of salt buckets used to split an IP's block by category. A few thousand categories need
# no salting; set this if a single IP may use millions.
CATEGORY_SALTS_SETTING = "spark.botsieve.categorySalts"


def merge_count_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial event counts."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def windowed_tick_range(timing: Timing, prefix: str = "") -> dict[str, Column]:
    """Return the range of ticks whose event-time window ``[tick - window, tick)`` has the event."""
    pane = floor_step("ts", timing.slide_s)
    return {
        f"{prefix}first_tick": pane + 1,
        f"{prefix}last_tick": pane + timing.window_ticks,
    }


def trailing_tick_range(
    timing: Timing, prefix: str = "", arrival: str = "arrival_ts"
) -> dict[str, Column]:
    """Return the tick range from an event's arrival until it expires by arrival or event time."""
    expires_at = F.least(
        add_seconds(arrival, timing.arrival_window_s),
        add_seconds("ts", timing.window_s),
    )
    return {
        f"{prefix}first_tick": ceil_step(arrival, timing.slide_s),
        f"{prefix}last_tick": ceil_step(expires_at, timing.slide_s) - 1,
    }


def count_events_by_cell(
    events: DataFrame, tick_cols: dict[str, Column], handle_skew: bool = True
) -> DataFrame:
    """Count events by IP, category and the given tick columns."""
    cell_keys = ["ip", "category_id", *tick_cols]
    return aggregate_by(
        events.withColumns(tick_cols),
        cell_keys,
        event_count_aggs(),
        merge_count_aggs(),
        handle_skew,
    )


def has_skewed_cell(events: DataFrame, timing: Timing) -> bool:
    """Return whether either detector has a cell with too many events for one task to aggregate.

    Pass the result as ``handle_skew``, which only affects performance. If the events are cheap to
    rescan, this trades a shuffle for a scan.
    """
    tick_ranges = (windowed_tick_range(timing), trailing_tick_range(timing))
    return has_skewed_group(
        events,
        *(["ip", "category_id", *tick_cols.values()] for tick_cols in tick_ranges),
    )


def build_profile_layer(prefix: str = "", **extra_sums: Column) -> AggregateSpec:
    """Build the aggregate spec that profiles cells over the tick columns named with ``prefix``."""
    return AggregateSpec(
        first_tick=F.col(f"{prefix}first_tick"),
        last_tick=F.col(f"{prefix}last_tick"),
        sums={f"{prefix}{name}": F.col(name) for name in COUNT_COLUMNS} | extra_sums,
        distinct={f"{prefix}categories_count": F.col("category_id")},
    )


def ticks_per_block(timing: Timing) -> int:
    return WINDOWS_PER_BLOCK * timing.window_ticks


def profile_spans(
    cells: DataFrame,
    timing: Timing,
    *specs: AggregateSpec,
    reach: AggregateSpec | None = None,
) -> DataFrame:
    """Aggregate cells into constant-profile spans per IP, using the basic profile by default."""
    num_salts = int(cells.sparkSession.conf.get(CATEGORY_SALTS_SETTING, "1"))
    salt = F.pmod(F.hash("category_id"), F.lit(num_salts)) if num_salts > 1 else None
    return sweep_line_aggregate(
        cells,
        ["ip"],
        specs or [build_profile_layer()],
        ticks_per_block(timing),
        salt,
        reach,
    )


def windowed_spans(
    events: DataFrame, timing: Timing = DEFAULT_TIMING, handle_skew: bool = True
) -> DataFrame:
    """Return per-IP profile spans for the windowed detector."""
    return _build_event_spans(events, windowed_tick_range(timing), timing, handle_skew)


def trailing_spans(
    events: DataFrame, timing: Timing = DEFAULT_TIMING, handle_skew: bool = True
) -> DataFrame:
    """Return per-IP profile spans for the trailing detector."""
    return _build_event_spans(events, trailing_tick_range(timing), timing, handle_skew)


def _build_event_spans(
    events: DataFrame, tick_cols: dict[str, Column], timing: Timing, handle_skew: bool
) -> DataFrame:
    # The range length has low cardinality, so it compresses better in a shuffle than the end tick.
    first_tick = tick_cols["first_tick"]
    last_tick = tick_cols["last_tick"]
    cells = count_events_by_cell(
        events,
        {"first_tick": first_tick, "more_ticks": last_tick - first_tick},
        handle_skew,
    )
    spec = replace(
        build_profile_layer(), last_tick=F.col("first_tick") + F.col("more_ticks")
    )
    return profile_spans(cells, timing, spec)


def explode_windows(spans: DataFrame, timing: Timing) -> DataFrame:
    """Explode spans to one row per window, prepending ``window_start`` and ``window_end``."""
    other_cols = [
        name for name in spans.columns if name not in ("first_tick", "last_tick")
    ]
    tick = F.col("_tick")
    return spans.select(explode_ticks().alias("_tick"), *other_cols).select(
        step_to_timestamp(tick - timing.window_ticks, timing.slide_s).alias(
            "window_start"
        ),
        step_to_timestamp(tick, timing.slide_s).alias("window_end"),
        *other_cols,
    )


def window_profiles(events: DataFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Return each IP's profile for every sliding window that contains one of its events."""
    ratio = Figures.windowed().ratio.cast("double").alias("click_view_ratio")
    profiles = explode_windows(windowed_spans(events, timing), timing)
    return profiles.select("window_start", "window_end", "ip", *PROFILE_COLUMNS, ratio)


def ip_profiles(events: DataFrame) -> DataFrame:
    """Return each IP's profile over all ``events``, including both ratios and its time range."""
    return (
        events.groupBy("ip")
        .agg(
            *event_count_aggs(),
            F.count_distinct("category_id").alias("categories_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            "ip",
            *PROFILE_COLUMNS,
            Figures.trailing().ratio.alias("fractional_ratio"),
            Figures.windowed().ratio.alias("whole_ratio"),
            "first_ts",
            "last_ts",
        )
    )


def peak_window_metrics(
    events: DataFrame, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return the maximum of each metric across all windows, per IP.

    The rules are independent, so these three values determine whether any given thresholds flag
    the IP.
    """
    metrics = Figures.windowed()
    return (
        windowed_spans(events, timing)
        .groupBy("ip")
        .agg(
            F.max(metrics.requests).alias("peak_requests"),
            F.max(metrics.categories).alias("peak_categories"),
            F.max(metrics.ratio).alias("peak_ratio"),
        )
    )
