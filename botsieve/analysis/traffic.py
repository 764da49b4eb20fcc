"""Traffic breakdowns by IP and category. All reports take complete events."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import (
    HOUR_S,
    floor_step,
    step_to_timestamp,
    utc_date,
    utc_hour,
)
from botsieve.functions.rules import Figures, event_count_aggs, is_click
from botsieve.operators.profiles import (
    count_events_by_cell,
    profile_spans,
    windowed_tick_range,
)
from botsieve.operators.tick_masks import has_tick, union_masks, word_index
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.workspace import materialize


def get_hourly_top_addresses(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` IPs by request count per event-time hour, with their traffic share."""
    events_with_hour = events.withColumn("hour_start", utc_hour("ts"))
    hourly_totals = events_with_hour.groupBy("hour_start").agg(
        F.count("*").alias("hour_events")
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("request_count"), "ip"
    )
    return (
        events_with_hour.groupBy("hour_start", "ip")
        .agg(*event_count_aggs())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(hourly_totals, "hour_start")
        .select(
            "hour_start",
            "place",
            "ip",
            "request_count",
            "click_count",
            (F.col("request_count") / F.col("hour_events")).alias("traffic_share"),
        )
    )


def find_daily_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find IPs with at least ``min_share`` of a day's arrivals, using a fixed-size sketch.

    The error in each share is under half the ``tolerance``, so every IP that reaches ``min_share``
    is reported, and no IP more than ``tolerance`` below it is.
    """
    # The error of a frequent-items sketch is under 3.5 / num_counters of the total event count.
    num_counters = math.ceil(8 / tolerance)
    max_results = math.ceil(1 / (min_share - tolerance))
    top_k = F.call_function(
        "approx_top_k", F.col("ip"), F.lit(max_results), F.lit(num_counters)
    )
    return (
        events.groupBy(utc_date("arrival_ts").alias("arrival_date"))
        .agg(F.count("*").alias("day_events"), top_k.alias("top"))
        .select(
            "arrival_date",
            "day_events",
            F.inline("top").alias("ip", "request_estimate"),
        )
        .filter(
            F.col("request_estimate")
            >= F.col("day_events") * (min_share - tolerance / 2)
        )
        .select("arrival_date", "ip", "day_events", "request_estimate")
    )


def compute_bot_share_by_category(
    events: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Compute daily total and bot clicks and views per category, and the click rate excluding bots.

    An event counts as bot traffic if its IP is flagged in any window that contains the event.
    """
    cell_keys = windowed_tick_range(timing) | {"event_date": utc_date("ts")}
    cells = materialize(count_events_by_cell(events, cell_keys), "cells")
    first_tick = F.col("first_tick")
    # A bot event's first window is inside a flagged span or less than one window length before it.
    bot_spans = (
        profile_spans(cells, timing)
        .filter(Figures.windowed().flagged(thresholds))
        .withColumn("first_tick", first_tick - (timing.window_ticks - 1))
    )
    is_bot = has_tick(F.col("tainted"), first_tick)
    clicks = F.col("click_count")
    views = F.col("view_count")
    clean_click_rate = F.try_divide(
        clicks - F.col("bot_clicks"), views - F.col("bot_views")
    )
    return (
        cells.withColumn("word", word_index(first_tick))
        .join(
            materialize(union_masks(bot_spans, "ip", "tainted"), "masks"),
            ["ip", "word"],
            "left",
        )
        .groupBy("event_date", "category_id")
        .agg(
            F.sum(clicks).alias("click_count"),
            F.sum(views).alias("view_count"),
            F.sum(F.when(is_bot, clicks).otherwise(0)).alias("bot_clicks"),
            F.sum(F.when(is_bot, views).otherwise(0)).alias("bot_views"),
        )
        .withColumn("clean_click_rate", clean_click_rate)
    )


def detect_click_spikes(
    events: DataFrame, min_clicks: int = 20, factor: int = 5, baseline_hours: int = 24
) -> DataFrame:
    """Find hours when a category's clicks exceed ``min_clicks`` and ``factor`` times the baseline.

    The baseline is the hourly mean over the previous ``baseline_hours``, including zero-click hours.
    """
    top_clicker = F.min(F.struct((-F.col("clicks")).alias("deficit"), "ip"))
    baseline_window = (
        Window.partitionBy("category_id")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    clicks = F.col("click_count")
    baseline_total = F.col("earlier_clicks")
    return (
        events.filter(is_click())
        .groupBy("category_id", floor_step("ts", HOUR_S).alias("hour"), "ip")
        .agg(F.count("*").alias("clicks"))
        .groupBy("category_id", "hour")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.count("*").alias("ip_count"),
            top_clicker.alias("leader"),
        )
        .withColumn(
            "earlier_clicks", F.coalesce(F.sum(clicks).over(baseline_window), F.lit(0))
        )
        .filter(
            (clicks > min_clicks) & (clicks * baseline_hours > baseline_total * factor)
        )
        .select(
            "category_id",
            step_to_timestamp(F.col("hour"), HOUR_S).alias("hour_start"),
            clicks,
            (baseline_total / baseline_hours).alias("baseline_clicks"),
            "ip_count",
            F.col("leader.ip").alias("top_ip"),
            (-F.col("leader.deficit")).alias("top_ip_clicks"),
        )
    )
