"""Row filters on typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import add_seconds

EVENT_FIELDS = ("ip", "ts", "category_id", "event_type")


def is_complete() -> Column:
    """Return whether all four event fields are non-null. Empty strings count as present."""
    has_ip, has_ts, has_category_id, has_event_type = (
        F.col(name).isNotNull() for name in EVENT_FIELDS
    )
    return has_ip & has_ts & has_category_id & has_event_type


def filter_complete_events(events: DataFrame) -> DataFrame:
    return events.filter(is_complete())


def is_future(now: Column) -> Column:
    """Return whether the event time is at or after ``now``."""
    return F.col("ts") >= now


def is_stale(now: Column, max_age_s: int) -> Column:
    """Return whether the event is at least ``max_age_s`` seconds old at ``now``."""
    return F.col("ts") <= add_seconds(now, -max_age_s)


def drop_future_events(events: DataFrame, now: Column | None = None) -> DataFrame:
    """Drop future-dated events and add the reference time as ``seen_at``.

    ``now`` is a fixed timestamp, a column such as the arrival time, or by default the wall clock.
    Apply this before any watermark, since one far-future event would close every window.
    """
    timestamped_df = events.withColumn(
        "seen_at", F.current_timestamp() if now is None else now
    )
    return timestamped_df.filter(~is_future(F.col("seen_at")))
