"""Timestamp arithmetic on epoch microseconds: exact, valid before 1970, time zone independent."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.integers import ceil_div, floor_div

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3_600
DAY_S = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_micros(dt: datetime) -> int:
    """Convert ``dt``, which must be timezone-aware, to microseconds since the epoch."""
    return (dt - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def floor_step(ts: Column | str, step_s: int) -> Column:
    """Return the number of ``step_s``-second steps from the epoch to ``ts``, rounded down."""
    return floor_div(F.unix_micros(ts), step_s * MICROS_PER_SECOND)


def ceil_step(ts: Column | str, step_s: int) -> Column:
    """Return the number of ``step_s``-second steps from the epoch to ``ts``, rounded up."""
    return ceil_div(F.unix_micros(ts), step_s * MICROS_PER_SECOND)


def step_to_timestamp(step: Column, step_s: int) -> Column:
    """Return the start timestamp of step number ``step``."""
    return F.timestamp_seconds(step * step_s)


def utc_hour(ts: Column | str) -> Column:
    return step_to_timestamp(floor_step(ts, HOUR_S), HOUR_S)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(floor_step(ts, DAY_S).cast("int"))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    return micros.cast("double") / MICROS_PER_SECOND


def total_seconds(micros: Column) -> Column:
    """Aggregate durations into total seconds, summing exact decimals to avoid 64-bit overflow."""
    return micros_to_seconds(F.sum(micros.cast("decimal(28,0)")))
