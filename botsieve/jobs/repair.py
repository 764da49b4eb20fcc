"""Repair events whose producers sent ``unix_time`` in the wrong unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.wire import TimeUnit
from botsieve.operators.decode import decode_records
from botsieve.operators.events import filter_complete_events
from botsieve.sinks.tables import SnapshotTable

# Magnitude bounds used to infer the unit. Values between the seconds and microseconds ranges are
# milliseconds and need no repair.
_MAX_SECONDS_EXCLUSIVE = 10**11
_MIN_MICROSECONDS = 10**14
_MAX_MICROSECONDS_EXCLUSIVE = 10**17


def repair_time_units(records: DataFrame, output: SnapshotTable) -> DataFrame:
    """Correct ``ts`` for events sent in seconds or microseconds, then write and return them."""
    unix_time = F.col("unix_time")
    unit = F.when(
        unix_time.between(1 - _MAX_SECONDS_EXCLUSIVE, _MAX_SECONDS_EXCLUSIVE - 1),
        "seconds",
    ).when(
        unix_time.between(_MIN_MICROSECONDS, _MAX_MICROSECONDS_EXCLUSIVE - 1)
        | unix_time.between(1 - _MAX_MICROSECONDS_EXCLUSIVE, -_MIN_MICROSECONDS),
        "microseconds",
    )
    corrected_ts = F.when(
        unit == "seconds", TimeUnit.SECONDS.to_timestamp(unix_time)
    ).when(unit == "microseconds", TimeUnit.MICROSECONDS.to_timestamp(unix_time))
    repaired = decode_records(records).withColumns(
        {"time_unit": unit, "ts": corrected_ts}
    )
    return output.replace(filter_complete_events(repaired).drop("payload", "reason"))
