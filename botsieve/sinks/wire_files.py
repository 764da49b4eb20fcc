"""Sink for JSON Lines event files."""

from pyspark.sql import DataFrame

from botsieve.functions.wire import TimeUnit, serialize_event


def append_wire_lines(
    events: DataFrame, folder: str, unit: TimeUnit = TimeUnit.SECONDS
) -> None:
    """Append complete events to ``folder`` as new text files, one event per line."""
    events.select(serialize_event(unit.from_timestamp("ts"))).write.mode("append").text(
        folder
    )
