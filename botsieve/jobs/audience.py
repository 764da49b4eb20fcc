"""Approximate distinct IP counts per day and category, from stored, mergeable HLL sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import utc_date
from botsieve.sinks.tables import SnapshotTable

# 2^13 registers: at most 8 KB per sketch, for a relative standard error of 1.1%.
_REGISTER_BITS = 13


def write_sketches(events: DataFrame, output: SnapshotTable) -> None:
    """Write the event count and an HLL sketch of the IPs for each date and category."""
    # Hash first: the sketch would skip the empty string, which must count as a distinct IP.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), _REGISTER_BITS)
    grouped = events.groupBy("category_id", utc_date("ts").alias("event_date"))
    output.replace(
        grouped.agg(F.count("*").alias("request_count"), sketch.alias("ips"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs at each ``grain``: 'date_category', 'date', 'category' and 'all'."""
    grains = F.lit(["date_category", "category", "date", "all"])
    return (
        sketches.cube("category_id", "event_date")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("request_count").alias("request_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("ip_estimate"),
        )
        .select("grain", "event_date", "category_id", "request_count", "ip_estimate")
    )
