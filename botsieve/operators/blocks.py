"""Derive blocklist state from the log of blocklist writes.

A write blocks its address from ``blocked_at`` until the TTL expires (end exclusive). Writes are
upserts: the latest one overwrites all metrics of the earlier ones and resets the TTL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.epoch import add_seconds
from botsieve.operators.islands import sessionize
from botsieve.settings import DEFAULT_TTL_S

METRIC_COLUMNS = ("request_count", "click_view_ratio", "categories_count")
ENTRY_COLUMNS = ("ip", *METRIC_COLUMNS, "blocked_at", "expires_at")

# On equal timestamps, a row with a null write id (such as a manual entry) has the lowest priority.
WRITE_ORDER = ("blocked_at", "write_id")


def latest(
    df: DataFrame, keys: Sequence[str] = ("ip",), order: Sequence[str] = WRITE_ORDER
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*").select(*df.columns)
    )


def with_expiry(writes: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    return writes.withColumn("expires_at", add_seconds("blocked_at", ttl_s))


def is_unexpired(now: Column, ttl_s: int = DEFAULT_TTL_S) -> Column:
    return F.col("blocked_at") > add_seconds(now, -ttl_s)


def is_active(now: Column, ttl_s: int = DEFAULT_TTL_S) -> Column:
    return (F.col("blocked_at") <= now) & is_unexpired(now, ttl_s)


def get_active_writes(
    writes: DataFrame, now: Column, ttl_s: int = DEFAULT_TTL_S
) -> DataFrame:
    """Return the blocklist as of ``now``. Only writes from the preceding TTL are read."""
    return with_expiry(latest(writes.filter(is_active(now, ttl_s))), ttl_s).select(
        *ENTRY_COLUMNS
    )


def get_writes_effective_from(
    writes: DataFrame, now: Column, ttl_s: int = DEFAULT_TTL_S
) -> DataFrame:
    """Return the deduplicated writes that a lookup at or after ``now`` can match."""
    candidates = writes.filter(is_unexpired(now, ttl_s)).withColumn(
        "in_force_at", F.greatest("blocked_at", now)
    )
    return latest(candidates, ["ip", "in_force_at"]).drop("in_force_at")


def merge_block_periods(
    writes: DataFrame, ttl_s: int = DEFAULT_TTL_S, write_id: str = "write_id"
) -> DataFrame:
    """Merge each address's overlapping or adjacent blocks into continuous periods.

    The output column ``writes`` is the distinct count of the ``write_id`` column in each period.
    """
    write_count = F.count_distinct(write_id).alias("writes")
    peak_requests = F.max("request_count").alias("peak_requests")
    return (
        sessionize(writes, "ip", "blocked_at", ttl_s, write_count, peak_requests)
        .groupBy("ip", "island")
        .agg(
            F.min("first_at").alias("blocked_from"),
            add_seconds(F.max("last_at"), ttl_s).alias("blocked_until"),
            F.sum("writes").alias("writes"),
            F.max("peak_requests").alias("peak_requests"),
        )
        .drop("island")
    )
