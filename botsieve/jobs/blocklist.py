"""Maintain the blocklist and its write log, and publish them for downstream enforcement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import ceil_step, step_to_timestamp
from botsieve.operators.asof import as_of_join
from botsieve.operators.blocks import (
    ENTRY_COLUMNS,
    WRITE_ORDER,
    latest,
    with_expiry,
    get_writes_effective_from,
)
from botsieve.operators.bloom import BloomFilter
from botsieve.operators.events import is_complete
from botsieve.settings import DEFAULT_TTL_S
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.tables import SnapshotTable

_FILTER_WORDS_PER_FILE = 8_000_000


def merge_writes(blocklist: TableBlocklist, writes: DataFrame) -> DataFrame:
    """Upsert ``writes``; return each row with its ``outcome``: 'inserted', 'updated' or 'kept'."""
    row_version = F.struct(*WRITE_ORDER)
    previous_rows = blocklist.rows().select("ip", row_version.alias("before"))
    blocklist.upsert(writes)
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(row_version), "kept")
        .otherwise("updated")
    )
    joined = blocklist.rows().join(previous_rows, "ip", "left")
    return joined.select(*ENTRY_COLUMNS, outcome.alias("outcome"))


def compact_log(
    log: SnapshotTable, now: Column, ttl_s: int = DEFAULT_TTL_S
) -> DataFrame:
    """Drop expired, superseded and duplicate writes. Lookups from ``now`` onward are unaffected."""
    return log.replace(get_writes_effective_from(log.read(), now, ttl_s))


def publish_changes(
    writes: DataFrame,
    output: SnapshotTable,
    interval_s: int = 300,
    ttl_s: int = DEFAULT_TTL_S,
) -> DataFrame:
    """Write and return the change feed ('add', 'renew', 'remove') between successive publications."""
    start_step = F.col("appears")
    expiry_step = F.col("lapses")
    writes_with_steps = with_expiry(
        writes.select("ip", *WRITE_ORDER), ttl_s
    ).withColumns(
        {
            "appears": ceil_step("blocked_at", interval_s),
            "lapses": ceil_step("expires_at", interval_s),
        }
    )
    # Only the latest write per IP before each publication is visible to consumers.
    published = latest(writes_with_steps, ["ip", "appears"]).filter(
        start_step < expiry_step
    )
    ip_window = Window.partitionBy("ip").orderBy(start_step)
    upsert_type = F.when(
        F.lag(expiry_step).over(ip_window) >= start_step, "renew"
    ).otherwise("add")
    removal_type = F.when(
        F.lead(start_step).over(ip_window) <= expiry_step, None
    ).otherwise("remove")

    is_upsert = F.col("change_type") != "remove"
    changes = (
        published.withColumn(
            "kinds", F.array_compact(F.array(upsert_type, removal_type))
        )
        .withColumn("change_type", F.explode("kinds"))
        .select(
            step_to_timestamp(
                F.when(is_upsert, start_step).otherwise(expiry_step), interval_s
            ).alias("published_at"),
            "ip",
            "change_type",
            *(
                F.when(is_upsert, F.col(name)).alias(name)
                for name in ("write_id", "expires_at")
            ),
        )
    )
    return output.replace(changes.sortWithinPartitions("published_at"))


def write_traffic_by_verdict(
    raw_events: DataFrame,
    writes: DataFrame,
    output: SnapshotTable,
    ttl_s: int = DEFAULT_TTL_S,
) -> DataFrame:
    """Write raw events partitioned by ``verdict``: 'invalid', 'blocked' (on arrival) or 'clean'.

    Blocked rows include the ``write_id`` of the matching blocklist write.
    """
    matched = as_of_join(
        raw_events,
        writes,
        "ip",
        left_time="arrival_ts",
        right_time="blocked_at",
        value="write_id",
        within_s=ttl_s,
    )
    verdict = (
        F.when(~is_complete(), "invalid")
        .when(F.col("write_id").isNotNull(), "blocked")
        .otherwise("clean")
    )
    classified = matched.withColumns(
        {"write_id": F.when(is_complete(), F.col("write_id")), "verdict": verdict}
    )
    return output.replace(classified, partition_by=["verdict"])


def publish_bloom_filter(writes: DataFrame, output: SnapshotTable) -> None:
    """Write a Bloom filter of every IP that was ever blocked."""
    bloom_filter = BloomFilter.build(writes, "ip")
    num_files = bloom_filter.word_count // _FILTER_WORDS_PER_FILE + 1
    words = bloom_filter.words.repartition(num_files, "word_no").sortWithinPartitions(
        "word_no"
    )
    output.replace(words, notes={"word_count": bloom_filter.word_count})


def screen_addresses(raw_events: DataFrame, filter_table: SnapshotTable) -> DataFrame:
    """Count rows per IP and probe the stored Bloom filter for IPs that may have been blocked."""
    version = filter_table.version()
    words = filter_table.read(before=version + 1)
    bloom_filter = BloomFilter(words, filter_table.notes(version)["word_count"])
    grouped_by_ip = raw_events.filter(F.col("ip").isNotNull()).groupBy("ip")
    return bloom_filter.probe(
        grouped_by_ip.agg(F.count("*").alias("row_count")), "ip", "maybe_blocked"
    )
