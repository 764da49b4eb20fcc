"""Blocklist stores that keep one row with a TTL per blocked IP."""

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.folders import Folder
from botsieve.operators.blocks import (
    ENTRY_COLUMNS,
    METRIC_COLUMNS,
    WRITE_ORDER,
    is_unexpired,
    latest,
    with_expiry,
)
from botsieve.settings import DEFAULT_TTL_S
from botsieve.sinks.tables import SnapshotTable

_STORED_SCHEMA = """
    ip STRING, request_count INT, click_view_ratio FLOAT, categories_count INT,
    blocked_at TIMESTAMP, expires_at TIMESTAMP, write_id BIGINT, window_end TIMESTAMP
"""
_WRITER_PREFIX = "writer-"


class Blocklist(Protocol):
    def upsert(self, writes: DataFrame) -> None:
        """Idempotently upsert rows with ``ip``, the three metrics and ``blocked_at``."""

    def live(self) -> DataFrame:
        """Return the currently blocked IPs."""


class TableBlocklist:
    """A Parquet blocklist that keeps each IP's latest ``blocked_at``, regardless of write order.

    Writes may include ``write_id`` as a tiebreaker and ``window_end`` to identify the detection.
    If ``purge_at`` is set, each upsert also deletes rows that have expired as of that time, so the
    table only holds IPs that are still blocked.

    Concurrent jobs must each use a unique ``writer``. Each writer has its own partition of the
    table, and partitions are merged on read, so writers never block or overwrite each other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ttl_s: int = DEFAULT_TTL_S,
        purge_at: Column | None = None,
        writer: str | None = None,
    ):
        self._folder = Folder(spark, path)
        self._own = self._part(writer)
        self._ttl_s = ttl_s
        self._purge_at = purge_at

    def upsert(self, writes: DataFrame) -> None:
        existing = self._own.read()
        candidates = existing.unionByName(
            with_expiry(writes, self._ttl_s), allowMissingColumns=True
        )
        if self._purge_at is not None:
            candidates = candidates.filter(F.col("expires_at") > self._purge_at)
        self._own.replace(latest(candidates.select(*existing.columns)))

    def rows(self) -> DataFrame:
        """Return the latest row for each IP with its ``writer``, including expired rows."""
        writer_dirs = [
            name for name in self._folder.names() if name.startswith(_WRITER_PREFIX)
        ]
        partitions = [
            self._part(writer).read().withColumn("writer", F.lit(writer).cast("string"))
            for writer in (
                None,
                *(name.removeprefix(_WRITER_PREFIX) for name in writer_dirs),
            )
        ]
        all_rows = reduce(DataFrame.unionByName, partitions)
        return (
            latest(all_rows, order=(*WRITE_ORDER, "writer"))
            if writer_dirs
            else all_rows
        )

    def live(self, now: Column | None = None) -> DataFrame:
        """Return the IPs blocked as of ``now``, which defaults to the current timestamp."""
        now = F.current_timestamp() if now is None else now
        is_active = (F.col("blocked_at") <= now) & (now < F.col("expires_at"))
        return self.rows().filter(is_active).select(*ENTRY_COLUMNS)

    def _part(self, writer: str | None) -> SnapshotTable:
        path = (
            self._folder.child(_WRITER_PREFIX + writer) if writer else self._folder.path
        )
        return SnapshotTable(self._folder.spark, path, _STORED_SCHEMA)


@dataclass(frozen=True)
class CassandraBlocklist:
    """A Cassandra blocklist that expires rows using Cassandra's native TTL.

    Requires the Spark Cassandra connector on the classpath and the following table::

        CREATE TABLE blocked_ips (
            ip text PRIMARY KEY, request_count int, click_view_ratio float, categories_count int)
    """

    spark: SparkSession
    host: str
    keyspace: str
    table: str = "blocked_ips"
    port: int = 9042
    ttl_s: int = DEFAULT_TTL_S
    data_source: str = "org.apache.spark.sql.cassandra"

    def upsert(self, writes: DataFrame) -> None:
        # Cassandra starts the TTL at write time, so drop expired detections to keep a backlog
        # from blocking IPs.
        unexpired = writes.filter(is_unexpired(F.current_timestamp(), self.ttl_s))
        writer = unexpired.select("ip", *METRIC_COLUMNS).write.format(self.data_source)
        writer.options(**self._options(), ttl=self.ttl_s).mode("append").save()

    def live(self) -> DataFrame:
        return (
            self.spark.read.format(self.data_source).options(**self._options()).load()
        )

    def _options(self) -> dict[str, str]:
        return {
            "spark.cassandra.connection.host": self.host,
            "spark.cassandra.connection.port": str(self.port),
            "keyspace": self.keyspace,
            "table": self.table,
        }
