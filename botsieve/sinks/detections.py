"""Output sink for the streaming detectors."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.wire import decode_utf8
from botsieve.operators.blocks import METRIC_COLUMNS, latest
from botsieve.operators.decode import rejected
from botsieve.sinks.blocklists import Blocklist, TableBlocklist
from botsieve.sinks.tables import BatchLog
from botsieve.sources.tables import SCHEMAS

# Sort orders for deduplicating an IP's detections within a batch.
LATEST_WINDOW_ORDER = ("window_end",)
BUSIEST_WINDOW_ORDER = ("request_count", "window_end")

_AUDIT_SCHEMA = """
    window_end TIMESTAMP, ip STRING, request_count BIGINT, categories_count BIGINT,
    click_view_ratio DOUBLE, blocked_at TIMESTAMP, detector STRING
"""
_QUARANTINE_SCHEMA = f"""
    {SCHEMAS["topic_records"]}, source_file STRING, line_no BIGINT, reason STRING
"""
_MAX_INT = 2**31 - 1

BATCH_LOGGER = logging.getLogger("botsieve.detector")

# Rows are fetched to the driver one partition at a time, and only if this logger has INFO enabled.
ROW_LOGGER = BATCH_LOGGER.getChild("rows")


class DetectorSink:
    """Writes a detector's blocklist, audit trail, quarantine of invalid messages, and logs.

    Tables are stored under ``output_dir``. Pass ``blocklist`` to use a different blocklist store.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        blocklist: Blocklist | None = None,
        detector: str | None = None,
    ):
        self.blocklist = blocklist or TableBlocklist(spark, f"{output_dir}/blocklist")
        self.audit = BatchLog(spark, f"{output_dir}/audit", _AUDIT_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
        )
        self._detector = detector

    def block(
        self,
        detections: DataFrame,
        batch_id: int,
        order_by: Sequence[str],
        use_write_time: Column | None = None,
    ) -> int:
        """Record a batch of detections, block their IPs, and return the number of distinct IPs.

        For each IP, the detection that ranks highest by the ``order_by`` columns is upserted. The
        blocklist is written from the stored audit records, so both stay consistent after a retry.
        Where ``use_write_time`` is true, the block starts at the write time if that is later than
        the detection time.
        """
        detector = F.lit(self._detector).cast("string").alias("detector")
        writes = detections.select(
            "window_end", "ip", *METRIC_COLUMNS, "blocked_at", detector
        )
        self.audit.append(writes, batch_id)
        writes = self.audit.read_batch(batch_id)
        ip_count = writes.select("ip").distinct().count()
        if not ip_count:
            return 0
        blocklist_columns = {
            "request_count": F.least("request_count", F.lit(_MAX_INT)).cast("int"),
            "click_view_ratio": F.col("click_view_ratio").cast("float"),
            "categories_count": F.least("categories_count", F.lit(_MAX_INT)).cast(
                "int"
            ),
            "write_id": F.lit(batch_id).cast("bigint"),
        }
        if use_write_time is not None:
            blocklist_columns["blocked_at"] = F.greatest(
                "blocked_at", F.when(use_write_time, F.now())
            )
        self.blocklist.upsert(
            latest(writes, order=order_by).withColumns(blocklist_columns)
        )
        _log_rows(
            "blocked %r: %d requests, ratio %g, %d categories",
            writes.select("ip", *METRIC_COLUMNS),
        )
        return ip_count

    def reject(self, decoded: DataFrame, batch_id: int) -> None:
        """Quarantine the decoded records in a batch that have a rejection ``reason``."""
        self.quarantine.append(rejected(decoded), batch_id)
        quarantined = self.quarantine.read_batch(batch_id)
        _log_rows(
            "rejected for %s: %r",
            quarantined.select("reason", decode_utf8(F.col("payload"))),
        )

    def report(
        self,
        batch_id: int,
        read_count: int,
        invalid_count: int,
        late_count: int,
        blocked_count: int,
    ) -> None:
        log_format = "batch %d: %d read, %d rejected, %d too late, %d blocked"
        BATCH_LOGGER.info(
            log_format, batch_id, read_count, invalid_count, late_count, blocked_count
        )


def _log_rows(log_format: str, df: DataFrame) -> None:
    if ROW_LOGGER.isEnabledFor(logging.INFO):
        for row in df.toLocalIterator():
            ROW_LOGGER.info(log_format, *row)
