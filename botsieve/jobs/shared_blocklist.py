"""Backfill a shared blocklist from historical traffic by running both detectors concurrently."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.detectors import trailing_detections, windowed_detections
from botsieve.operators.events import drop_future_events
from botsieve.operators.profiles import has_skewed_cell
from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING, Thresholds, Timing
from botsieve.sinks.blocklists import TableBlocklist
from botsieve.sinks.detections import LATEST_WINDOW_ORDER, DetectorSink
from botsieve.workspace import materialize, scratch_scope


def run_detectors_with_shared_blocklist(
    events: DataFrame,
    home: str,
    num_batches: int = 3,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Run both detectors concurrently on the blocklist under ``home`` and return their audit logs.

    Each write is timestamped with its tick, so the result does not depend on batch commit order.
    """

    def write_detections(detector: str, detections: DataFrame) -> DataFrame:
        spark = events.sparkSession
        blocklist = TableBlocklist(
            spark, f"{home}/blocklist", timing.block_ttl_s, writer=detector
        )
        sink = DetectorSink(spark, f"{home}/{detector}", blocklist, detector)
        assigned_batch = F.pmod(F.xxhash64("window_end"), F.lit(num_batches))
        with scratch_scope():
            entries = materialize(
                detections.withColumn("blocked_at", F.col("window_end")), detector
            )
            for batch_id in range(num_batches):
                sink.block(
                    entries.filter(assigned_batch == batch_id),
                    batch_id,
                    LATEST_WINDOW_ORDER,
                )
        return sink.audit.read()

    past_events = drop_future_events(events, F.col("arrival_ts"))
    has_skew = has_skewed_cell(events, timing)
    windowed = windowed_detections(past_events, thresholds, timing, has_skew)
    trailing = trailing_detections(events, thresholds, timing, has_skew)
    by_detector = {
        "windowed": windowed,
        "trailing": trailing.withColumnRenamed("tick", "window_end"),
    }
    with ThreadPoolExecutor() as pool:
        windowed_audit, trailing_audit = pool.map(
            write_detections, by_detector, by_detector.values()
        )
    return windowed_audit.unionByName(trailing_audit)
