"""Run the trailing detector as a consumer group whose offsets survive the loss of a checkpoint."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.analysis.feeds import get_committed_offsets
from botsieve.functions.epoch import step_to_timestamp
from botsieve.settings import DEFAULT_TIMING, Timing
from botsieve.sinks.blocklists import Blocklist
from botsieve.sinks.detections import DetectorSink
from botsieve.sinks.tables import BatchLog, SnapshotTable
from botsieve.sources.tables import SCHEMAS
from botsieve.sources.topics import Topic
from botsieve.streaming.runner import Job
from botsieve.streaming.tick_log import PendingTickCounts
from botsieve.streaming.trailing import BatchResult, start_trailing_detector

_COMMIT_SCHEMA = f"{SCHEMAS['offset_commits']}, from_offset BIGINT, record_count BIGINT"


class ConsumerGroup:
    """A consumer group's offsets, stored in a directory that other groups may share.

    Each seek, reset or rewind begins a new *run* with its own checkpoint, logs and commits.
    Offsets are committed only once their records have left the lookback window, so a run that
    starts from another run's commits rebuilds its full lookback state.
    """

    def __init__(self, spark: SparkSession, base_dir: str, name: str):
        self.name = name
        self.folder_name = "group-" + quote(name, safe="").replace("%", "+")
        self._spark = spark
        self._folder = f"{base_dir}/{self.folder_name}"
        schema = "partition_id BIGINT, next_offset BIGINT"
        self._starts = SnapshotTable(spark, f"{self._folder}/starts", schema)

    def seek(self, commits: DataFrame) -> None:
        """Begin a run at this group's latest ``commits``, or the earliest offset where it has none."""
        group_commits = commits.filter(F.col("consumer_group") == self.name)
        self._starts.replace(
            get_committed_offsets(group_commits).drop("consumer_group")
        )

    def reset(self) -> None:
        """Begin a run at the earliest offsets."""
        self._starts.replace(self._starts.read().limit(0))

    def rewind(self) -> None:
        """Begin a run at the current run's committed offsets, to recover from a lost checkpoint."""
        start_offsets = self._starts.read()
        by_partition = start_offsets.unionByName(
            self.commits().select(*start_offsets.columns)
        ).groupBy("partition_id")
        self._starts.replace(
            by_partition.agg(F.max("next_offset").alias("next_offset"))
        )

    def commits(self) -> DataFrame:
        """Return the current run's offset commits, with its ``run_no``."""
        run_commits = self._commit_log().read().drop("batch_id")
        return run_commits.select(F.lit(self._run_no()).alias("run_no"), "*")

    def start(
        self,
        topic: Topic,
        clock: DataFrame,
        blocklist: Blocklist,
        timing: Timing = DEFAULT_TIMING,
        **detector_options,
    ) -> Job:
        """Start or resume the current run. The rate limit and other settings come from ``topic``."""
        run_dir = self._home()
        commit_log = self._commit_log()
        pending = PendingTickCounts(f"{run_dir}/uncommitted")
        # The first tick that is more than one window plus one slide later.
        commit_tick = F.col("first_tick") + timing.window_ticks + 2

        def commit_offsets(result: BatchResult) -> None:
            offset = F.col("record_offset")
            record_ranges = result.records.select(
                commit_tick, "partition_id", offset, offset + 1, F.lit(1)
            )
            due_ranges = _merge_offset_ranges(
                pending.release(_merge_offset_ranges(record_ranges), result)
            )
            timestamped = due_ranges.withColumn(
                "committed_at", step_to_timestamp(F.col("tick"), timing.slide_s)
            )
            new_commits = timestamped.drop("tick").withColumn(
                "consumer_group", F.lit(self.name)
            )
            commit_log.append(new_commits, result.batch_id)

        return start_trailing_detector(
            topic,
            clock,
            DetectorSink(self._spark, run_dir, blocklist, "trailing"),
            f"{run_dir}/checkpoint",
            timing=timing,
            start_offsets=dict(self._starts.read().collect()),
            after_batch=[commit_offsets],
            **detector_options,
        )

    def _run_no(self) -> int:
        return self._starts.version() + 1

    def _home(self) -> str:
        return f"{self._folder}/run-{self._run_no()}"

    def _commit_log(self) -> BatchLog:
        return BatchLog(self._spark, f"{self._home()}/commits", _COMMIT_SCHEMA)


def _merge_offset_ranges(ranges: DataFrame) -> DataFrame:
    renamed = ranges.toDF(
        "tick", "partition_id", "from_offset", "next_offset", "record_count"
    )
    return renamed.groupBy("tick", "partition_id").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("next_offset").alias("next_offset"),
        F.sum("record_count").alias("record_count"),
    )
