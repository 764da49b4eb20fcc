"""Append-only, snapshot and upsert Parquet tables that tolerate failed and retried writes.

Each table is a directory of numbered versions, each committed by a rename. Like a streaming
checkpoint, it requires a single writer and a file system with atomic renames. Data is never
overwritten in place.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve.folders import Folder
from botsieve.operators.joins import broadcast_if_small
from botsieve.sources.text_files import FILE_STREAM_OPTIONS
from botsieve.workspace import materialize


class _VersionedStore:
    _prefix: str

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """Without a ``schema``, the table can only be read after the first write."""
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)

    def _name(self, version: int) -> str:
        return f"{self._prefix}{version}"

    def _numbers(self) -> list[int]:
        dir_names = (
            name for name in self._folder.names() if name.startswith(self._prefix)
        )
        return sorted(int(name.removeprefix(self._prefix)) for name in dir_names)

    def _load(self, path: str) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(path)

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        partition_by: Sequence[str],
        notes: Mapping[str, Any] | None,
    ) -> None:
        if version is None:
            version = max(self._numbers(), default=-1) + 1
        self.schema = self.schema or df.schema
        if self._folder.has(self._name(version)):
            # A stateful stream only commits its state if the retried batch is recomputed.
            df.write.format("noop").mode("append").save()
            return
        with self._folder.publishing(self._name(version)) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
            if notes:
                Folder(self.spark, staging_path).write_text(
                    "_notes.json", json.dumps(notes)
                )

    def paths_before(self, version: int) -> list[str]:
        return [
            self._folder.child(self._name(v)) for v in self._numbers() if v < version
        ]

    def notes(self, version: int) -> dict[str, Any]:
        """Return the metadata stored with a version, or an empty dict if there is none."""
        name = f"{self._name(version)}/_notes.json"
        return (
            json.loads(self._folder.read_text(name)) if self._folder.has(name) else {}
        )


class BatchLog(_VersionedStore):
    """An append-only table partitioned by ``batch_id``. Writes are idempotent per batch id."""

    _prefix = "batch_id="

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df`` under ``batch_id``, which defaults to the next batch id."""
        self._write(df, batch_id, partition_by, notes)

    def batch_ids(self) -> list[int]:
        return self._numbers()

    def read(self) -> DataFrame:
        """Return all rows with their ``batch_id``."""
        df = self._load(self._folder.path) if self._numbers() else self._empty()
        if "batch_id" in df.columns:
            return df
        return df.withColumn("batch_id", F.lit(None).cast("int"))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch, or an empty DataFrame if it wrote nothing."""
        name = self._name(batch_id)
        return (
            self._load(self._folder.child(name))
            if self._folder.has(name)
            else self._empty()
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream the table from its first batch. Requires the schema to be known."""
        self._folder.create()
        reader = self.spark.readStream.schema(self.schema).options(
            **FILE_STREAM_OPTIONS | options
        )
        return reader.parquet(self._folder.path)


class SnapshotTable(_VersionedStore):
    """A table replaced in full on each write. Readers see the old version until a write commits.

    An instance only deletes outdated versions that it wrote itself.
    """

    _prefix = "version-"
    _VERSIONS_KEPT = 3

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Write ``df`` as ``version`` (default: the next) unless it exists; return the latest."""
        self._write(df, version, partition_by, notes)
        for old_version in self._numbers()[: -self._VERSIONS_KEPT]:
            self._folder.discard(self._name(old_version))
        return self.read()

    def superseded(self) -> list[str]:
        """Return the paths of older versions, safe to delete while no job uses the table."""
        return self.paths_before(self.version())

    def version(self, before: int | None = None) -> int:
        """Return the latest version (below ``before``, if given), or -1 if there is none."""
        return max(
            (v for v in self._numbers() if before is None or v < before), default=-1
        )

    def read(self, before: int | None = None) -> DataFrame:
        version = self.version(before)
        return (
            self._empty()
            if version < 0
            else self._load(self._folder.child(self._name(version)))
        )


class UpsertTable:
    """A keyed merge-on-read table that stores only the rows each batch changes.

    Write cost scales with batch size, not table size. If batches mostly cover different times, pass
    that key column as ``time_key`` so that only times present in multiple batches are merged.
    Changes are compacted periodically, so a read never merges more than a few dozen batches.
    """

    _BATCHES_PER_COMPACTION = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        time_key: str | None = None,
    ):
        self.changes = BatchLog(spark, path, schema)
        self._compacted = SnapshotTable(spark, f"{path}/_compacted")
        self._keys = list(keys)
        self._time_key = time_key

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, whose keys must be unique. The highest batch id takes precedence."""
        self.changes.append(df, batch_id)
        if batch_id - self._compacted.version() >= self._BATCHES_PER_COMPACTION:
            self.compact()

    def last_batch(self) -> int:
        """Return the highest batch id written, or -1 if there is none."""
        return max([self._compacted.version(), *self.changes.batch_ids()])

    def compact(self) -> None:
        """Snapshot the current rows so that later reads skip all batches written so far."""
        if self.last_batch() > self._compacted.version():
            self._compacted.replace(self.read(), self.last_batch())

    def superseded(self) -> list[str]:
        """Return the paths that reads skip, safe to delete while no job uses the table."""
        compacted_paths = self.changes.paths_before(self._compacted.version() + 1)
        return compacted_paths + self._compacted.superseded()

    def read(self) -> DataFrame:
        """Return the latest row for each key, with the ``batch_id`` that wrote it."""
        compacted_batch = self._compacted.version()
        if 0 <= compacted_batch == self.last_batch():
            return self._compacted.read()
        changes = self.changes.read()
        time_key = self._time_key
        if compacted_batch >= 0:
            uncompacted = changes.filter(F.col("batch_id") > compacted_batch)
            changes = uncompacted.unionByName(
                self._compacted.read(before=compacted_batch + 1)
            )
        if time_key is None:
            return self._merge(changes)
        in_multiple_batches = F.min("batch_id") < F.max("batch_id")
        time_flags = changes.groupBy(time_key).agg(in_multiple_batches.alias("several"))
        shared_times = broadcast_if_small(
            materialize(time_flags.filter("several"), "shared-times")
        )
        to_merge = changes.join(shared_times, time_key, "left_semi")
        return self._merge(to_merge).unionByName(
            changes.join(shared_times, time_key, "left_anti")
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        values = (name for name in changes.columns if name not in self._keys)
        return changes.groupBy(self._keys).agg(
            *(F.max_by(v, "batch_id").alias(v) for v in values)
        )
