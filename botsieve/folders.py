"""Hadoop FileSystem helpers used by the tables. They work on any storage Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


class Folder:
    """A folder on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        if not self.has(""):
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(""))
        ]

    def read_bytes(self, name: str) -> bytes:
        with closing(self._fs.open(self._at(name))) as file:
            return bytes(file.readAllBytes())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._fs.create(self._at(name), False)) as file:
            file.write(text.encode())

    def new_child(self, prefix: str) -> str:
        """Generate a unique child name and record it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to ``name`` once the block succeeds.

        Spark ignores names that start with an underscore, so the write is atomic for readers.
        """
        staging_name = self.new_child("_draft")
        try:
            yield self.child(staging_name)
            if self.has(name):
                raise FileExistsError(
                    f"another writer has published {self.child(name)}"
                )
            if not self._fs.rename(self._at(staging_name), self._at(name)):
                raise OSError(f"could not publish {self.child(name)}")
            self._own.add(name)
        finally:
            self.discard(staging_name)

    def discard(self, name: str) -> None:
        """Delete the child ``name`` if this instance owns it; otherwise do nothing."""
        if name in self._own:
            self._fs.delete(self._at(name), True)
            self._own.remove(name)

    def _at(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.child(name))
