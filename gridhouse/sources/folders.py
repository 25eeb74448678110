"""File listing and marker file utilities for the file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Marker files record which run wrote a folder, because a run may only delete its own output.
CURRENT_RUN_ID = uuid.uuid4().hex


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`, without opening them."""
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    to_path = jvm.org.apache.hadoop.fs.Path
    to_uri = jvm.java.net.URI
    paths = (to_path(to_uri(file)) for file in df.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _child(self, name: str) -> Any:
        return self._to_path(self._root, name)

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme, as required by a catalog."""
        return self._fs.makeQualified(self._root).toString()

    def make(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._fs.mkdirs(self._root)

    def make_temporary(self, name: str) -> TemporaryFolder:
        """Create a subfolder that is deleted on application exit."""
        folder = TemporaryFolder(self, name)
        self._fs.deleteOnExit(self._child(name))
        return folder

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Count the paths in the folder that match `pattern`."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def holds(self, pattern: str) -> bool:
        """Return whether any path in the folder matches `pattern`."""
        return self.count(pattern) > 0

    def remove_if_own(self, name: str, writer_run_ids: Collection[str | None]) -> None:
        """Delete a subfolder if the current run is its only writer."""
        if set(writer_run_ids) == {CURRENT_RUN_ID}:
            self._fs.delete(self._child(name), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subfolder in this folder. `target` must not already exist."""
        if not self._fs.rename(self._child(source), self._child(target)):
            raise OSError(f"Could not rename {source} to {target} in {self.path}")

    def read_marker(self, name: str) -> dict[str, Any]:
        """Read and parse a JSON marker file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_marker(self, name: str, content: dict[str, Any]) -> None:
        """Atomically write a new, small JSON marker file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, json.dumps(content))
        self.rename(temp_name, name)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A folder newly created by the current run, and therefore the only kind it may delete."""

    def __init__(self, parent: Folder, name: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self.make()

    def discard(self, marker: str | None = None) -> None:
        """Delete the folder, removing its commit marker first if one is given."""
        if marker:
            self._fs.delete(self._child(marker), False)
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
