"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

# Spark skips names that start with an underscore or a dot.
_VISIBLE_FILES_GLOB = "[^_.]*"


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        hadoop_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._hadoop_path = hadoop_fs.Path
        self._glob_filter = hadoop_fs.GlobFilter
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()

    def is_plain_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return (
            self._files.exists(self._root)
            and self._files.getFileStatus(self._root).isFile()
        )

    def is_empty(self) -> bool:
        """Return whether the directory has no entries visible to Spark."""
        return not self._matches(_VISIBLE_FILES_GLOB)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create the subdirectory `name`, unless it already exists.

        `write_fn` writes to a hidden staging path, which is then renamed. As with streaming
        checkpoints, this requires a file system with atomic renames.
        """
        target_path = self._hadoop_path(self._root, name)
        if self._files.exists(target_path):
            return
        staging_path = self._hadoop_path(self._root, f"_staging-{uuid.uuid4().hex}")
        try:
            write_fn(staging_path.toString())
        except Exception:
            self._files.delete(staging_path, True)
            raise
        if not self._files.rename(staging_path, target_path):
            raise OSError(f"could not publish {target_path.toString()}")
        self._published.add(name)

    def retire(self, name: str) -> None:
        """Delete a subdirectory only if this instance published it."""
        if name in self._published:
            self._published.remove(name)
            self._files.delete(self._hadoop_path(self._root, name), True)

    def _matches(self, pattern: str) -> Sequence:
        if not self._files.exists(self._root):
            return []
        return self._files.listStatus(self._root, self._glob_filter(pattern))
