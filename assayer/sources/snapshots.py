"""Snapshot tables with one row per feed or account, fully rewritten on each run."""

from pyspark.sql import DataFrame, SparkSession

from assayer.sources.folders import Folder
from assayer.sources.schemas import empty_dataframe


class SnapshotTable:
    """A table versioned as Parquet subdirectories, where the last in name order is current.

    Suited to tables in which most rows change on every run. Read cost does not grow with the number
    of versions, and a run that fails partway leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark, self._schema = spark, schema
        self._folder = Folder(spark, path)

    def names(self) -> list[str]:
        """Return the stored version names, oldest first."""
        return self._folder.names()

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none exists."""
        versions = self.names()
        if not versions:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{versions[-1]}"
        )

    def publish(self, version: str, df: DataFrame) -> None:
        """Atomically write a new version, unless it already exists."""
        self._folder.publish(version, df.write.parquet)

    def prune(self, num_to_keep: int) -> None:
        """Delete versions older than the latest `num_to_keep`, if this instance published them."""
        for version in self.names()[:-num_to_keep]:
            self._folder.retire(version)
