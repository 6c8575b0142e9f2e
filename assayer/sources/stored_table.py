"""Append-only Parquet tables with merge-on-read upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, max_by, struct

from assayer.sources.folders import Folder
from assayer.sources.schemas import column_names, empty_dataframe
from assayer.sources.scratch import checkpointed


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table in which the highest-version row for each key is current.

    An upsert appends only the changed rows and never modifies existing files. For versioned tables,
    a retried or partial write therefore leaves at worst redundant rows that are dropped on read.

    Attributes:
        key: Primary key columns.
        version: Columns that order the rows of a key; empty if rows are immutable.
        partition_by: Partition columns, which must be functionally dependent on the key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names in schema order."""
        return column_names(self.schema)

    def is_empty(self) -> bool:
        """Return whether nothing has been written yet."""
        return Folder(self.spark, self.path).is_empty()

    def history(self) -> DataFrame:
        """Read all stored rows, including superseded versions."""
        if self.is_empty():
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        )

    def history_near(self, df: DataFrame, *extra_filter_cols: str) -> DataFrame:
        """Read `history`, pruned to the partitions present in `df`.

        The scan is also filtered to the values that `df` has in `extra_filter_cols`. Like the
        partition columns, these must have low cardinality, as calendar units do.
        """
        history_df = self.history()
        filter_cols = (*self.partition_by, *extra_filter_cols)
        if filter_cols and not self.is_empty():
            for name, values in zip(
                filter_cols, df.agg(*map(collect_set, filter_cols)).first()
            ):
                history_df = history_df.where(col(name).isin(values))
        return history_df

    def read(self) -> DataFrame:
        """Read the current row for each key. Key and partition filters are pushed down to the scan."""
        return self.winners(self.history()) if self.version else self.history()

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` by key, keeping the row with the highest version."""
        columns = self.columns
        group_cols = [name for name in columns if name in self.key + self.partition_by]
        value_cols = [name for name in columns if name not in group_cols]
        latest_row = max_by(struct(*value_cols), struct(*self.version)).alias("winner")
        return (
            df.groupBy(*group_cols)
            .agg(latest_row)
            .select(*group_cols, "winner.*")
            .select(*columns)
        )

    def upsert(self, df: DataFrame) -> None:
        """Append rows without reading existing data; higher versions supersede lower ones."""
        df = df.select(*self.columns)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)

    def upsert_unseen(self, df: DataFrame) -> None:
        """Idempotently append only rows with a new (key, version), so a retry adds no files."""
        join_keys = list(dict.fromkeys(self.key + self.version + self.partition_by))
        if self.is_empty():
            self.upsert(df)
        elif self.partition_by:
            df = checkpointed(df)
            self.upsert(df.join(self.history_near(df), join_keys, "left_anti"))
        else:
            new_rows_df = checkpointed(df.join(self.history(), join_keys, "left_anti"))
            if not new_rows_df.isEmpty():
                self.upsert(new_rows_df)

    def compact_into(self, target_path: str) -> None:
        """Write the current rows to `target_path`, omitting superseded versions."""
        self.read().write.partitionBy(*self.partition_by).parquet(target_path)
