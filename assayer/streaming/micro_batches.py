"""Stateful stream processing with `foreachBatch` and a small state table passed between batches.

Spark's stateful operators send all new rows for a key to a single task, unsorted. Here each
micro-batch runs as a regular DataFrame job instead, so it can share logic with the batch analyses
and distribute the backlog of one hot series across the cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assayer.sources.folders import Folder
from assayer.sources.snapshots import SnapshotTable
from assayer.sources.stored_table import UpsertTable
from assayer.sources.tables import read_stream

# Retain the previous version as well, because a reader may still be using it.
RETAINED_VERSIONS = 2


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every_seconds: trigger interval; None to process all available data and then stop.
        max_files: maximum number of files per micro-batch; None for no limit.
    """

    every_seconds: int | None = None
    max_files: int | None = None

    def read(self, spark: SparkSession, path: str, table_name: str) -> DataFrame:
        """Stream Parquet files from `path` using the table's declared schema."""
        return read_stream(spark, path, table_name, self.max_files)

    def writer(
        self, stream_df: DataFrame, output: str, checkpoint: str
    ) -> DataStreamWriter:
        """Create a writer with this trigger. Batch IDs tie an output to its checkpoint."""
        spark = stream_df.sparkSession
        if (
            Folder(spark, checkpoint).is_empty()
            and not Folder(spark, output).is_empty()
        ):
            raise ValueError(
                f"{output} was written under a checkpoint other than {checkpoint}"
            )
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
        if self.every_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_seconds} seconds")


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its state. Handlers must write output first and call `save_state` last.

    All writes are idempotent, so Spark can safely replay the batch after a restart.
    """

    rows: DataFrame
    number: int
    state: DataFrame
    states: SnapshotTable

    def append(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Publish this batch's output as a subdirectory of `path`, exactly once."""
        Folder(self.rows.sparkSession, path).publish(
            _batch_folder_name(self.number), write_fn
        )

    def upsert(self, table: UpsertTable, df: DataFrame) -> None:
        """Upsert into a table whose version column is `batch`."""
        table.upsert(with_batch_version(df, self.number))

    def save_state(self, state: DataFrame) -> None:
        """Save the state for the next batch, which also marks this batch as committed."""
        self.states.publish(_batch_folder_name(self.number), state)
        self.states.prune(RETAINED_VERSIONS)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    state_schema: str,
    output: str,
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch with the previous batch's checkpointed state."""
    state_table = SnapshotTable(
        stream_df.sparkSession, f"{checkpoint}/carried", state_schema
    )

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_at_batch(state_table, batch_id):
            return
        if batch_id and not _is_at_batch(state_table, batch_id - 1):
            raise RuntimeError(
                f"the state after batch {batch_id - 1} is missing from {checkpoint}"
            )
        process_batch(MicroBatch(batch_df, batch_id, state_table.read(), state_table))

    return (
        trigger_config.writer(stream_df, output, checkpoint)
        .foreachBatch(run_batch)
        .start()
    )


def _is_at_batch(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether the table's latest snapshot was written by the given batch."""
    return table.names()[-1:] == [_batch_folder_name(batch_id)]


def with_batch_version(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the `batch` version column, so that later batches supersede earlier ones."""
    return df.withColumn("batch", lit(batch_id).cast("long"))


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all Parquet rows that micro-batches have appended under `path`."""
    return UpsertTable(spark, path, schema, key=()).read()


def _batch_folder_name(batch_id: int) -> str:
    return f"batch={batch_id:09d}"
