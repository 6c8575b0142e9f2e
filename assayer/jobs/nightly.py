"""Run the tracker as an incremental nightly job, resuming from stored balances and price history.

The output folder holds `fills/day=<date>` and `state/day=<date>`. Each is published atomically and
the state is written last, so a date is complete if and only if its state partition exists.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.clock import to_local_date
from assayer.operators import ledger
from assayer.operators.account_state import STATE_SCHEMA, IncrementalBatch
from assayer.sources.folders import Folder
from assayer.sources.json_lines import FILL_LOG
from assayer.sources.schemas import empty_dataframe
from assayer.sources.scratch import new_scratch_path
from assayer.sources.snapshots import SnapshotTable
from assayer.sources.tables import SCHEMAS, read_table
from assayer.strategy import BREAKOUT, Strategy
from assayer.timelines.timeline import has_high_fan_out


def run_day(
    spark: SparkSession,
    ticks_path: str,
    accounts_path: str,
    output_folder: str,
    day: date,
    strategy: Strategy = BREAKOUT,
) -> None:
    """Trade one date's ticks from the stored state. Rerunning a completed date is a no-op."""
    accounts_df = read_table(spark, accounts_path, "accounts")
    _run_day(ticks_path, accounts_df, output_folder, day, strategy)


def catch_up(
    spark: SparkSession,
    ticks_path: str,
    accounts_path: str,
    output_folder: str,
    strategy: Strategy = BREAKOUT,
) -> DataFrame:
    """Backfill every date that has ticks, in order, and return the stored state.

    If the ticks are not already partitioned by day, as ingest writes them, a partitioned copy is
    written once to avoid a full scan per date. The copy is removed afterwards.
    """
    accounts_df = read_table(spark, accounts_path, "accounts")
    is_high_fan_out = has_high_fan_out(accounts_df)
    with _ensure_partitioned_by_day(spark, ticks_path) as partitioned_path:
        days = _list_partition_dates(spark, partitioned_path)
        for day in days:
            _run_day(
                partitioned_path,
                accounts_df,
                output_folder,
                day,
                strategy,
                is_high_fan_out,
            )
    state_df = read_state(spark, output_folder)
    if days:
        return state_df
    empty_batch = IncrementalBatch(
        state_df, empty_dataframe(spark, SCHEMAS["ticks"]), accounts_df, strategy
    )
    return empty_batch.next_state(empty_dataframe(spark, FILL_LOG.schema))


def read_state(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read every account's state as of the latest completed date; empty if there is none."""
    return _state_snapshots(spark, output_folder).read()


def _run_day(
    ticks_path: str,
    accounts_df: DataFrame,
    output_folder: str,
    day: date,
    strategy: Strategy,
    is_high_fan_out: bool | None = None,
) -> None:
    spark = accounts_df.sparkSession
    snapshots = _state_snapshots(spark, output_folder)
    partition = _partition_dir_name(day)
    completed = snapshots.names()
    if partition in completed:
        return
    if completed and partition < completed[-1]:
        raise ValueError(
            f"cannot run {day}: the state has already reached {completed[-1]}"
        )

    fills_folder = Folder(spark, f"{output_folder}/fills")
    batch = IncrementalBatch(
        snapshots.read(),
        _read_ticks_for_day(spark, ticks_path, day),
        accounts_df,
        strategy,
    )
    with batch.held():
        fills_df = ledger.fills(batch.signals, batch.balances, is_high_fan_out).rows
        fills_folder.publish(
            partition, fills_df.select(*ledger.FILL_COLUMNS).write.parquet
        )
        stored_fills_df = spark.read.schema(FILL_LOG.schema).parquet(
            f"{fills_folder.path}/{partition}"
        )
        snapshots.publish(partition, batch.next_state(stored_fills_df))


def _state_snapshots(spark: SparkSession, output_folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output_folder}/state", STATE_SCHEMA)


def _read_ticks_for_day(spark: SparkSession, ticks_path: str, day: date) -> DataFrame:
    """Read one date's ticks, scanning only that partition if the input is partitioned by day."""
    days = _list_partition_dates(spark, ticks_path)
    if not days:
        return read_table(spark, ticks_path, "ticks").where(to_local_date("ts") == day)
    if day not in days:
        return empty_dataframe(spark, SCHEMAS["ticks"])
    return read_table(spark, f"{ticks_path}/{_partition_dir_name(day)}", "ticks")


@contextmanager
def _ensure_partitioned_by_day(spark: SparkSession, ticks_path: str) -> Iterator[str]:
    """Yield a path to day-partitioned ticks: the input, or a temporary copy removed on exit."""
    if _list_partition_dates(spark, ticks_path):
        yield ticks_path
        return
    scratch_folder = Folder(spark, new_scratch_path(spark, "ticks"))
    ticks_df = read_table(spark, ticks_path, "ticks").withColumn(
        "day", to_local_date("ts")
    )
    scratch_folder.publish("by-day", ticks_df.write.partitionBy("day").parquet)
    try:
        yield f"{scratch_folder.path}/by-day"
    finally:
        scratch_folder.retire("by-day")


def _list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    dir_names = Folder(spark, path).names("day=*")
    return [date.fromisoformat(name.removeprefix("day=")) for name in dir_names]


def _partition_dir_name(day: date) -> str:
    return f"day={day.isoformat()}"
