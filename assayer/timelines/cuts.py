"""Detect skewed keys that are too large for one task and split them into similar-sized segments.

Sampling only determines the split points; no rows are dropped. Sums and balances that span segments
are accumulated in a different order, so they may differ from unsplit results by rounding error.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from assayer.functions.columns import with_pushdown_barrier
from assayer.functions.frames import estimate_source_bytes

SEGMENT_COLUMN = "segment"

# Keys with more rows than this are split. For smaller keys, the overhead outweighs the benefit.
MAX_KEY_ROWS_SETTING = "spark.assayer.maxKeyRows"
DEFAULT_MAX_KEY_ROWS = 600_000

# Target number of rows per task when sorting large inputs.
TASK_ROWS_SETTING = "spark.assayer.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Split points are broadcast, so their number is capped. Beyond the cap, segments grow instead.
MAX_CUTS = 500_000

# Sample and segment counts for a key at the row limit. Smaller segments help balance the tasks.
_SAMPLES_AT_LIMIT = 192
_SEGMENTS_AT_LIMIT = 6
_SAMPLE_SEED = 1

# Assumed minimum row size. Sampling is skipped if the input is too small to reach the row limit.
_MIN_ROW_BYTES = 6


@dataclass(frozen=True)
class SplitPoints:
    """Split points for skewed keys, whose segments are numbered from 1. Other keys use segment 0.

    Attributes:
        table: the skewed keys with their sorted split points in `cuts`, at most `MAX_CUTS` in total.
        is_long: predicate that selects skewed keys using only the key columns. For a single-column
            key, it can be pushed down to Parquet.
        most: the maximum number of split points for any key.
        has_pile: whether duplicates of a single row exceed the size of a segment.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    table: DataFrame
    is_long: Column
    most: int
    has_pile: bool

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment by binary search over its key's split points, without a shuffle."""
        skewed_df = self._beside_cuts(rows.where(self.is_long)).withColumn(
            SEGMENT_COLUMN, lit(0)
        )
        for power in reversed(range(self.most.bit_length())):
            split_index = col(SEGMENT_COLUMN) + 2**power
            is_past_split = try_element_at("cuts", split_index) <= struct(*self.order)
            skewed_df = skewed_df.withColumn(
                SEGMENT_COLUMN,
                when(is_past_split, split_index).otherwise(col(SEGMENT_COLUMN)),
            )
        skewed_df = skewed_df.select(
            *rows.columns,
            with_pushdown_barrier(**{SEGMENT_COLUMN: col(SEGMENT_COLUMN) + 1}),
        )
        return union_prunable_branches(rows.where(~self.is_long), skewed_df)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every segment of its key, so a join can run per segment."""
        segments = coalesce(sequence(lit(1), array_size("cuts") + 1), array(lit(0)))
        return self._beside_cuts(rows).select(
            *rows.columns, explode(segments).alias(SEGMENT_COLUMN)
        )

    def _beside_cuts(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self.table), list(self.keys), "left")


def union_prunable_branches(unskewed_df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Union unskewed and skewed rows so that filtering for one branch prunes the other.

    The literal and the filter do not alter the data. They let the optimizer prove a branch empty.
    """
    return unskewed_df.withColumn(SEGMENT_COLUMN, lit(0)).unionByName(
        skewed_df.where(col(SEGMENT_COLUMN) > 0)
    )


def keys_fit_one_task(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every key is within the row limit, as estimated from a sample."""
    return (
        _is_small_input(rows)
        or _find_skewed_keys(rows, keys, *_get_sampling_params(rows)).isEmpty()
    )


def estimate_num_partitions(rows: DataFrame, repeats: int = 1) -> int | None:
    """Estimate the partitions needed to sort `repeats` copies of `rows`; None if one per core fits.

    Spark sizes tasks by compressed bytes and never exceeds the configured number of shuffle
    partitions, so by default the number of rows sorted per task keeps growing with the input.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1, not {rows_per_task}")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        repeats * estimate_source_bytes(rows)
        < _MIN_ROW_BYTES * rows_per_task * num_cores
    ):
        return None
    tasks_per_core = -(-repeats * rows.count() // (rows_per_task * num_cores))
    return tasks_per_core * num_cores if tasks_per_core > 1 else None


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Pick evenly spaced split points for skewed keys from a sample; None if no key is skewed."""
    if _is_small_input(rows):
        return None
    rate, skew_threshold = _get_sampling_params(rows)
    samples_per_segment = max(skew_threshold // _SEGMENTS_AT_LIMIT, 1)
    max_samples = MAX_CUTS // 2 * samples_per_segment
    while True:
        skewed_key_counts = dict(
            _find_skewed_keys(rows, keys, rate, skew_threshold).take(
                max_samples // skew_threshold + 1
            )
        )
        if not skewed_key_counts:
            return None
        if sum(skewed_key_counts.values()) <= max_samples:
            break
        rate *= min(0.5, 0.9 * max_samples / sum(skewed_key_counts.values()))

    skewed_df = rows.where(_key_or_hash(keys).isin(list(skewed_key_counts)))
    positions_df = skewed_df.select(*keys, struct(*order).alias("position"))
    sample_index = row_number().over(Window.partitionBy(*keys).orderBy("position")) - 1
    splits_df = (
        positions_df.sample(rate, _SAMPLE_SEED)
        .withColumn("passed", sample_index)
        .where((col("passed") > 0) & (col("passed") % samples_per_segment == 0))
        .limit(MAX_CUTS)
        .groupBy(*keys)
        .agg(
            sort_array(collect_set("position")).alias("cuts"),
            count("*").alias("picked"),
        )
    )
    # Collect to the driver, because resampling after an executor loss could move the split points.
    splits_df = splits_df.withColumn("identity", _key_or_hash(keys))
    splits_arrow = splits_df.toArrow()
    split_counts = pc.list_value_length(splits_arrow["cuts"]).to_numpy()
    if not split_counts.size:
        return None
    materialized_df = rows.sparkSession.createDataFrame(
        splits_arrow, splits_df.schema
    ).drop("picked", "identity")
    is_skewed = _key_or_hash(keys).isin(splits_arrow["identity"].to_pylist())
    has_duplicate_splits = bool(
        (split_counts < splits_arrow["picked"].to_numpy()).any()
    )
    return SplitPoints(
        tuple(keys),
        tuple(order),
        materialized_df,
        is_skewed,
        int(split_counts.max()),
        has_duplicate_splits,
    )


def _key_or_hash(keys: Sequence[str]) -> Column:
    """Return the key column itself, or a hash of the columns for a composite key."""
    return col(keys[0]) if len(keys) == 1 else xxhash64(*keys)


def _get_max_key_rows(rows: DataFrame) -> int:
    max_key_rows = int(
        rows.sparkSession.conf.get(MAX_KEY_ROWS_SETTING, str(DEFAULT_MAX_KEY_ROWS))
    )
    if max_key_rows < 1:
        raise ValueError(
            f"{MAX_KEY_ROWS_SETTING} must be at least 1, not {max_key_rows}"
        )
    return max_key_rows


def _is_small_input(rows: DataFrame) -> bool:
    return estimate_source_bytes(rows) < _MIN_ROW_BYTES * _get_max_key_rows(rows)


def _get_sampling_params(rows: DataFrame) -> tuple[float, int]:
    """Return the sampling rate and the expected sample count for a key at the row limit."""
    max_key_rows = _get_max_key_rows(rows)
    skew_threshold = min(_SAMPLES_AT_LIMIT, max_key_rows)
    return skew_threshold / max_key_rows, skew_threshold


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rate: float, skew_threshold: int
) -> DataFrame:
    """Return the `_key_or_hash` and sample count of each key with over `skew_threshold` samples."""
    counts = (
        rows.select(*keys)
        .sample(rate, _SAMPLE_SEED)
        .groupBy(_key_or_hash(keys))
        .count()
    )
    return counts.where(col("count") > skew_threshold)
