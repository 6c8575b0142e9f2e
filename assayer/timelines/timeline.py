"""Skew-tolerant windows, running aggregates and kernels over rows ordered within a key."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    rank,
    sequence,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.functions.columns import ColumnOrName, with_pushdown_barrier, make_struct
from assayer.sources.scratch import checkpointed
from assayer.timelines.blocks import Kernel, iter_segment_blocks
from assayer.timelines.cuts import (
    SEGMENT_COLUMN,
    SplitPoints,
    find_split_points,
    union_prunable_branches,
    estimate_num_partitions,
)
from assayer.timelines.scans import Scan

SERIES_KEYS = ("series_id",)
TIME_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)

# Maximum number of times a task replicates a row in a single-step join.
MAX_FAN_OUT = 64


def has_high_fan_out(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> bool:
    """Return whether any key has more than `MAX_FAN_OUT` rows in `df`."""
    return not df.groupBy(*keys).count().where(col("count") > MAX_FAN_OUT).isEmpty()


@dataclass(frozen=True)
class Timeline:
    """Rows forming one ordered sequence per key, with oversized keys split into segments.

    A plain window sends all rows of a key to one task. Here a task processes one segment of a key
    and receives a summary of what it needs from the other segments. If no key is split, `cuts` is
    None and every method reduces to a plain window or join.

    Key and order columns must be non-null and together uniquely identify a row.
    """

    rows: DataFrame
    keys: tuple[str, ...] = SERIES_KEYS
    order: tuple[str, ...] = TIME_ORDER
    cuts: SplitPoints | None = None
    n_tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = SERIES_KEYS,
        order: Sequence[str] = TIME_ORDER,
        measured_on: DataFrame | None = None,
        is_read_once: bool = False,
    ) -> "Timeline":
        """Build a timeline, running a small job to measure key sizes and split oversized keys.

        If `df` is expensive to compute, pass as `measured_on` a cheaper DataFrame with roughly the
        same keys and order values, such as the responses it is decoded from. Split keys are
        checkpointed (see `pinned`) unless `is_read_once` is set, which is meant for callers that
        never cross a segment boundary.
        """
        split_points = find_split_points(
            df if measured_on is None else measured_on, keys, order
        )
        timeline = cls(
            split_points.assign(df) if split_points else df,
            tuple(keys),
            tuple(order),
            split_points,
        )
        return timeline if is_read_once else timeline.pinned()

    @property
    def is_cut(self) -> bool:
        """Whether any key is split into multiple segments."""
        return self.cuts is not None

    @property
    def group(self) -> tuple[str, ...]:
        """The columns that identify a segment."""
        return (*self.keys, SEGMENT_COLUMN) if self.is_cut else self.keys

    def with_rows(self, df: DataFrame) -> "Timeline":
        """Return a copy backed by `df`, which must have the same `group` and `order` columns."""
        return replace(self, rows=df)

    def where(self, condition: ColumnOrName) -> "Timeline":
        """Filter rows by the given condition."""
        return self.with_rows(self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns."""
        return self.with_rows(self.rows.withColumns(columns))

    def select(self, *columns: ColumnOrName) -> "Timeline":
        """Select the given columns, along with the `group` and `order` columns."""
        required_cols = (*self.group, *self.order)
        extra_cols = (
            column
            for column in columns
            if not (isinstance(column, str) and column in required_cols)
        )
        return self.with_rows(self.rows.select(*required_cols, *extra_cols))

    def per(self, *keys: str) -> "Timeline":
        """Append key columns, so that each combination of values forms its own sequence."""
        return replace(self, keys=(*self.keys, *keys))

    def then_by(self, *order: str) -> "Timeline":
        """Append tie-breaker columns to the sort order."""
        return replace(self, order=(*self.order, *order))

    def including(self, df: DataFrame) -> "Timeline":
        """Union with `df`, which must have the key and order columns. Missing columns are null."""
        segmented_df = self.cuts.assign(df) if self.is_cut else df
        return self.with_rows(
            self.rows.unionByName(segmented_df, allowMissingColumns=True)
        )

    def long_keys(self) -> "Timeline":
        """Filter to the split keys."""
        return self.where(col(SEGMENT_COLUMN) > 0)

    def short_keys(self) -> "Timeline":
        """Filter to the unsplit keys. Requires a timeline with split points."""
        return self.where(col(SEGMENT_COLUMN) == 0)

    def with_long_keys(self, df: DataFrame) -> "Timeline":
        """Replace the split keys' rows with those in `df`, without shuffling the unsplit keys."""
        return self.with_rows(
            self.short_keys().rows.unionByName(df.where(col(SEGMENT_COLUMN) > 0))
        )

    def pinned(self) -> "Timeline":
        """Checkpoint the rows of split keys, because every cross-segment step rereads them."""
        if not self.is_cut:
            return self
        checkpoint_df = checkpointed(self.long_keys().rows).withColumnRenamed(
            SEGMENT_COLUMN, "_stored"
        )
        # Without the barrier, the filter excluding unsplit keys would be optimized away as redundant.
        barrier_df = checkpoint_df.select(
            "*", with_pushdown_barrier(**{SEGMENT_COLUMN: "_stored"})
        ).drop("_stored")
        return self.with_long_keys(barrier_df)

    def sized_by(self, proxy_df: DataFrame, repeats: int = 1) -> "Timeline":
        """Set the partition count from a cheap proxy whose rows each represent `repeats` rows."""
        return replace(self, n_tasks=estimate_num_partitions(proxy_df, repeats))

    def dealt(self) -> "Timeline":
        """Repartition by segment into `n_tasks` partitions, if set, replacing a window's shuffle."""
        if self.n_tasks is None:
            return self
        return self.with_rows(self.rows.repartition(self.n_tasks, *self.group))

    def without_piles(self, copies: str | None = None) -> "Timeline":
        """Deduplicate before the shuffle, but only if a row has too many duplicates for one task.

        If `copies` is given, that column is summed over the merged rows.
        """
        if not (self.is_cut and self.cuts.has_pile):
            return self
        if copies is None:
            return self.with_rows(self.rows.dropDuplicates([*self.group, *self.order]))
        grouped = self.rows.groupBy(*self.rows.drop(copies).columns)
        return self.with_rows(grouped.agg(F.sum(copies).alias(copies)))

    def distinct(self, copies: str | None = None) -> "Timeline":
        """Deduplicate on the key and order columns, sharing the sort with later windows.

        If `copies` is given, add a column of that name with the row count before deduplication.
        """
        window = self._window(self.group, self.order)
        window_cols = {"_first": F.row_number().over(window) == rank().over(window)}
        timeline = self
        if copies:
            timeline = self.with_columns(**{copies: lit(1)})
            window_cols[copies] = F.sum(copies).over(window.rangeBetween(0, 0))
        flagged_df = (
            timeline.without_piles(copies).dealt().rows.withColumns(window_cols)
        )
        return self.with_rows(flagged_df.where("_first").drop("_first"))

    def join(self, other_df: DataFrame, how: str = "inner") -> "Timeline":
        """Join `other_df` on the shared key columns. Split keys are joined per segment."""
        join_keys = [key for key in self.keys if key in other_df.columns]
        if self.is_cut:
            other_df, join_keys = self.cuts.replicate(other_df), [
                *join_keys,
                SEGMENT_COLUMN,
            ]
        return self.with_rows(self.rows.join(other_df, join_keys, how))

    def fan_out(
        self, other_df: DataFrame, key: str, high_fan_out: bool | None = None
    ) -> "Timeline":
        """Replicate each sequence for every matching row of `other_df`, identified by `key`.

        A high fan-out uses a salted two-step join with a shuffle in between, so that no task
        multiplies its rows by more than the square root of the number of matches. Callers that
        join the same table repeatedly can pass the result of `has_high_fan_out` as `high_fan_out`.
        """
        join_keys = [name for name in self.keys if name in other_df.columns]
        if not (
            has_high_fan_out(other_df, join_keys)
            if high_fan_out is None
            else high_fan_out
        ):
            return self.join(other_df).per(key)
        key_counts_df = other_df.groupBy(*join_keys).agg(count("*").alias("size"))
        num_salts = ceil(sqrt("size"))
        salts_df = key_counts_df.select(
            *join_keys, explode(sequence(lit(0), num_salts - 1)).alias("_lane")
        )
        salted_df = other_df.join(key_counts_df, join_keys).withColumn(
            "_lane", pmod(xxhash64(key), num_salts)
        )
        replicated = self.join(salts_df).per("_lane")
        joined = replicated.with_rows(
            replicated.rows.repartition(*replicated.group)
        ).join(salted_df)
        return self.with_rows(joined.rows.drop("_lane", "size")).per(key)

    def sliding(
        self,
        window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> "Timeline":
        """Add window columns that read at most `before` preceding and `after` following rows.

        `window_fn` takes the rows and an ordered window, and returns those rows with added columns.
        Each segment is padded with overlap rows from its neighbours, so frames match those of an
        unsplit key. `row_number` is exact up to `before + 1`, and at least that for later rows.
        """
        window = self._window(self.group, self.order)
        if not self.is_cut:
            return self.with_rows(window_fn(self.rows, window))
        padded_df = self.rows.withColumn("_own", lit(True))
        for num_rows, forward in ((before, True), (after, False)):
            if num_rows:
                overlap_df = self._lent(num_rows, forward).withColumn(
                    "_own", lit(False)
                )
                padded_df = padded_df.unionByName(overlap_df)
        return self.with_rows(window_fn(padded_df, window).where("_own").drop("_own"))

    def running(self, **scans: Scan) -> "Timeline":
        """Add running aggregates that span all segments of each key."""
        segment_cols = {
            name: self._scan(
                scan, scan.value, self.group, self.order, scan.includes_current
            )
            for name, scan in scans.items()
        }
        if not self.is_cut:
            return self.with_columns(**segment_cols)
        sort_key = struct(*self.order)
        summaries_df = (
            self.long_keys()
            .rows.groupBy(*self.group)
            .agg(
                *(scan.of_segment(sort_key).alias(name) for name, scan in scans.items())
            )
        )
        prefix_cols = (
            self._scan(scan, col(name), self.keys, [SEGMENT_COLUMN], False).alias(name)
            for name, scan in scans.items()
        )
        prefixes_df = summaries_df.select(
            *self.group, struct(*prefix_cols).alias("_passed")
        )
        merged_cols = {
            name: scan.merge(col("_passed")[name], segment_cols[name])
            for name, scan in scans.items()
        }
        result_df = self.rows.join(prefixes_df, list(self.group), "left").withColumns(
            merged_cols
        )
        return self.with_rows(result_df.drop("_passed"))

    def overall(self, **aggregates: Column) -> "Timeline":
        """Add aggregates computed over all rows of each key."""
        segment_window = Window.partitionBy(*self.group)
        segment_cols = {
            name: aggregate.over(segment_window)
            for name, aggregate in aggregates.items()
        }
        if not self.is_cut:
            return self.with_columns(**segment_cols)
        key_aggs_df = (
            self.long_keys()
            .rows.groupBy(*self.keys)
            .agg(make_struct(**aggregates).alias("_whole"))
        )
        merged_cols = {
            name: coalesce(col("_whole")[name], segment_cols[name])
            for name in aggregates
        }
        return self.with_rows(
            self.join(key_aggs_df, "left").rows.withColumns(merged_cols).drop("_whole")
        )

    def last(self, num_rows: int) -> DataFrame:
        """Return the last `num_rows` rows of each key, with an `age` column (0 for the latest)."""
        df = (
            self._edge(self.rows, num_rows, at_end=True).drop(SEGMENT_COLUMN)
            if self.is_cut
            else self.rows
        )
        row_number = F.row_number().over(
            self._window(self.keys, self.order, descending=True)
        )
        latest_df = df.withColumn("age", row_number).where(col("age") <= num_rows)
        return latest_df.withColumn("age", col("age") - 1)

    def map_segments(
        self, kernel: Kernel, keep_cols: Sequence[str], added_schema: str
    ) -> DataFrame:
        """Run a NumPy kernel over blocks of whole segments, for recurrences SQL cannot express.

        The kernel's output must contain the `group` columns, `keep_cols` and the new columns
        declared in `added_schema`. The caller is responsible for propagating state across segments.
        """
        input_schema = self.rows.schema
        kept_fields = [
            input_schema[name] for name in dict.fromkeys([*self.group, *keep_cols])
        ]
        output_schema = StructType(
            [*kept_fields, *StructType.fromDDL(added_schema)]
        ).toNullable()
        arrow_schema = to_arrow_schema(output_schema)

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_segment_blocks(batches, "_opens"):
                result = kernel(block).select(arrow_schema.names).cast(arrow_schema)
                yield from result.to_batches(max_chunksize=2**16)

        # Only a window guarantees that a segment stays in one partition. A repartition may be
        # optimized away, after which AQE is free to read the upstream shuffle in any other layout.
        is_segment_start = (
            F.row_number().over(self._window(self.group, self.order)) == 1
        )
        flagged_df = self.rows.withColumn("_opens", is_segment_start)
        return flagged_df.sortWithinPartitions(*self.group, *self.order).mapInArrow(
            apply_kernel, output_schema
        )

    def map_apart(
        self, kernel: Kernel, keep_cols: Sequence[str], added_schema: str
    ) -> DataFrame:
        """Apply `map_segments` to the unsplit and split keys separately, then union the results.

        Filters cannot be pushed down through a kernel, so a later step that selects the split keys
        would otherwise recompute all keys. This also avoids shuffling the unsplit keys to combine
        them with the checkpointed split keys.
        """
        if not self.is_cut:
            return self.map_segments(kernel, keep_cols, added_schema)
        unsplit_df = self.short_keys().map_segments(kernel, keep_cols, added_schema)
        split_df = self.long_keys().map_segments(kernel, keep_cols, added_schema)
        return union_prunable_branches(unsplit_df, split_df)

    def _lent(self, num_rows: int, forward: bool) -> DataFrame:
        """Return copies of boundary rows, reassigned to the segments whose frames include them.

        Only the `num_rows` rows at the edge of a segment can fall in another segment's frame. Each
        is needed by exactly the other segments that appear among the next `num_rows` boundary rows.
        """
        boundary_df = self._edge(self.long_keys().rows, num_rows, at_end=forward)
        frame = self._window(self.keys, self.order, descending=not forward).rowsBetween(
            1, num_rows
        )
        target_segments = array_remove(
            collect_set(SEGMENT_COLUMN).over(frame), col(SEGMENT_COLUMN)
        )
        overlap_df = boundary_df.withColumn(SEGMENT_COLUMN, target_segments).withColumn(
            SEGMENT_COLUMN, explode(SEGMENT_COLUMN)
        )
        if self.n_tasks is None:
            return overlap_df.repartition(*self.cuts.keys, SEGMENT_COLUMN)
        return overlap_df.repartition(self.n_tasks, *self.cuts.keys, SEGMENT_COLUMN)

    def _edge(self, df: DataFrame, num_rows: int, at_end: bool) -> DataFrame:
        row_number = F.row_number().over(
            self._window(self.group, self.order, descending=at_end)
        )
        return (
            df.withColumn("_place", row_number)
            .where(col("_place") <= num_rows)
            .drop("_place")
        )

    @classmethod
    def _scan(
        cls,
        scan: Scan,
        value: Column,
        keys: Sequence[str],
        order: Sequence[str],
        inclusive: bool,
    ) -> Column:
        window = cls._window(keys, order, descending=scan.from_the_end)
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return scan.aggregate(value).over(frame)

    @staticmethod
    def _window(
        keys: Sequence[str], order: Sequence[str], descending: bool = False
    ) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *(map(desc, order) if descending else order)
        )
