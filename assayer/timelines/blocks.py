"""Regroup sorted Arrow batches into blocks of complete segments for NumPy kernels."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class SegmentBlock:
    """A contiguous block of complete segments, each sorted internally.

    Segment i spans rows `starts[i]` (inclusive) to `ends[i]` (exclusive). Many short segments
    share a block, so a kernel incurs Python overhead per block rather than per key.
    """

    table: pa.Table
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def per_row(self, segment_values: np.ndarray) -> np.ndarray:
        """Repeat each segment's value for every row in that segment."""
        return np.repeat(segment_values, self.ends - self.starts, axis=0)

    def previous(
        self, values: np.ndarray, fill_value: np.ndarray | float
    ) -> np.ndarray:
        """Lag `values` by one row, using `fill_value` at the start of each segment."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def extended(
        self, rows: np.ndarray | None = None, **columns: np.ndarray
    ) -> pa.Table:
        """Return all rows, or those at the indices `rows`, with columns added or replaced."""
        return with_arrays(
            self.table if rows is None else self.table.take(rows), **columns
        )


Kernel = Callable[[SegmentBlock], pa.Table]


def with_arrays(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return the table with the given columns added or replaced."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def iter_segment_blocks(
    batches: Iterable[pa.RecordBatch], start_flag_col: str
) -> Iterator[SegmentBlock]:
    """Yield blocks of complete segments, where `start_flag_col` marks each segment's first row.

    A block holds at most one batch plus one segment.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = _true_indices(batch[start_flag_col])
        if buffer and starts.size:
            yield _build_block([*buffer, batch.slice(0, starts[-1])], start_flag_col)
            buffer = [batch.slice(starts[-1])]
        elif batch.num_rows:
            buffer.append(batch)
    if buffer:
        yield _build_block(buffer, start_flag_col)


def _build_block(batches: list[pa.RecordBatch], start_flag_col: str) -> SegmentBlock:
    table = pa.Table.from_batches(batches).combine_chunks()
    starts = _true_indices(table[start_flag_col])
    return SegmentBlock(
        table.drop_columns(start_flag_col),
        starts,
        np.append(starts[1:], table.num_rows),
    )


def _true_indices(flags: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.flatnonzero(flags.to_numpy(zero_copy_only=False))
