"""Exponentially decaying sums per key: y[i] = factor * y[i - 1] + x[i]."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from assayer.timelines.blocks import SegmentBlock
from assayer.timelines.cuts import SEGMENT_COLUMN
from assayer.timelines.timeline import Timeline


@dataclass(frozen=True)
class DecayingSums:
    """Named decaying sums, each defined as (input column, decay factor between 0 and 1).

    The recurrence is linear, so each segment can be summed from zero and the carry-in from earlier
    segments added afterwards. `prepare` computes the carry-ins; a kernel then calls `evaluate`.
    """

    sums: Mapping[str, tuple[str, float]]

    def prepare(self, timeline: Timeline) -> Timeline:
        """Add carry-in columns for split keys: each sum at the end of the previous segment."""
        if not timeline.is_cut:
            return timeline
        timeline = timeline.pinned()
        segment_sums = timeline.long_keys().map_segments(
            self._from_zero, [], f"length long, {self._declare('own')}"
        )
        carry_ins = Timeline(
            segment_sums, timeline.keys, (SEGMENT_COLUMN,)
        ).map_segments(self._hand_on, [SEGMENT_COLUMN], self._declare("inherited"))
        carry_in_cols = [f"inherited_{name}" for name in self.sums]
        joined_df = timeline.long_keys().rows.join(
            carry_ins, list(timeline.group), "left"
        )
        zero_initialized = timeline.with_columns(
            **dict.fromkeys(carry_in_cols, lit(0.0))
        )
        return zero_initialized.with_long_keys(joined_df.fillna(0.0, carry_in_cols))

    def evaluate(self, block: SegmentBlock, name: str) -> np.ndarray:
        """Compute the named sum for every row of a block from a prepared timeline."""
        input_col, factor = self.sums[name]
        values = block[input_col].astype(float)
        values[block.starts] += factor * self.inherited(block, name)
        return decaying_sum(block, values, np.full(len(block), factor))

    def inherited(self, block: SegmentBlock, name: str) -> np.ndarray:
        """Return the named sum's carry-in value for each segment in the block."""
        if f"inherited_{name}" not in block.table.column_names:
            return np.zeros(len(block.starts))
        return block[f"inherited_{name}"][block.starts]

    def _declare(self, prefix: str) -> str:
        return ", ".join(f"{prefix}_{name} double" for name in self.sums)

    def _from_zero(self, block: SegmentBlock) -> pa.Table:
        last_indices = block.ends - 1
        sums = {
            f"own_{name}": self.evaluate(block, name)[last_indices]
            for name in self.sums
        }
        return block.extended(last_indices, length=block.ends - block.starts, **sums)

    def _hand_on(self, block: SegmentBlock) -> pa.Table:
        carry_ins = {}
        for name, (_, factor) in self.sums.items():
            end_values = decaying_sum(
                block, block[f"own_{name}"], factor ** block["length"]
            )
            carry_ins[f"inherited_{name}"] = block.previous(end_values, 0.0)
        return block.extended(**carry_ins)


def decaying_sum(
    block: SegmentBlock, values: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute y[i] = factors[i] * y[i - 1] + values[i] per segment, using recursive doubling."""
    sums = values.astype(float)
    weights = factors.astype(float)
    weights[block.starts] = 0.0
    stride = 1
    while weights.any():
        sums[stride:] += weights[stride:] * np.where(
            weights[stride:] > 0, sums[:-stride], 0.0
        )
        weights[stride:] = weights[stride:] * weights[:-stride]
        stride *= 2
    return sums
