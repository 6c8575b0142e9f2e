"""Run a sequential fold in parallel across the segments of a split key.

Each segment is folded from an estimate of its initial state and produces a one-row summary.
Scanning the summaries in order refines the estimates, and this repeats until they converge (the
parareal method of Lions, Maday and Turinici, 2001). The first segment's state is known, so at least
one more segment converges per iteration; if the effect of earlier state decays, all of them
converge in a few iterations.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from assayer.sources.scratch import checkpointed
from assayer.timelines.blocks import SegmentBlock, Kernel
from assayer.timelines.cuts import SEGMENT_COLUMN
from assayer.timelines.timeline import Timeline

_log = logging.getLogger(__name__)

# Estimates within this relative tolerance differ only by floating-point rounding.
_REL_TOLERANCE = 1e-12
# Ignore differences this small: near underflow, precision is too low for estimates to converge.
_ABS_TOLERANCE = 1e-200


@dataclass(frozen=True)
class StateHandoff:
    """Defines how a fold propagates its state from one segment to the next.

    Attributes:
        state: the initial-state columns. On input, every row holds its key's initial state.
        summarise: a kernel that folds each segment from that state and returns one summary row.
        summary: the schema of the columns that `summarise` adds.
        advance: computes a segment's final state from an initial state and the summary row. It must
            be exact for the state the summary was computed from, and may approximate for any other.
    """

    state: Sequence[str]
    summarise: Kernel
    summary: str
    advance: Callable[[tuple, dict], tuple]

    def settle(self, timeline: Timeline) -> Timeline:
        """Replace the state columns with the converged initial state of each row's segment."""
        if not timeline.is_cut:
            return timeline
        timeline = timeline.pinned()
        split_timeline = timeline.long_keys()
        return timeline.with_long_keys(
            self._opened_with(
                split_timeline, self._openings(split_timeline), "left"
            ).rows
        )

    def _openings(self, timeline: Timeline) -> DataFrame:
        """Solve for each segment's initial state, recomputing only those whose estimate changed."""
        summaries_df = timeline.map_segments(self.summarise, self.state, self.summary)
        summary_cols = summaries_df.columns
        dtypes = dict(summaries_df.dtypes)
        estimate_schema = (
            "".join(f"guessed_{name} {dtypes[name]}, " for name in self.state)
            + "moved boolean"
        )
        num_recomputed = 0
        for iteration in range(1, timeline.cuts.most + 3):
            summary_timeline = Timeline(summaries_df, timeline.keys, (SEGMENT_COLUMN,))
            estimates_df = checkpointed(
                summary_timeline.map_segments(self._walk, summary_cols, estimate_schema)
            )
            changed_df = estimates_df.where("moved")
            if not (num_changed := changed_df.count()):
                _log.info(
                    "refolded %d segments and settled in %d passes",
                    num_recomputed,
                    iteration,
                )
                return estimates_df
            num_recomputed += num_changed
            changed_segments = self._opened_with(timeline, changed_df, "inner")
            summaries_df = changed_segments.map_segments(
                self.summarise, self.state, self.summary
            )
            summaries_df = summaries_df.unionByName(
                estimates_df.where("NOT moved").select(*summary_cols)
            )
        raise RuntimeError("the fold did not settle within one pass per segment")

    def _opened_with(
        self, timeline: Timeline, estimates_df: DataFrame, how: str
    ) -> Timeline:
        estimate_cols = {name: f"guessed_{name}" for name in self.state}
        initial_state_df = estimates_df.select(*timeline.group, *estimate_cols.values())
        state_cols = {
            name: coalesce(estimate, name) for name, estimate in estimate_cols.items()
        }
        joined_df = timeline.rows.join(initial_state_df, list(timeline.group), how)
        return timeline.with_rows(
            joined_df.withColumns(state_cols).drop(*estimate_cols.values())
        )

    def _walk(self, block: SegmentBlock) -> pa.Table:
        summaries = block.table.to_pylist()
        initial_states, changed = [], []
        for start, end in zip(block.starts, block.ends):
            state = tuple(summaries[start][name] for name in self.state)
            for summary in summaries[start:end]:
                previous_estimate = (summary[name] for name in self.state)
                initial_states.append(state)
                changed.append(not all(map(_is_close, state, previous_estimate)))
                state = self.advance(state, summary)
        estimates = {
            f"guessed_{name}": values
            for name, values in zip(self.state, zip(*initial_states))
        }
        return block.extended(moved=changed, **estimates)


def _is_close(first: float, second: float) -> bool:
    if isinstance(first, int):
        return first == second
    both_nan = math.isnan(first) and math.isnan(second)
    return both_nan or math.isclose(
        first, second, rel_tol=_REL_TOLERANCE, abs_tol=_ABS_TOLERANCE
    )
