"""Find the exit tick for every signal, with no limit on the holding period.

Signals are never joined to all of their later ticks. Most positions close within their own segment.
The rest are checked against one-row summaries of the later segments, and then resolved against the
ticks of the first segment that contains an event (an exit or a trailing stop activation).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from assayer.functions.frames import union_all
from assayer.functions.trading import signal_direction
from assayer.operators.exit_search import ExitSearchTree, Stretches
from assayer.sources.scratch import checkpointed
from assayer.strategy import TOLERANCE, ExitRule
from assayer.timelines import Timeline, total
from assayer.timelines.blocks import SegmentBlock, with_arrays
from assayer.timelines.cuts import SEGMENT_COLUMN, union_prunable_branches

OUTCOMES = ("open", "stop", "target", "trail")
_OPEN, _STOP, _TARGET, _TRAIL = range(len(OUTCOMES))

_ENTRY_COLUMNS = ("seq", "ts", "tick_no", "signal", "side", "price", "atr")
_EXIT_TICK_COLUMNS = ("seq", "ts", "tick_no", "price")
_EXIT_SCHEMA = (
    "peak double, outcome string, exit_seq long, exit_ts timestamp_ntz, exit_tick_no long, "
    "exit_price double"
)


def simulate_positions(signals: Timeline, rule: ExitRule) -> Timeline:
    """Simulate one independent position per signal, entered at the signal tick's price.

    `outcome` is stop, target, trail or open. exit_seq, exit_ts, exit_price and ticks_held describe
    the closing tick and are null while the position is open.
    """

    def find_segment_exits(block: SegmentBlock) -> pa.Table:
        entry_indices = np.flatnonzero(block["side"])
        entries = block.extended(
            entry_indices, peak=np.full(len(entry_indices), np.nan)
        )
        return _find_exits(
            entries,
            block.table,
            rule,
            entry_indices + 1,
            block.per_row(block.ends)[entry_indices],
        )

    ticks = (
        signals.select(
            "signal", signal_direction("signal").alias("side"), "price", "atr"
        )
        .running(tick_no=total(lit(1)))
        .pinned()
    )
    if ticks.is_cut:
        single_segment_df = ticks.short_keys().map_segments(
            find_segment_exits, _ENTRY_COLUMNS, _EXIT_SCHEMA
        )
        multi_segment_df = ticks.long_keys().map_segments(
            find_segment_exits, _ENTRY_COLUMNS, _EXIT_SCHEMA
        )
        positions = union_prunable_branches(
            single_segment_df,
            _resolve_cross_segment_exits(multi_segment_df, ticks, rule),
        )
    else:
        positions = ticks.map_segments(find_segment_exits, _ENTRY_COLUMNS, _EXIT_SCHEMA)
    ticks_held = col("exit_tick_no") - col("tick_no")
    return ticks.with_rows(positions).with_columns(
        entry_price=col("price"), ticks_held=ticks_held
    )


def _find_exits(
    entries: pa.Table,
    ticks: pa.Table,
    rule: ExitRule,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.Table:
    """Search each open position's tick range [start, end) and record its outcome and exit tick."""
    prices = ticks["price"].to_numpy()
    search_tree = ExitSearchTree(Stretches.of_ticks(prices), rule)
    side, entry_price, atr, peak = _position_arrays(entries)
    outcome = np.full(len(entries), _OPEN)
    exit_row = np.zeros(len(entries), dtype=np.int64)
    for _ in range(_max_events_per_position(rule)):
        event_row, peak = search_tree.next_event(
            side, entry_price, atr, peak, start, end
        )
        triggered = np.flatnonzero(event_row < end)
        signed_price = side[triggered] * prices[event_row[triggered]]
        gain = (signed_price - side[triggered] * entry_price[triggered]) / atr[
            triggered
        ]
        meets_target = math.isfinite(rule.target) & (gain >= rule.target - TOLERANCE)
        outcome[triggered] = np.select(
            [meets_target, ~np.isnan(peak[triggered]), gain < 0],
            [_TARGET, _TRAIL, _STOP],
            _OPEN,
        )
        exit_row[triggered], peak[triggered] = event_row[triggered], signed_price
        start = np.where(outcome == _OPEN, np.minimum(event_row + 1, end), end)
    exit_ticks = ticks.select(_EXIT_TICK_COLUMNS).take(
        pa.array(exit_row, mask=outcome == _OPEN)
    )
    exit_columns = {f"exit_{name}": exit_ticks[name] for name in _EXIT_TICK_COLUMNS}
    return with_arrays(
        entries, peak=peak, outcome=pa.array(OUTCOMES).take(outcome), **exit_columns
    )


def _resolve_cross_segment_exits(
    positions: DataFrame, ticks: Timeline, rule: ExitRule
) -> DataFrame:
    """Find exits for positions that were still open at the end of their entry segment.

    `reached` is the segment a position has advanced to, or null if no later segment affects it.
    """
    multi_segment_ticks = ticks.long_keys().rows
    candidate_ticks = multi_segment_ticks.select(
        "series_id", col(SEGMENT_COLUMN).alias("reached"), *_EXIT_TICK_COLUMNS
    )
    # Safe to collect: one row per segment of a multi-segment series, so at most 2 * `MAX_CUTS` rows.
    summaries = _summarize_segments(multi_segment_ticks, ticks).toArrow()
    advance_positions = partial(
        _advance_to_next_event_segment,
        ticks.rows.sparkSession.sparkContext.broadcast(summaries),
        rule,
    )
    positions = positions.withColumn("reached", col(SEGMENT_COLUMN))
    schema = positions.schema

    def find_group_exits(entries: pa.Table, segment_ticks: pa.Table) -> pa.Table:
        start = np.zeros(len(entries), dtype=int)
        end = np.full(len(entries), len(segment_ticks))
        return _find_exits(entries, segment_ticks.sort_by("tick_no"), rule, start, end)

    # Including the entry segment in the key limits both sides of each cogroup to one segment's size.
    cogroup_keys = ["series_id", SEGMENT_COLUMN, "reached"]
    resolved_dfs = []
    for _ in range(_max_events_per_position(rule)):
        positions = checkpointed(positions)
        advanced_df = checkpointed(
            positions.where("outcome = 'open'").mapInArrow(advance_positions, schema)
        )
        resolved_dfs += [
            positions.where("outcome <> 'open'"),
            advanced_df.where("reached IS NULL"),
        ]
        pending_df = advanced_df.where("reached IS NOT NULL")
        pending_keys = pending_df.select(*cogroup_keys).distinct().toDF(*cogroup_keys)
        grouped_ticks = candidate_ticks.join(
            pending_keys, ["series_id", "reached"]
        ).groupBy(*cogroup_keys)
        positions = (
            pending_df.groupBy(*cogroup_keys)
            .cogroup(grouped_ticks)
            .applyInArrow(find_group_exits, schema)
        )
    return union_all([*resolved_dfs, positions]).drop("reached")


def _summarize_segments(df: DataFrame, ticks: Timeline) -> DataFrame:
    running_window = Window.partitionBy(*ticks.group).orderBy(*ticks.order)
    swings = {
        "fall": F.max("price").over(running_window) - col("price"),
        "rise": col("price") - F.min("price").over(running_window),
    }
    extremes = [F.max("price").alias("high"), F.min("price").alias("low")]
    return (
        df.withColumns(swings)
        .groupBy(*ticks.group)
        .agg(*extremes, *(F.max(name).alias(name) for name in swings))
        .orderBy(*ticks.group)
    )


def _advance_to_next_event_segment(
    shared: Broadcast, rule: ExitRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Advance each position to the next segment of its series that contains an event for it."""
    summaries = shared.value
    series_ids, segments, *extremes = (
        column.to_numpy() for column in summaries.columns
    )
    search_tree = ExitSearchTree(Stretches(*extremes), rule)
    segment_keys = np.rec.fromarrays([series_ids, segments])
    for batch in batches:
        entries = pa.Table.from_batches([batch])
        position_keys = [entries[name].to_numpy() for name in ("series_id", "reached")]
        start = segment_keys.searchsorted(
            np.rec.fromarrays(position_keys), side="right"
        )
        end = series_ids.searchsorted(position_keys[0], side="right")
        event_row, peak = search_tree.next_event(*_position_arrays(entries), start, end)
        next_segment = summaries[SEGMENT_COLUMN].take(
            pa.array(event_row, mask=event_row >= end)
        )
        yield from with_arrays(entries, peak=peak, reached=next_segment).to_batches()


def _position_arrays(entries: pa.Table) -> list[np.ndarray]:
    return [entries[name].to_numpy() for name in ("side", "price", "atr", "peak")]


def _max_events_per_position(rule: ExitRule) -> int:
    """Return the maximum event count: the exit, plus trailing stop activation if it can occur."""
    return 2 if rule.trail_start < rule.target else 1
