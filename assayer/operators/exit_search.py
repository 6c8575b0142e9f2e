"""Find the first price that triggers an exit rule, in O(log n) time for an exit n prices ahead."""

from dataclasses import dataclass

import numpy as np

from assayer.strategy import TOLERANCE, ExitRule


@dataclass(frozen=True)
class Stretches:
    """Price statistics for consecutive intervals, such as single ticks or whole segments.

    Attributes:
        fall: the maximum drawdown, from one price in the interval to a later one.
        rise: the maximum run-up, from one price in the interval to a later one.
    """

    high: np.ndarray
    low: np.ndarray
    fall: np.ndarray
    rise: np.ndarray

    @classmethod
    def of_ticks(cls, prices: np.ndarray) -> "Stretches":
        """Create one interval per price."""
        return cls(prices, prices, np.zeros(len(prices)), np.zeros(len(prices)))


class ExitSearchTree:
    """A segment tree over price intervals that skips subtrees in which no exit rule triggers.

    A position's `peak` is its best signed price since its trailing stop activated, and NaN before.
    Signed prices are negated for a short position, so that higher is always better.
    """

    def __init__(self, intervals: Stretches, rule: ExitRule) -> None:
        self._rule = rule
        # Axes: statistic (best price, worst price, max drawdown), side (long, short), interval.
        level = np.array(
            [
                [intervals.high, -intervals.low],
                [intervals.low, -intervals.high],
                [intervals.fall, intervals.rise],
            ]
        )
        levels = [level]
        while level.shape[-1] > 1:
            level = _merge_nodes(level[..., 0:-1:2], level[..., 1::2])
            levels.append(level)
        self._nodes = np.concatenate(levels, axis=-1)
        self._level_start = np.cumsum([0] + [level.shape[-1] for level in levels])

    def next_event(
        self,
        side: np.ndarray,
        entry_price: np.ndarray,
        atr: np.ndarray,
        peak: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each position's first exit or trailing stop activation in [start, end).

        Returns the index of that interval, or `end` if there is none, and the peak just before it.
        """
        cursor, peak = start.astype(np.int64), peak.copy()
        level = np.zeros(len(cursor), dtype=np.int64)
        active = np.flatnonzero(cursor < end)
        while active.size:
            node_start, height = cursor[active], level[active]
            node_end = node_start + (1 << height)
            in_range = node_end <= end[active]
            node = np.where(
                in_range, self._level_start[height] + (node_start >> height), 0
            )
            best, worst, drawdown = self._nodes[:, (side[active] < 0).astype(int), node]
            signed_entry = side[active] * entry_price[active]
            can_skip = in_range & ~self._triggers(
                (best - signed_entry) / atr[active],
                (worst - signed_entry) / atr[active],
                np.maximum(drawdown, peak[active] - worst) / atr[active],
            )
            peak[active] = np.where(
                can_skip, np.maximum(peak[active], best), peak[active]
            )
            cursor[active] = np.where(can_skip, node_end, node_start)
            is_parent_aligned = (node_end >> height) % 2 == 0
            level[active] = np.where(can_skip, height + is_parent_aligned, height - 1)
            active = active[(level[active] >= 0) & (cursor[active] < end[active])]
        return cursor, peak

    def _triggers(
        self, best: np.ndarray, worst: np.ndarray, drawdown: np.ndarray
    ) -> np.ndarray:
        rule = self._rule
        is_trailing = ~np.isnan(drawdown)
        profit_threshold = np.where(
            is_trailing, rule.target, min(rule.target, rule.trail_start)
        )
        hits_stop = np.where(
            is_trailing,
            drawdown >= rule.trail_distance - TOLERANCE,
            worst <= TOLERANCE - rule.stop,
        )
        return hits_stop | (
            np.isfinite(profit_threshold) & (best >= profit_threshold - TOLERANCE)
        )


def _merge_nodes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    drawdown = np.maximum.reduce([left[2], right[2], left[0] - right[1]])
    return np.array(
        [np.maximum(left[0], right[0]), np.minimum(left[1], right[1]), drawdown]
    )
