"""Content-defined text segmentation that gives identical byte windows the same key.

A window's anchor is the minimum hash of its k-grams, where k is two fifths of the window length
(winnowing, Schleimer et al., 2003). The anchor depends only on the window's bytes, and adjacent
windows usually share it. A segment is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from assayer.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mixed,
    parent_indices,
    concat_ranges,
    find_runs,
)
from assayer.llm.text import uint64_windows

_WINDOWS_PER_BATCH = 1 << 15
# Periodic text has the same anchor throughout, so split it after roughly this many windows.
_PERIODIC_RUN_LENGTH = 512


class Segments(NamedTuple):
    """Segments stored as parallel arrays, sorted by text index and start offset."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    anchor_recurs: np.ndarray


def split_into_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Split texts into segments that cover every window of `window` bytes exactly once."""
    run_starts, anchors = _find_anchor_changes(data, window)
    text_ids = (np.diff(offsets) >= window).nonzero()[0]
    window_start = offsets[text_ids]
    window_stop = offsets[text_ids + 1] - window + 1
    first_run = run_starts.searchsorted(window_start, "right") - 1
    run_counts = run_starts.searchsorted(window_stop) - first_run
    run_idx = concat_ranges(first_run, run_counts)
    text_idx = parent_indices(run_counts)
    start = np.maximum(run_starts[run_idx] - window_start[text_idx], 0)
    end = (
        np.minimum(run_starts[run_idx + 1], window_stop[text_idx])
        - window_start[text_idx]
    )
    heads, n_runs = find_runs(
        run_start_mask(text_idx)
        | run_start_mask(anchors[run_idx])
        | run_start_mask(start // _PERIODIC_RUN_LENGTH)
    )
    n_windows = end[heads + n_runs - 1] - start[heads]
    return Segments(
        text_ids[text_idx[heads]],
        start[heads],
        n_windows,
        anchors[run_idx[heads]],
        n_runs > 1,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor moves (plus an end sentinel) and their anchors."""
    gram_size = max(8, window * 2 // 5)
    position_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + window).bit_length()) - 1)
    starts, anchors = [], [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = mixed(
            uint64_windows(data[offset : offset + _WINDOWS_PER_BATCH + window - 1])[
                :-7
            ].copy()
        )
        for i, shift in enumerate(_doubling_shifts(8, gram_size)):
            hashes = (
                hashes[:-shift] * (GOLDEN_RATIO_64 + np.uint64(2 * i)) + hashes[shift:]
            )
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, window - gram_size + 1):
            minima = np.minimum(minima[:-shift], minima[shift:])
        change_points = run_start_mask(minima).nonzero()[0]
        starts.append(offset + change_points)
        anchors.append(hashes[minima[change_points] & position_mask])
    return np.concatenate([*starts, [len(data)]]), np.concatenate(anchors).view(
        np.int64
    )


def _doubling_shifts(span: int, target_span: int) -> list[int]:
    """Return the shifts that grow `span` to `target_span` by combining overlapping spans."""
    shifts = []
    while span < target_span:
        shifts.append(min(span, target_span - span))
        span += shifts[-1]
    return shifts
