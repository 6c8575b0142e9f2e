"""Suffix array construction by grouping Lyndon prefixes, without recursion or renaming.

Implements Baier's algorithm ("Linear-time Suffix Sorting", 2016). It processes a text's groups
sequentially, so it is vectorised across texts: each array operation runs one step for all of them.
"""

import numpy as np

from assayer.llm.arrays import (
    run_start_mask,
    offsets_of,
    parent_indices,
    concat_ranges,
    find_runs,
    slices_by_weight,
)

_BYTES_PER_BATCH = 1 << 19


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's suffix array as positions in `data`, laid out by the same `offsets`."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    suffix_arrays = np.empty(len(data), np.int32)
    for chunk in slices_by_weight(lengths[longest_first], _BYTES_PER_BATCH):
        text_indices = longest_first[chunk]
        # Terminate each text with a sentinel that sorts before any byte.
        bounds = offsets_of(lengths[text_indices] + 1)
        positions = concat_ranges(offsets[text_indices], lengths[text_indices] + 1)
        symbols = data.take(positions, mode="clip").astype(np.uint16) + 1
        symbols[bounds[1:] - 1] = 0
        suffixes = _induce_suffix_order(*compute_lyndon_groups(symbols, bounds), bounds)
        suffix_arrays[np.delete(positions, bounds[1:] - 1)] = positions[
            np.delete(suffixes, bounds[:-1])
        ]
    return suffix_arrays


def compute_lyndon_groups(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per suffix, its group's first suffix array slot and the end of its Lyndon prefix.

    Suffixes are initially grouped by their first symbol. Groups are processed in descending order:
    each member's prefix is appended to that of its previous smaller suffix, which then moves to a
    new group at the top of its old one.
    """
    n = len(symbols)
    group, size, list_start, list_length, group_by_end = np.empty((5, n), np.int64)
    prev_smaller, prefix_end = np.arange(-1, n - 1), np.arange(1, n + 1)
    # Each group's member list is written once, in position order. Stale entries are skipped on read.
    member_buffer, n_used = np.empty(2 * n, np.int64), 0

    def create_groups(
        slots: np.ndarray,
        members: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
    ):
        nonlocal n_used
        group[members] = slots.repeat(sizes)
        list_start[slots] = run_starts + n_used
        size[slots] = list_length[slots] = sizes
        group_by_end[slots + sizes - 1] = slots
        member_buffer[n_used : n_used + len(members)] = members
        n_used += len(members)

    by_symbol = symbols.argsort(kind="stable")
    keys = (parent_indices(np.diff(bounds)) << 16 | symbols)[by_symbol]
    run_starts, sizes = find_runs(run_start_mask(keys))
    sort_order, slots = keys[run_starts].argsort(), np.empty_like(run_starts)
    slots[sort_order] = offsets_of(sizes[sort_order])[:-1]
    create_groups(slots, by_symbol, run_starts, sizes)

    top, bottom = bounds[1:] - 1, bounds[:-1]
    while len(top):
        current = group_by_end[top]
        counts = list_length[current]
        members = member_buffer[concat_ranges(list_start[current], counts)]
        members = members[group[members] == current.repeat(counts)]

        # Append each run of consecutive members in one step.
        parents = prev_smaller[members]
        is_run_start = np.ones(len(members), bool)
        np.not_equal(parents[1:], members[:-1], out=is_run_start[1:])
        run_starts, run_lengths = find_runs(is_run_start)
        parents, new_ends = (
            parents[run_starts],
            prefix_end[members[run_starts + run_lengths - 1]],
        )
        prefix_end[parents] = new_ends
        prev_smaller[new_ends] = parents

        # A prefix extended by a longer run moves to a higher group.
        keys = group[parents] << 32 | run_lengths
        sort_order = keys.argsort(kind="stable")
        parents, keys = parents[sort_order], keys[sort_order]
        run_starts, sizes = find_runs(run_start_mask(keys))
        old_groups = keys[run_starts] >> 32
        np.subtract.at(size, old_groups, sizes)
        first_free_slot = old_groups + size[old_groups]
        is_nonempty = first_free_slot > old_groups
        group_by_end[first_free_slot[is_nonempty] - 1] = old_groups[is_nonempty]
        slot_offsets = run_starts - np.maximum.accumulate(
            run_starts * run_start_mask(old_groups)
        )
        create_groups(first_free_slot + slot_offsets, parents, run_starts, sizes)

        unfinished = current - 1 > bottom
        top, bottom = current[unfinished] - 1, bottom[unfinished]
    return group, prefix_end


def _induce_suffix_order(
    group: np.ndarray, prefix_end: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort each group by the suffixes that follow its common prefix, which are all smaller.

    Texts must be ordered by descending length.
    """
    n, sentinels = len(group), bounds[1:] - 1
    prefix_end[sentinels] = n
    dependents = prefix_end.argsort(kind="stable")
    n_dependents = np.bincount(prefix_end)
    dependent_offsets = offsets_of(n_dependents)
    dependent_groups = group[dependents]
    suffixes = np.empty(n, np.int64)
    next_slot = np.arange(n)
    suffixes[bounds[:-1]] = sentinels
    lengths = np.diff(bounds)
    for rank, n_texts in enumerate(
        (-lengths).searchsorted(-np.arange(lengths[0])).tolist()
    ):
        current = suffixes[bounds[:n_texts] + rank]
        ready = concat_ranges(dependent_offsets[current], n_dependents[current])
        groups = dependent_groups[ready]
        slots = next_slot[groups]
        suffixes[slots] = dependents[ready]
        next_slot[groups] = slots + 1
    return suffixes
