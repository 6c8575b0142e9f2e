"""Bin packing by dominance reduction (Martello and Toth, 1990), then best fit decreasing."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, repeat


class _ItemsBySize:
    """A sorted multimap from size to item ids."""

    def __init__(self, sizes: Sequence[int] = ()) -> None:
        self.sizes: list[int] = []
        self._numbers: dict[int, list[int]] = defaultdict(list)
        for item_id, size in enumerate(sizes):
            self.put(size, item_id)

    def __contains__(self, size: int) -> bool:
        return bool(self._numbers[size])

    def put(self, size: int, item_id: int) -> None:
        if size not in self:
            insort(self.sizes, size)
        self._numbers[size].append(item_id)

    def take(self, size: int) -> int:
        item_id = self._numbers[size].pop()
        if size not in self:
            del self.sizes[bisect_left(self.sizes, size)]
        return item_id

    def largest(self, max_size: int, besides: int | None = None) -> int | None:
        """Return the largest size up to `max_size`, excluding one item of size `besides`."""
        idx = bisect_right(self.sizes, max_size) - 1
        if idx >= 0 and self.sizes[idx] == besides and len(self._numbers[besides]) == 1:
            idx -= 1
        return self.sizes[idx] if idx >= 0 else None

    def smallest(self, count: int, above: int = 0) -> list[int]:
        """Return the sizes of up to `count` of the smallest items larger than `above`."""
        idx = bisect_right(self.sizes, above)
        sizes = self.sizes[idx : idx + count]
        item_sizes = (
            x for size in sizes for x in repeat(size, len(self._numbers[size]))
        )
        return list(islice(item_sizes, count))


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items with sizes from 1 to `capacity` and return each bin as a list of item indices."""
    items = _ItemsBySize(sizes)
    dominant_bins = list(_extract_dominant_bins(items, capacity))
    return dominant_bins + _pack_best_fit(items, capacity)


def find_dominant_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the bins fixed by dominance reduction. Some optimal packing contains all of them."""
    return list(_extract_dominant_bins(_ItemsBySize(sizes), capacity))


def _extract_dominant_bins(items: _ItemsBySize, capacity: int) -> Iterator[list[int]]:
    """Remove and yield dominant bins, largest item first, until a full pass finds none."""
    changed = True
    while changed:
        changed = False
        for size in items.sizes[::-1]:
            while size in items:
                item_id = items.take(size)
                completion = _find_dominant_completion(items, capacity - size)
                if completion is None:
                    items.put(size, item_id)
                    break
                yield [item_id, *map(items.take, completion)]
                changed = True


def _find_dominant_completion(items: _ItemsBySize, residual: int) -> list[int] | None:
    """Return up to two sizes that dominate every other way to fill `residual`, or None."""

    def can_fit(count: int, above: int = 0) -> bool:
        sizes = items.smallest(count, above)
        return len(sizes) == count and sum(sizes) <= residual

    first = items.largest(residual)
    if first is None:
        return []
    if first == residual or not can_fit(2):
        return [first]
    if can_fit(3):
        return None
    second = items.largest(residual - first, besides=first)
    if second is not None:
        return None if can_fit(2, above=second) else [first, second]
    small_sizes = items.sizes[: bisect_right(items.sizes, residual // 2)]
    pair_sums = (
        size + (items.largest(residual - size, besides=size) or 0)
        for size in small_sizes
    )
    return [first] if all(pair_sum <= first for pair_sum in pair_sums) else None


def _pack_best_fit(items: _ItemsBySize, capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    bins_by_residual = _ItemsBySize()
    while items.sizes:
        size = items.sizes[-1]
        if not bins_by_residual.smallest(1, above=size - 1):
            bins_by_residual.put(capacity, len(bins))
            bins.append([])
        (residual,) = bins_by_residual.smallest(1, above=size - 1)
        best_bin = bins_by_residual.take(residual)
        bins[best_bin].append(items.take(size))
        bins_by_residual.put(residual - size, best_bin)
    return bins
