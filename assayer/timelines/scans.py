"""Running aggregates (prefix scans) that can be computed per segment and then merged."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, last, max_by, min_by, when

from assayer.functions.columns import ColumnOrName, to_column


@dataclass(frozen=True)
class Scan:
    """A running aggregate over a key's rows up to the current row. Nulls are ignored.

    Attributes:
        aggregate: the aggregate function to apply over a window.
        merge: combines the result for all preceding segments with that for the current segment.
        is_positional: whether the aggregate is order-dependent.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    is_positional: bool = False
    includes_current: bool = True
    from_the_end: bool = False

    def before(self) -> "Scan":
        """Return a copy of this scan that excludes the current row."""
        return replace(self, includes_current=False)

    def backward(self) -> "Scan":
        """Return a copy of this scan that runs from the key's last row to its first."""
        return replace(self, from_the_end=True)

    def of_segment(self, sort_key: Column) -> Column:
        """Return the scan's result for a whole segment, as an aggregate that needs no sort."""
        if not self.is_positional:
            return self.aggregate(self.value)
        agg_fn = min_by if self.from_the_end else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), sort_key))


def total(value: ColumnOrName) -> Scan:
    """Return a scan for the running sum, which is null until the first non-null value."""
    return Scan(
        to_column(value),
        F.sum,
        lambda prefix, current: coalesce(prefix + current, prefix, current),
    )


def highest(value: ColumnOrName) -> Scan:
    """Return a scan for the running maximum."""
    return Scan(to_column(value), F.max, greatest)


def latest(value: ColumnOrName) -> Scan:
    """Return a scan for the most recent non-null value (forward fill)."""
    return Scan(
        to_column(value),
        lambda column: last(column, ignorenulls=True),
        lambda prefix, current: coalesce(current, prefix),
        is_positional=True,
    )
