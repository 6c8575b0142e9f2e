"""Small helpers for building expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, max_by, min_by, struct

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(to_column(value).alias(name) for name, value in fields.items()))


def explode_cases(
    label_col: str, cases: Mapping[object, Mapping[str, ColumnOrName]]
) -> Column:
    """Explode each row into one row per case, with the case's name and its columns."""
    structs = (
        make_struct(**{label_col: lit(name)}, **fields)
        for name, fields in cases.items()
    )
    return inline(array(*structs))


def with_pushdown_barrier(**fields: ColumnOrName) -> Column:
    """Wrap columns for a `select` so that downstream filters don't recompute them.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It never pushes a filter below the generator that produces the column.
    """
    return inline(array(make_struct(**fields)))


def first_by_time(value: ColumnOrName) -> Column:
    """Aggregate to the value in the group's first row, ordered by (ts, seq)."""
    return min_by(value, struct("ts", "seq"))


def last_by_time(value: ColumnOrName) -> Column:
    """Aggregate to the value in the group's last row, ordered by (ts, seq)."""
    return max_by(value, struct("ts", "seq"))
