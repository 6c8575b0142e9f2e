"""Validity checks and rounding for doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, signum, when

from assayer.functions.columns import ColumnOrName, to_column

# Splits a double into high and low parts whose products are exact (Dekker, 1971).
_SPLITTER = 2.0**27 + 1
# Beyond this many places, the power of ten has too many significant bits for exact products.
_MAX_DECIMAL_PLACES = 11
# Above this value, adjacent doubles are more than 1 apart.
_MAX_EXACT_INTEGER = 2.0**53


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless NaN or infinite; null for null. Spark orders NaN above infinity."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for a finite value above 0; null for null."""
    return (to_column(value) > 0) & (to_column(value) < math.inf)


def finite_or_default(value: ColumnOrName, default: float | None) -> Column:
    """Return the value if it is finite, otherwise the default."""
    return when(is_finite(value), to_column(value)).otherwise(
        lit(default).cast("double")
    )


def round_exact(value: ColumnOrName, places: int) -> Column:
    """Round half to even using the double's exact binary value, matching Python's `round`.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they treat
    2.00005 as a tie although the double is slightly below it. Here, when the scaled value ends in
    exactly .5, the sign of the multiplication's rounding error breaks the tie.
    """
    if not 0 <= places <= _MAX_DECIMAL_PLACES:
        raise ValueError(
            f"places must be from 0 to {_MAX_DECIMAL_PLACES}, not {places}"
        )
    value = to_column(value)
    scale = 10.0**places
    scaled = value * scale
    high_part = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled))
    return when(F.abs(scaled) < _MAX_EXACT_INTEGER, rounded / scale).otherwise(value)
