"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_trunc`, `timestampdiff` and casts to TIMESTAMP all convert through the session time zone,
which shifts timestamps that fall into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    hour,
    minute,
    timestamp_micros,
    unix_seconds,
)

from assayer.functions.columns import ColumnOrName, to_column

MICROS_PER_SECOND = 1_000_000


def seconds(amount: int) -> Column:
    """Return an interval of `amount` seconds."""
    return expr(f"INTERVAL {int(amount)} SECONDS")


def minutes_interval(amount: Column | int) -> Column:
    """Return an interval of `amount` minutes."""
    return seconds(60) * amount


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole microseconds from start to end."""
    return (
        (to_column(end) - to_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from start to end."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def to_local_date(ts: ColumnOrName) -> Column:
    """Return the timestamp's date without time zone conversion."""
    return to_column(ts).cast("date")


def floor_to_minutes(ts: ColumnOrName, bucket_minutes: int = 1) -> Column:
    """Floor a timestamp to a bucket of `bucket_minutes` minutes, aligned to midnight."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    return to_local_date(ts).cast("timestamp_ntz") + minutes_interval(
        floor(minute_of_day / bucket_minutes) * bucket_minutes
    )


def as_utc(ts: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to an instant, interpreting it as UTC."""
    return timestamp_micros(micros_between(expr("TIMESTAMP_NTZ '1970-01-01'"), ts))


def to_utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
