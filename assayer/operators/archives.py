"""Parse legacy JSON Lines logs into typed rows, with a rejection reason for each invalid line."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, when

from assayer.functions import json_values as json
from assayer.functions.clock import as_utc, minutes_interval
from assayer.functions.columns import with_pushdown_barrier
from assayer.functions.joins import lookup_join
from assayer.strategy import BUY, SELL

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"


@dataclass(frozen=True)
class LineSchema:
    """Schema and validation rules for the lines of one log type.

    Attributes:
        owner: the ID column of the series or account that the log file belongs to.
        zone: a regex for the time zone suffix of `timestamp`.
        numbers: the fields that must be finite JSON numbers.
        has_signal: whether there is an optional `signal` field.
    """

    owner: str
    zone: str
    numbers: tuple[str, ...]
    has_signal: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse and deduplicate lines. Invalid ones get null fields, `raw_line` and a `reason`.

        `timestamp` is the wall-clock time as logged. The raw text of valid lines is dropped before
        the shuffle.
        """
        get_field = partial(json.member, "line")
        timestamp_str = regexp_extract(
            json.strict_string(get_field("timestamp")),
            rf"\A({_TIMESTAMP_PATTERN}){self.zone}\z",
            1,
        )
        typed_columns = {"timestamp": timestamp_str.try_cast("timestamp_ntz")}
        typed_columns |= {
            name: json.strict_number(get_field(name)) for name in self.numbers
        }

        is_timestamp_null = col("timestamp").isNull()
        reason = when(
            is_timestamp_null & ~json.is_object(get_field()),
            "not exactly one JSON object",
        )
        reason = reason.when(
            is_timestamp_null, "timestamp is not a real time in the log's format"
        )
        for name in self.numbers:
            reason = reason.when(col(name).isNull(), f"{name} is not a finite number")
        if self.has_signal:
            typed_columns["signal"] = json.strict_string(get_field("signal"))
            is_buy_or_sell = coalesce(col("signal").isin(BUY, SELL), lit(False))
            is_invalid_signal = (
                json.json_type(get_field("signal")) != "null"
            ) & ~is_buy_or_sell
            reason = reason.when(is_invalid_signal, "signal is not BUY, SELL or null")

        is_valid = col("reason").isNull()
        validated_columns = with_pushdown_barrier(
            **{name: when(is_valid, col(name)) for name in typed_columns},
            reason="reason",
            raw_line=when(~is_valid, col("raw_line")),
        )
        return (
            json.with_parsed_json(lines, "raw_line", "line")
            .withColumns(typed_columns)
            .withColumn("reason", reason)
            .select(self.owner, "line_no", validated_columns)
            .distinct()
        )

    def valid(self, lines: DataFrame) -> DataFrame:
        """Return the deduplicated valid lines with their typed fields."""
        return self.parse(lines).where("reason IS NULL").drop("reason", "raw_line")


RATIO_LINE_SCHEMA = LineSchema(
    "series_id",
    r"\+00:00",
    ("kvt_usd", "kau_usd", "kag_usd", "c1usd_usd", "kvt_kau_ratio", "kvt_kag_ratio"),
)
PORTFOLIO_LINE_SCHEMA = LineSchema(
    "account_id",
    "",
    ("c1usd", "kau_grams", "kau_price", "portfolio_value", "atr"),
    has_signal=True,
)


def ratio_lines(lines: DataFrame) -> DataFrame:
    """Parse ratio history lines with UTC timestamps. is_placeholder flags a failed poll's zeros."""
    is_placeholder = expr("kvt_usd = 0 AND kau_usd = 0 AND kag_usd = 0")
    parsed = RATIO_LINE_SCHEMA.parse(lines)
    return parsed.withColumns(
        {"timestamp": as_utc("timestamp"), "is_placeholder": is_placeholder}
    )


def portfolio_lines(
    lines: DataFrame, accounts: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Parse portfolio log lines, adding the account's series_id and the UTC timestamp, utc_ts."""
    account_offsets = accounts.select("account_id", "series_id").join(
        feeds.select("series_id", "utc_offset_minutes"), "series_id", "left"
    )
    utc_offset = minutes_interval(coalesce("utc_offset_minutes", lit(0)))
    enriched = lookup_join(
        PORTFOLIO_LINE_SCHEMA.parse(lines), account_offsets, ["account_id"], "left"
    )
    return enriched.select(
        *(
            "account_id",
            "line_no",
            "series_id",
            "timestamp",
            "c1usd",
            "kau_grams",
            "kau_price",
        ),
        *("signal", "portfolio_value", "atr", "reason", "raw_line"),
        (col("timestamp") - utc_offset).alias("utc_ts"),
    )
