"""Validate legacy logs against the trackers' business rules and reconcile them with each other."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from assayer.functions.clock import seconds
from assayer.functions.columns import explode_cases, make_struct
from assayer.functions.trading import portfolio_value
from assayer.operators.archives import (
    PORTFOLIO_LINE_SCHEMA,
    RATIO_LINE_SCHEMA,
    portfolio_lines,
)
from assayer.operators.quotes import PAIRS, PRICE_DECIMALS, RATIO_DECIMALS
from assayer.sources.scratch import checkpointed
from assayer.timelines import Timeline, latest, total

# Monetary amounts may differ by a cent. Without a trade, balances may differ only by rounding error.
_CENT = 0.01
_UNCHANGED_TOLERANCE = 1e-9


def find_inconsistent_ratios(lines: DataFrame) -> DataFrame:
    """Return the stored ratios that disagree with the stored prices beyond rounding error."""
    pair_cases = {
        pair: {"divisor": f"{metal}_usd", "stored_ratio": f"{pair}_ratio"}
        for pair, metal in PAIRS.items()
    }
    ratio = col("stored_ratio")
    divisor = col("divisor")
    tolerance = (
        10.0**-PRICE_DECIMALS * (1 + F.abs(ratio)) + 10.0**-RATIO_DECIMALS * divisor
    )
    is_placeholder = (ratio == 0) & (divisor <= 0)
    is_consistent = (divisor >= 0) & (
        F.abs(ratio * divisor - col("kvt_usd")) <= tolerance
    )
    return (
        RATIO_LINE_SCHEMA.valid(lines)
        .select("series_id", "line_no", "kvt_usd", explode_cases("pair", pair_cases))
        .where(~is_placeholder & ~is_consistent)
        .select("series_id", "line_no", "pair", "kvt_usd", "divisor", "stored_ratio")
    )


def find_bookkeeping_violations(lines: DataFrame) -> DataFrame:
    """Return one row per log line and violated rule.

    Balance changes are checked only between consecutive lines, and only where a positive ATR
    rules out a restart.
    """
    cash = col("c1usd")
    units = col("kau_grams")
    price = col("kau_price")
    cash_change = cash - col("previous.c1usd")
    units_change = units - col("previous.kau_grams")
    is_continuation = (col("previous.line_no") == col("line_no") - 1) & (col("atr") > 0)
    is_trade = col("signal").isNotNull()
    balance_changed = (
        greatest(F.abs(cash_change), F.abs(units_change)) > _UNCHANGED_TOLERANCE
    )
    valuation_error = col("portfolio_value") - portfolio_value(cash, units, price)
    rules = {
        "wrong_value": F.abs(valuation_error) > _CENT,
        "negative_balance": (cash < 0) | (units < 0),
        "silent_change": is_continuation & ~is_trade & balance_changed,
        "unfair_trade": is_continuation
        & is_trade
        & (F.abs(cash_change + price * units_change) > _CENT),
    }
    findings = explode_cases(
        "finding", {name: {"found": rule} for name, rule in rules.items()}
    )
    return (
        _with_previous_line(lines, "line_no", "c1usd", "kau_grams")
        .rows.select("account_id", "line_no", findings, "timestamp")
        .where("found")
        .drop("found")
    )


def assign_run_numbers(lines: DataFrame) -> Timeline:
    """Add `run_no` to valid lines. A restart is detected when ATR resets to 0 on a price change."""
    previous = col("previous")
    was_reset = (
        (col("atr") == 0)
        & (previous.atr > 0)
        & (previous.kau_price != col("kau_price"))
    )
    run_start_flag = when(previous.isNull() | was_reset, 1)
    return _with_previous_line(lines, "atr", "kau_price").running(
        run_no=total(run_start_flag)
    )


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Return one summary row per tracker run."""
    numbered = assign_run_numbers(lines)
    return numbered.rows.groupBy(
        "account_id", col("run_no").cast("int").alias("run_no")
    ).agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        min_by("timestamp", "line_no").alias("started_at"),
        max_by("timestamp", "line_no").alias("ended_at"),
        count("*").alias("line_count"),
        count("signal").alias("trades"),
        min_by("portfolio_value", "line_no").alias("first_value"),
        max_by("portfolio_value", "line_no").alias("last_value"),
    )


def revalue_at_nearest_price(
    portfolio_archive: DataFrame,
    ratio_archive: DataFrame,
    accounts: DataFrame,
    feeds: DataFrame,
    tolerance_seconds: int = 120,
) -> DataFrame:
    """Revalue each portfolio log line using its feed's ratio history line nearest in time."""
    log_lines = portfolio_lines(portfolio_archive, accounts, feeds).dropna(
        subset=["series_id", "utc_ts"]
    )
    quote = struct("line_no", "timestamp", "kau_usd", "c1usd_usd")
    quotes = (
        RATIO_LINE_SCHEMA.valid(ratio_archive)
        .where("kau_usd > 0 AND c1usd_usd > 0")
        .groupBy("series_id", col("timestamp").alias("utc_ts"))
        .agg(F.min(quote).alias("quote"))
        .withColumns({"account_id": lit(0), "line_no": lit(0)})
    )
    sort_keys = ("utc_ts", "is_logged", "account_id", "line_no")
    combined = (
        log_lines.unionByName(quotes, allowMissingColumns=True)
        .withColumn("is_logged", col("quote").isNull())
        .select(
            "series_id", *sort_keys, "quote", "c1usd", "kau_grams", "portfolio_value"
        )
    )
    with_adjacent_quotes = Timeline.of(checkpointed(combined), order=sort_keys).running(
        earlier=latest("quote"), later=latest("quote").backward()
    )

    def build_candidate(quote_col: str) -> Column:
        distance = F.abs(col(quote_col).timestamp - col("utc_ts"))
        return when(
            distance <= seconds(tolerance_seconds),
            make_struct(distance=distance, quote=quote_col),
        )

    nearest_quote = least(build_candidate("earlier"), build_candidate("later")).quote
    market_value = (
        col("c1usd") * nearest_quote.c1usd_usd
        + col("kau_grams") * nearest_quote.kau_usd
    )
    return with_adjacent_quotes.rows.where("is_logged").select(
        *("account_id", "line_no", "utc_ts"),
        nearest_quote.line_no.alias("ratio_line_no"),
        col("portfolio_value").alias("logged_value"),
        market_value.alias("market_value"),
    )


def _with_previous_line(lines: DataFrame, *fields: str) -> Timeline:
    """Return each account's valid lines in file order, with `fields` lagged into `previous`."""

    def add_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", lag(struct(*fields)).over(window))

    timeline = Timeline.of(
        PORTFOLIO_LINE_SCHEMA.valid(lines),
        ["account_id"],
        ["line_no"],
        measured_on=lines,
    )
    return timeline.sliding(add_previous, before=1)
