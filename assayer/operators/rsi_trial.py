"""Compare a strategy's results using the built-in RSI and a caller-supplied RSI."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    struct,
)

from assayer.functions.columns import explode_cases
from assayer.functions.numeric import is_finite
from assayer.functions.trading import portfolio_value
from assayer.operators import indicators, ledger
from assayer.operators.statements import get_closing_prices
from assayer.sources.scratch import checkpointed
from assayer.strategy import BREAKOUT, Strategy
from assayer.timelines import Timeline

_RSI_VARIANTS = ("base", "own")


def compare_rsi_variants(
    ticks: DataFrame,
    custom_rsi: DataFrame,
    accounts: DataFrame,
    strategy: Strategy = BREAKOUT,
) -> DataFrame:
    """Return each variant's signal count and final value, and the shared signal count, per account.

    Accounts without ticks are excluded. `custom_rsi` has columns series_id, seq and rsi. A tick
    whose RSI is missing or non-finite generates no signal in the "own" variant. If a tick has
    multiple values, the maximum is used.
    """

    def with_variant_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        return indicators.with_window_aggregates(df, window, [strategy]).withColumns(
            {
                "base": indicators.signal(strategy),
                "own": indicators.signal(strategy, col("rsi")),
            }
        )

    valid_ticks = ledger.filter_traded_series(ticks, accounts).where(is_finite("price"))
    valid_rsi = ledger.filter_traded_series(custom_rsi, accounts).where(
        is_finite("rsi")
    )
    # Long and short series read the RSI values separately, so checkpoint to avoid recomputing them.
    valid_rsi = checkpointed(valid_rsi.select("series_id", "seq", "rsi"))
    valid_rsi = valid_rsi.groupBy("series_id", "seq").agg(F.max("rsi").alias("rsi"))
    timeline = Timeline.of(
        valid_ticks.join(valid_rsi, ["series_id", "seq"], "left"),
        measured_on=valid_ticks,
    )
    signals = (
        timeline.sized_by(ticks)
        .distinct()
        .sliding(with_variant_signals, before=strategy.warmup)
    )
    signals = signals.select(
        "price", indicators.atr(strategy).alias("atr"), *_RSI_VARIANTS
    )
    signal_ticks = signals.with_rows(
        checkpointed(signals.rows.where(coalesce(*_RSI_VARIANTS).isNotNull()))
    )

    balances = ledger.get_opening_balances(accounts, strategy)
    by_variant = explode_cases(
        "run", {variant: {"signal": variant} for variant in _RSI_VARIANTS}
    )
    orders = (
        signal_ticks.select("price", "atr", by_variant)
        .where("signal IS NOT NULL")
        .per("run")
    )
    closing_balances = ledger.compute_closing_balances(
        orders.fan_out(balances, "account_id")
    ).groupBy("account_id")
    closing_balances = closing_balances.pivot("run", list(_RSI_VARIANTS)).agg(
        first(struct("cash", "units"))
    )
    signal_counts = signal_ticks.rows.groupBy("series_id").agg(
        *(count(variant).alias(f"{variant}_signals") for variant in _RSI_VARIANTS),
        count_if(isnotnull("base") & isnotnull("own")).alias("shared_signals"),
    )

    def compute_final_value(variant: str) -> Column:
        cash, units = (
            coalesce(f"{variant}.{name}", name) for name in ("cash", "units")
        )
        return portfolio_value(cash, units, "closing_price").alias(f"{variant}_value")

    return (
        balances.join(
            get_closing_prices(valid_ticks).join(signal_counts, "series_id", "left"),
            "series_id",
        )
        .join(closing_balances, "account_id", "left")
        .fillna(0, signal_counts.columns[1:])
        .select(
            "account_id",
            *signal_counts.columns[1:],
            *map(compute_final_value, _RSI_VARIANTS),
        )
    )
