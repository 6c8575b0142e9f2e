"""Account reports built on the ledger: performance, statements, gains and exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from assayer.functions.clock import to_local_date
from assayer.functions.columns import first_by_time, last_by_time
from assayer.functions.numeric import is_finite
from assayer.functions.trading import portfolio_value
from assayer.operators import ledger
from assayer.operators.ticks import coalesce_to_unknown
from assayer.strategy import BREAKOUT, BUY, SELL, Strategy
from assayer.timelines import highest, total


def compute_performance(
    ticks: DataFrame, accounts: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Compute each account's closing balances, final value, buy-and-hold value and drawdown.

    `worst_of_peak` is the minimum ratio of value to running peak, over rows with a positive peak.
    """
    balances = ledger.get_opening_balances(accounts, strategy)
    value = portfolio_value("cash_before", "units_before", "price").alias("value")
    equity_curve = (
        ledger.build_account_ticks(
            ledger.compute_traded_signals(ticks, accounts, strategy), balances
        )
        .select("signal", "price", "cash", "units", value)
        .running(peak=highest("value"))
    )
    account_stats = equity_curve.rows.groupBy("series_id", "account_id").agg(
        count("signal").alias("signals"),
        last_by_time(struct("cash", "units", "value", "price")).alias("last"),
        F.min(when(col("peak") > 0, col("value") / col("peak"))).alias("worst_of_peak"),
    )
    return balances.join(account_stats, ["series_id", "account_id"], "left").select(
        "account_id",
        coalesce("signals", lit(0)).alias("signals"),
        coalesce("last.cash", "cash").alias("cash"),
        coalesce("last.units", "units").alias("units"),
        col("last.value").alias("final_value"),
        portfolio_value("cash", "units", "last.price").alias("hold_value"),
        "worst_of_peak",
    )


def build_daily_statements(
    ticks: DataFrame, accounts: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Return trade counts, turnover, closing balances and value per account and day with ticks."""
    return _aggregate_account_days(ticks, accounts, strategy).select(
        *("account_id", "day", "buys", "sells", "spent", "received", "cash", "units"),
        portfolio_value("cash", "units", "closing_price").alias("closing_value"),
    )


def compute_asset_exposure(
    ticks: DataFrame,
    accounts: DataFrame,
    feeds: DataFrame,
    strategy: Strategy = BREAKOUT,
) -> DataFrame:
    """Compute end-of-day totals per asset, forward-filling accounts on days they have no ticks."""
    next_day = lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    sum_cols = ("cash", "units", "holding_value")
    intervals = (
        _aggregate_account_days(ticks, accounts, strategy)
        .withColumns(
            {"until": next_day, "holding_value": expr("units * closing_price")}
        )
        .join(feeds.select("series_id", "asset"), "series_id", "left")
        .groupBy(coalesce_to_unknown("asset"), col("day").alias("since"), "until")
        .agg(
            count("*").alias("account_count"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    # One entry per date, so the calendar does not grow with the number of ticks.
    calendar = (
        ticks.where(is_finite("price")).agg(collect_set(to_local_date("ts"))).scalar()
    )

    def is_in_interval(day: Column) -> Column:
        return (day >= col("since")) & (col("until").isNull() | (day < col("until")))

    return (
        intervals.withColumn("calendar", calendar)
        .withColumn("day", explode(F.filter("calendar", is_in_interval)))
        .groupBy("day", "asset")
        .agg(*(F.sum(name).alias(name) for name in ("account_count", *sum_cols)))
    )


def realized_gains(
    ticks: DataFrame, accounts: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Compute the units sold, proceeds and FIFO cost basis for each account.

    Opening units are costed at the series' first price. Sales consume the oldest lots first, so the
    sold quantity of each lot can be derived from running sums without matching sales to lots.
    Accounts with a negative holding or fill quantity are excluded because FIFO does not apply.
    """
    balances = ledger.get_opening_balances(accounts, strategy).where("units >= 0")
    sell_qty = _amount_for_side(SELL, "qty")
    fills = ledger.fills(
        ledger.compute_traded_signals(ticks, accounts, strategy), balances
    ).running(sold_later=total(sell_qty).backward())
    # Later sales consume a lot only after exhausting the units held before it was bought.
    remaining_sell_qty = greatest(col("sold_later") - col("units_before"), lit(0.0))
    trade_totals = fills.rows.groupBy("series_id", "account_id").agg(
        F.sum(sell_qty).alias("units_sold"),
        F.sum(_amount_for_side(SELL, "notional")).alias("proceeds"),
        F.sum(
            least(_amount_for_side(BUY, "qty"), remaining_sell_qty) * col("price")
        ).alias("purchase_cost"),
        F.min("qty").alias("least_qty"),
    )
    first_prices = (
        ticks.where(is_finite("price"))
        .groupBy("series_id")
        .agg(first_by_time("price").alias("first_price"))
    )
    opening_cost = least("units", "units_sold") * col("first_price")
    cost_basis = (opening_cost + col("purchase_cost")).alias("cost_basis")
    return (
        balances.join(first_prices, "series_id")
        .join(trade_totals, ["series_id", "account_id"], "left")
        .withColumns(
            _coalesce_to_zero("units_sold", "proceeds", "purchase_cost", "least_qty")
        )
        .where("least_qty >= 0")
        .select("account_id", "units_sold", "proceeds", cost_basis)
    )


def get_closing_prices(ticks: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the last finite price per series and `group_cols`. Duplicates do not affect it."""
    grouped = ticks.where(is_finite("price")).groupBy("series_id", *group_cols)
    return grouped.agg(last_by_time("price").alias("closing_price"))


def _aggregate_account_days(
    ticks: DataFrame, accounts: DataFrame, strategy: Strategy
) -> DataFrame:
    """Aggregate fills by account and day, then forward-fill the closing balances.

    Only fills are folded into balances, and the forward-fill window has just one row per day.
    """
    balances = ledger.get_opening_balances(accounts, strategy)
    day = to_local_date("ts").alias("day")
    fills = ledger.fills(
        ledger.compute_traded_signals(ticks, accounts, strategy), balances
    ).rows
    daily_trades = fills.groupBy("account_id", day).agg(
        count_if(col("signal") == BUY).alias("buys"),
        count_if(col("signal") == SELL).alias("sells"),
        F.sum(_amount_for_side(BUY, "notional")).alias("spent"),
        F.sum(_amount_for_side(SELL, "notional")).alias("received"),
        last_by_time(struct("cash", "units")).alias("closing"),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    return (
        balances.join(get_closing_prices(ticks, day), "series_id")
        .join(daily_trades, ["account_id", "day"], "left")
        .withColumn("closing", last("closing", ignorenulls=True).over(account_window))
        .withColumns(
            {name: coalesce(f"closing.{name}", name) for name in ("cash", "units")}
        )
        .withColumns(_coalesce_to_zero("buys", "sells", "spent", "received"))
    )


def _amount_for_side(side: str, amount_col: str) -> Column:
    return when(col("signal") == side, col(amount_col)).otherwise(0.0)


def _coalesce_to_zero(*col_names: str) -> dict[str, Column]:
    return {name: coalesce(name, lit(0)) for name in col_names}
