"""Expressions for position sizing, order fills and portfolio valuation."""

from pyspark.sql import Column
from pyspark.sql.functions import least, try_divide, when

from assayer.functions.columns import ColumnOrName, to_column, make_struct
from assayer.strategy import BUY, SELL


def signal_direction(signal: ColumnOrName) -> Column:
    """Return 1 for BUY, -1 for SELL and 0 for no signal."""
    return (
        when(to_column(signal) == BUY, 1)
        .when(to_column(signal) == SELL, -1)
        .otherwise(0)
    )


def position_size(cash: Column, risk_fraction: Column, atr: Column) -> Column:
    """Return the number of units for which a one-ATR move equals the fraction of cash at risk."""
    return try_divide(cash * risk_fraction, atr)


def buy_fill(order_qty: Column, price: Column, cash: Column, units: Column) -> Column:
    """Fill a buy order capped by cash: struct of capped, qty, notional, cash_after and units_after.

    qty is null if the order is capped at a price of 0, where no quantity spends exactly the cash.
    """
    is_capped = order_qty * price > cash
    qty = when(is_capped, try_divide(cash, price)).otherwise(order_qty)
    notional = when(is_capped, cash).otherwise(order_qty * price)
    return make_struct(
        capped=is_capped,
        qty=qty,
        notional=notional,
        cash_after=cash - notional,
        units_after=units + qty,
    )


def sell_fill(order_qty: Column, price: Column, cash: Column, units: Column) -> Column:
    """Fill a sell order capped by the units held, returning the same fields as `buy_fill`."""
    qty = least(order_qty, units)
    return make_struct(
        capped=order_qty > units,
        qty=qty,
        notional=qty * price,
        cash_after=cash + qty * price,
        units_after=units - qty,
    )


def portfolio_value(
    cash: ColumnOrName, units: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return cash plus the market value of the units at the given price."""
    return to_column(cash) + to_column(units) * to_column(price)
