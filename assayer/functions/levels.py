"""Expressions over one side of an order book: an array of (price, qty) levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, least, lit, sort_array

from assayer.functions.columns import ColumnOrName, make_struct
from assayer.functions.numeric import is_positive


def filter_valid_levels(levels: ColumnOrName) -> Column:
    """Keep levels with a finite, positive price and quantity; empty if the side is null."""
    valid_levels = F.filter(
        levels, lambda level: is_positive(level.price) & is_positive(level.qty)
    )
    return coalesce(valid_levels, array())


def total_depth(levels: ColumnOrName) -> Column:
    """Return the total quantity across all levels."""
    return aggregate(levels, lit(0.0), lambda total, level: total + level.qty)


def depth_at_price(levels: ColumnOrName, price: Column) -> Column:
    """Return the total quantity at exactly this price."""
    return total_depth(F.filter(levels, lambda level: level.price == price))


def buy_with_budget(asks: ColumnOrName, budget: float) -> Column:
    """Return the (qty, notional) fill from spending up to `budget`, lowest ask first."""

    def fill_level(acc: Column, level: Column) -> Column:
        affordable_qty = (budget - acc.notional) / level.price
        return make_struct(
            qty=acc.qty + least(level.qty, affordable_qty),
            notional=least(acc.notional + level.qty * level.price, lit(budget)),
        )

    return aggregate(sort_array(asks), _empty_fill(), fill_level)


def sell_units(bids: ColumnOrName, units: Column | float) -> Column:
    """Return the (qty, notional) fill from selling up to `units`, highest bid first."""
    return _fill_units(sort_array(bids, asc=False), lit(units))


def buy_units(asks: ColumnOrName, units: Column | float) -> Column:
    """Return the (qty, notional) fill from buying up to `units`, lowest ask first."""
    return _fill_units(sort_array(asks), lit(units))


def _fill_units(levels: Column, units: Column) -> Column:
    def fill_level(acc: Column, level: Column) -> Column:
        return make_struct(
            qty=least(acc.qty + level.qty, units),
            notional=acc.notional + least(level.qty, units - acc.qty) * level.price,
        )

    return aggregate(levels, _empty_fill(), fill_level)


def _empty_fill() -> Column:
    return make_struct(qty=lit(0.0), notional=lit(0.0))
