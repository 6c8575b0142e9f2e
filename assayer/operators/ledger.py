"""Compute running balances, sizing each order from the balances after the previous one.

Order sizes depend on cash and the caps couple cash to units, so no window aggregate can express
this. It is implemented as a fold over Arrow batches per account and segment. Only orders go through
the fold; window functions forward-fill the balances across the ticks between them.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, when

from assayer.functions.joins import is_broadcastable
from assayer.functions.numeric import finite_or_default
from assayer.functions.trading import signal_direction, portfolio_value
from assayer.operators.indicators import compute_tick_signals
from assayer.strategy import BREAKOUT, Strategy
from assayer.timelines import Timeline, latest
from assayer.timelines.blocks import SegmentBlock
from assayer.timelines.cuts import SEGMENT_COLUMN
from assayer.timelines.relay import StateHandoff

FILL_COLUMNS = (
    "account_id",
    "seq",
    "ts",
    "signal",
    "qty",
    "price",
    "notional",
    "cash",
    "units",
)

_TICK_COLUMNS = ("ts", "signal", "price", "atr")
_BALANCE_COLUMNS = ("cash", "units")
_AMOUNT_COLUMNS = ("qty", "notional", "cash", "units")

# Record type that `_fold_orders` yields for each order.
_FOLD_STEP_DTYPE = np.dtype([(name, float) for name in (*_AMOUNT_COLUMNS, "capped")])

# A segment's closing cash and units: the fold result, and coefficients per opening dollar and unit.
_EFFECT_COLUMNS = [
    f"{balance}_{basis}"
    for basis in ("folded", "per_dollar", "per_unit")
    for balance in _BALANCE_COLUMNS
]


def get_opening_balances(
    accounts: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Return each account's series, cash, units and risk, using strategy defaults for invalid values."""
    return accounts.select(
        "account_id",
        "series_id",
        finite_or_default("opening_cash", strategy.opening_cash).alias("cash"),
        finite_or_default("opening_units", strategy.opening_units).alias("units"),
        finite_or_default("risk", strategy.risk).alias("risk"),
    )


def compute_traded_signals(
    ticks: DataFrame, accounts: DataFrame, strategy: Strategy = BREAKOUT
) -> Timeline:
    """Run `compute_tick_signals` on the series selected by `filter_traded_series`."""
    return compute_tick_signals(filter_traded_series(ticks, accounts), strategy)


def filter_traded_series(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop series without an account before any shuffle, if the accounts can be broadcast.

    Otherwise all rows are kept, since an extra shuffle join would cost more than it saves.
    """
    traded_series = accounts.select("series_id")
    return (
        rows.join(broadcast(traded_series), "series_id", "semi")
        if is_broadcastable(traded_series)
        else rows
    )


def fan_out_by_account(
    signals: Timeline, balances: DataFrame, is_wide: bool | None = None
) -> Timeline:
    """Replicate each tick per account of its series, adding the account's opening balances and risk.

    See `Timeline.fan_out` for `is_wide`.
    """
    return signals.select(*_TICK_COLUMNS).fan_out(balances, "account_id", is_wide)


def compute_fills(ticks: Timeline) -> Timeline:
    """Compute a fill for each signal tick from `fan_out_by_account`, including zero-quantity fills."""
    return execute(ticks.where("signal IS NOT NULL"), keep=_TICK_COLUMNS)


def fills(
    signals: Timeline, balances: DataFrame, is_wide: bool | None = None
) -> Timeline:
    """Return one fill per account and signal of its series."""
    return compute_fills(fan_out_by_account(signals, balances, is_wide))


def build_account_ticks(signals: Timeline, balances: DataFrame) -> Timeline:
    """Return one row per account and tick of its series, with balances before and after the tick."""
    ticks = fan_out_by_account(signals.select(*_TICK_COLUMNS).pinned(), balances)
    return forward_fill_balances(ticks, compute_fills(ticks).pinned())


def forward_fill_balances(ticks: Timeline, account_fills: Timeline) -> Timeline:
    """Union fills with the non-signal ticks from `fan_out_by_account` and forward-fill balances."""
    non_signal_ticks = ticks.where("signal IS NULL").select(
        *_TICK_COLUMNS, *_BALANCE_COLUMNS
    )
    merged = ticks.with_rows(
        account_fills.rows.unionByName(non_signal_ticks.rows, allowMissingColumns=True)
    ).dealt()
    is_fill = col("signal").isNotNull()
    forward_filled = merged.running(
        **{
            f"last_{name}": latest(when(is_fill, col(name)))
            for name in _BALANCE_COLUMNS
        }
    )
    balances_after = {name: coalesce(f"last_{name}", name) for name in _BALANCE_COLUMNS}
    balances_before = {
        f"{name}_before": coalesce(f"{name}_before", balances_after[name])
        for name in _BALANCE_COLUMNS
    }
    return forward_filled.with_columns(**balances_after, **balances_before).select(
        *account_fills.rows.columns
    )


def build_untraded_ticks(signals: Timeline, balances: DataFrame) -> Timeline:
    """Like `build_account_ticks`, but skip the fold for a strategy that never signals."""
    account_ticks = signals.fan_out(balances, "account_id")
    return account_ticks.with_columns(
        cash_before=col("cash"), units_before=col("units")
    )


def build_portfolio_log(account_ticks: Timeline, *extra_columns: str) -> DataFrame:
    """Build the portfolio log, with pre-trade valuations and post-trade balances for each tick."""
    return account_ticks.rows.select(
        "account_id",
        "seq",
        col("ts").alias("timestamp"),
        col("cash").alias("c1usd"),
        col("units").alias("kau_grams"),
        col("price").alias("kau_price"),
        "signal",
        portfolio_value("cash_before", "units_before", "price").alias(
            "portfolio_value"
        ),
        "atr",
        (col("units_before") * col("price")).alias("holding_value"),
        *extra_columns,
    )


def execute(orders: Timeline, keep: Sequence[str] = ()) -> Timeline:
    """Fill each key's orders sequentially.

    Each order has signal, price, atr, risk, and its key's opening cash and units. If the sort
    columns include `closes`, it flags orders that reuse the previous fill's quantity. The result
    has qty, notional, cash_before, units_before, and the post-trade cash and units.
    """
    fill_schema = ", ".join(
        f"{name} double" for name in (*_AMOUNT_COLUMNS, "cash_before", "units_before")
    )
    fold_input = _prepare_fold_input(orders, keep)
    return orders.with_rows(
        fold_input.map_apart(_compute_row_fills, [*orders.order, *keep], fill_schema)
    )


def compute_closing_balances(orders: Timeline) -> DataFrame:
    """Like `execute`, but return only each key's buy and sell counts and closing cash and units."""
    segment_totals = _prepare_fold_input(orders).map_apart(
        _compute_segment_totals, [], "buys long, sells long, cash double, units double"
    )
    if not orders.is_cut:
        return segment_totals
    return segment_totals.groupBy(*orders.keys).agg(
        *(F.sum(name).alias(name) for name in ("buys", "sells")),
        *(max_by(name, SEGMENT_COLUMN).alias(name) for name in ("cash", "units")),
    )


def _prepare_fold_input(orders: Timeline, keep: Sequence[str] = ()) -> Timeline:
    """Build the fold input, with cash and units set to the opening balances of each row's segment."""
    input_columns = dict.fromkeys([*keep, "price", "atr", "risk", "cash", "units"])
    fold_input = orders.select(*input_columns, signal_direction("signal").alias("side"))
    if "closes" not in orders.order:
        fold_input = fold_input.with_columns(closes=lit(False))
    effect_schema = ", ".join(f"{name} double" for name in _EFFECT_COLUMNS)
    handoff = StateHandoff(
        ("cash", "units"), _compute_segment_effects, effect_schema, _apply_effect
    )
    return handoff.settle(fold_input)


def _fold_orders(
    orders: Iterable[tuple],
    cash: float,
    units: float,
    capped_flags: Iterable[bool] | None = None,
) -> Iterator[tuple]:
    """Yield (qty, notional, cash, units, capped) per order; `capped_flags` overrides the cap check."""
    qty = 0.0
    for (side, price, atr, risk, is_closing), is_capped in zip(
        orders, capped_flags or repeat(None)
    ):
        if not is_closing:
            qty = cash * risk / atr
        if is_capped is None:
            is_capped = qty * price > cash if side > 0 else qty > units
        if not is_capped:
            notional = qty * price
        elif side < 0:
            qty, notional = units, units * price
        else:
            qty, notional = (cash / price, cash) if price else (0.0, 0.0)
        cash -= side * notional
        units += side * qty
        yield qty, notional, cash, units, is_capped


def _iter_segments(block: SegmentBlock) -> Iterator[tuple[list[tuple], float, float]]:
    """Iterate over each segment's orders, opening cash and opening units as plain Python values."""
    columns = (
        block[name].tolist() for name in ("side", "price", "atr", "risk", "closes")
    )
    orders = list(zip(*columns))
    spans = map(slice, block.starts, block.ends)
    cash, units = (block[name][block.starts].tolist() for name in ("cash", "units"))
    return zip((orders[span] for span in spans), cash, units)


def _compute_row_fills(block: SegmentBlock) -> pa.Table:
    """Compute each row's fill and the balances before and after it."""
    fold_steps = chain.from_iterable(
        _fold_orders(*segment) for segment in _iter_segments(block)
    )
    fill_records = np.fromiter(fold_steps, _FOLD_STEP_DTYPE)
    columns = {name: fill_records[name] for name in _AMOUNT_COLUMNS}
    for name in _BALANCE_COLUMNS:
        columns[f"{name}_before"] = block.previous(
            fill_records[name], block[name][block.starts]
        )
    return block.extended(**columns)


def _fold_to_closing_balances(
    orders: list[tuple],
    cash: float,
    units: float,
    capped_flags: Sequence[bool] | None = None,
) -> tuple[float, float]:
    """Return the cash and units after the last order."""
    closing = cash, units
    for _, _, cash_after, units_after, _ in _fold_orders(
        orders, cash, units, capped_flags
    ):
        closing = cash_after, units_after
    return closing


def _compute_segment_totals(block: SegmentBlock) -> pa.Table:
    """Return one row per segment with its buy and sell counts and closing balances."""
    cash, units = np.array(
        [_fold_to_closing_balances(*segment) for segment in _iter_segments(block)]
    ).T
    buys, sells = (
        np.add.reduceat(block["side"] == side, block.starts) for side in (1, -1)
    )
    return block.extended(block.starts, buys=buys, sells=sells, cash=cash, units=units)


def _compute_segment_effects(block: SegmentBlock) -> pa.Table:
    """Compute each segment's closing balances and their coefficients on the opening balances.

    For a fixed set of capped orders, closing balances are linear in the opening balances.
    """
    effects = []
    for orders, cash, units in _iter_segments(block):
        _, _, cash_history, units_history, capped_flags = zip(
            *_fold_orders(orders, cash, units)
        )
        coefficients = (
            *_fold_to_closing_balances(orders, 1.0, 0.0, capped_flags),
            *_fold_to_closing_balances(orders, 0.0, 1.0, capped_flags),
        )
        effects.append([cash_history[-1], units_history[-1], *coefficients])
    return block.extended(
        block.starts, **dict(zip(_EFFECT_COLUMNS, np.array(effects).T))
    )


def _apply_effect(opening: tuple[float, float], effect: dict) -> tuple[float, float]:
    """Estimate closing balances for new opening balances, assuming the same orders are capped."""
    folded_balances = effect["cash_folded"], effect["units_folded"]
    if opening == (effect["cash"], effect["units"]):
        return folded_balances

    def extrapolate(balance_name: str, folded_value: float) -> float:
        coefficients = (
            effect[f"{balance_name}_per_dollar"],
            effect[f"{balance_name}_per_unit"],
        )
        estimate = sum(
            (
                amount * coefficient
                for amount, coefficient in zip(opening, coefficients)
                if amount
            ),
            0.0,
        )
        if not math.isfinite(estimate):
            return folded_value
        # A negative estimate means a cap was missed; applying it would have left exactly 0.
        return 0.0 if estimate < 0 <= folded_value else estimate

    return extrapolate("cash", folded_balances[0]), extrapolate(
        "units", folded_balances[1]
    )
