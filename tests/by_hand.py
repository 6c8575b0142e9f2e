"""Naive Python reference implementations of calculations that have no reference SQL."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import median

import pyarrow.parquet as pq

from assayer.strategy import ExitRule


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def group_ticks_by_series(
    ticks: list[tuple], above: float = -math.inf
) -> dict[int, list[tuple]]:
    """Return each series' sorted, distinct (ts, seq, price) rows with a finite price > `above`."""
    ticks_by_series = defaultdict(set)
    for series_id, seq, ts, price in ticks:
        if price is not None and above < price < math.inf:
            ticks_by_series[series_id].add((ts, seq, price))
    return {series_id: sorted(rows) for series_id, rows in ticks_by_series.items()}


def compute_atr_and_side(prices: list[float], idx: int) -> tuple[float, int]:
    """Return the ATR and the signal at tick `idx`: 1 for buy, -1 for sell or 0 for none."""
    if idx < 14:
        return 0.0, 0
    changes = [curr - prev for prev, curr in pairwise(prices[idx - 14 : idx + 1])]
    total_abs_change = sum(map(abs, changes))
    rsi = (
        100 * sum(change for change in changes if change > 0) / total_abs_change
        if total_abs_change
        else 50
    )
    is_buy = prices[idx] > max(prices[idx - 8 : idx]) and rsi > 60 + 1e-6
    is_sell = prices[idx] < min(prices[idx - 8 : idx]) and rsi < 40 - 1e-6
    return total_abs_change / 14, is_buy - is_sell


def find_first_exit(
    prices: list[float], entry_idx: int, side: int, atr: float, rule: ExitRule
) -> tuple:
    """Return the outcome and exit index (None if still open) of a position opened at `entry_idx`."""
    peak_gain = -math.inf
    for idx in range(entry_idx + 1, len(prices)):
        gain = side * (prices[idx] - prices[entry_idx]) / atr
        peak_gain = max(peak_gain, gain)
        is_trailing = peak_gain >= rule.trail_start - 1e-6
        if gain >= rule.target - 1e-6:
            return "target", idx
        if (
            gain
            <= (peak_gain - rule.trail_distance if is_trailing else -rule.stop) + 1e-6
        ):
            return "trail" if is_trailing else "stop", idx
    return "open", None


def usable(value: float | None, default: float) -> float:
    """Return `value`, or `default` if it is null or not finite."""
    return value if value is not None and math.isfinite(value) else default


def portfolio_log(ticks: list[tuple], accounts: list[tuple]) -> list[tuple]:
    """Return each account's post-trade balances and pre-trade portfolio value at every tick."""
    log = []
    ticks_by_series = group_ticks_by_series(ticks)
    for account_id, series_id, *account_params in accounts:
        cash, units, risk = map(usable, account_params, (5000.0, 50.0, 0.005))
        rows = ticks_by_series.get(series_id, [])
        prices = [price for _, _, price in rows]
        for idx, (_, seq, price) in enumerate(rows):
            portfolio_value, (atr, side) = cash + units * price, compute_atr_and_side(
                prices, idx
            )
            qty = cash * risk / atr if side else 0.0
            qty = min(qty, units) if side < 0 else qty
            notional = qty * price
            if side > 0 and notional > cash:
                qty, notional = (cash / price, cash) if price else (0.0, 0.0)
            cash = cash - side * notional
            units = units + side * qty
            log.append((account_id, seq, cash, units, portfolio_value))
    return log


def build_ledger_with_exits(
    ticks: list[tuple], accounts: list[tuple], rule: ExitRule
) -> list[tuple]:
    """Return all entry and exit fills, with at most one open position per account."""
    fills = []
    ticks_by_series = group_ticks_by_series(ticks)
    for account_id, series_id, *account_params in accounts:
        cash, units, risk = map(usable, account_params, (5000.0, 50.0, 0.005))
        rows = ticks_by_series.get(series_id, [])
        prices = [price for _, _, price in rows]
        position_end_idx = -1
        for entry_idx, (_, entry_seq, entry_price) in enumerate(rows):
            atr, side = compute_atr_and_side(prices, entry_idx)
            if not side or entry_idx <= position_end_idx:
                continue
            outcome, exit_idx = find_first_exit(prices, entry_idx, side, atr, rule)
            position_end_idx = exit_idx or len(rows)
            qty = cash * risk / atr
            for reason, fill_idx, fill_side in [
                ("entry", entry_idx, side),
                (outcome, exit_idx, -side),
            ]:
                if fill_idx is None:
                    continue
                ts, seq, price = rows[fill_idx]
                qty = min(qty, units) if fill_side < 0 else qty
                notional = qty * price
                if fill_side > 0 and notional > cash:
                    qty, notional = (cash / price, cash) if price else (0.0, 0.0)
                cash = cash - fill_side * notional
                units = units + fill_side * qty
                pnl = None if reason == "entry" else qty * side * (price - entry_price)
                trade = (
                    reason,
                    "BUY" if fill_side > 0 else "SELL",
                    qty,
                    price,
                    notional,
                    pnl,
                )
                fills.append((account_id, seq, ts, entry_seq, *trade, cash, units))
    return fills


def evaluate_garch(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    """Return the mean GARCH(1,1) loss for `alpha` and `beta`, and the one-step variance forecast."""
    long_run_variance = variance = sum(ret**2 for ret in returns) / len(returns)
    loss = 0.0
    for ret in returns:
        loss += math.log(variance) + ret**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * ret**2 + beta * variance
        )
    return loss / len(returns), variance


def fit_feed_bias(ticks: list[tuple], feeds: list[tuple]) -> list[tuple]:
    """Return each feed's observation count and bias after five iterations of median polish."""
    asset_by_feed = {feed[0]: feed[1] for feed in feeds}
    log_prices_by_minute = defaultdict(dict)
    for series_id, rows in group_ticks_by_series(ticks, above=0).items():
        for ts, _, price in rows if series_id in asset_by_feed else []:
            minute = ts.replace(second=0, microsecond=0)
            log_prices_by_minute[asset_by_feed[series_id], minute][series_id] = (
                math.log(price)
            )
    bias = defaultdict(float)
    for _ in range(5):
        offsets = defaultdict(list)
        for log_prices in (
            log_prices
            for log_prices in log_prices_by_minute.values()
            if len(log_prices) >= 3
        ):
            consensus = median(
                log_price - bias[feed_id] for feed_id, log_price in log_prices.items()
            )
            for feed_id, log_price in log_prices.items():
                offsets[feed_id].append(log_price - consensus)
        bias = {feed_id: median(values) for feed_id, values in offsets.items()}
    return [
        (
            feed_id,
            asset_by_feed[feed_id],
            len(offsets[feed_id]),
            math.exp(bias[feed_id]),
        )
        for feed_id in bias
    ]
