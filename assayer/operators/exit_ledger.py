"""Build a ledger in which signals open positions and stops, targets or trailing stops close them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from assayer.functions.columns import explode_cases
from assayer.operators import exits, ledger
from assayer.operators.indicators import compute_tick_signals
from assayer.strategy import ALL_EXITS, BREAKOUT, BUY, SELL, ExitRule, Strategy
from assayer.timelines import Timeline
from assayer.timelines.blocks import SegmentBlock
from assayer.timelines.relay import StateHandoff

# Sentinel exit tick number for a position that never closes.
_NEVER_CLOSED_TICK_NO = 2**62


def build_ledger_with_exits(
    ticks: DataFrame,
    accounts: DataFrame,
    strategy: Strategy = BREAKOUT,
    rule: ExitRule = ALL_EXITS,
) -> DataFrame:
    """Return all fills for each account, allowing one open position at a time.

    A signal opens a position if none is open, sized by risk from the current cash balance: a BUY
    buys units, a SELL sells some of those held. The first tick that meets the exit rule reverses
    the same quantity, with reason stop, target or trail; buying back is capped by cash. Signals up
    to and including that tick are ignored. entry_seq links a position's entry and exit fills, and
    gain is the exit fill's realized profit or loss against the entry price.
    """
    positions = _drop_overlapping_positions(
        exits.simulate_positions(compute_tick_signals(ticks, strategy), rule)
    )
    exit_side = when(col("signal") == BUY, SELL).otherwise(BUY)
    leg_columns = ("fill_seq", "fill_ts", "signal", "price", "reason")
    legs = {
        False: dict(
            zip(leg_columns, ("seq", "ts", "signal", "entry_price", lit("entry")))
        ),
        True: dict(
            zip(
                leg_columns, ("exit_seq", "exit_ts", exit_side, "exit_price", "outcome")
            )
        ),
    }
    # Both legs keep the entry's sort key, so no position is open across a segment boundary.
    orders = (
        positions.select("atr", "entry_price", explode_cases("closes", legs))
        .where("fill_seq IS NOT NULL")
        .then_by("closes")
        .fan_out(ledger.get_opening_balances(accounts, strategy), "account_id")
    )
    price_change = col("price") - col("entry_price")
    gain = col("qty") * when(col("signal") == SELL, price_change).otherwise(
        -price_change
    )
    return ledger.execute(orders, keep=[*leg_columns, "entry_price"]).rows.select(
        "account_id",
        col("fill_seq").alias("seq"),
        col("fill_ts").alias("ts"),
        col("seq").alias("entry_seq"),
        *("reason", "signal", "qty", "price", "notional"),
        when(col("closes"), gain).alias("gain"),
        *("cash", "units"),
    )


def _drop_overlapping_positions(positions: Timeline) -> Timeline:
    """Keep only the positions that open after the previously kept position has closed.

    This depends only on prices, so it is computed once per series rather than per account.
    """
    candidates = positions.with_columns(
        frees_at=coalesce("exit_tick_no", lit(_NEVER_CLOSED_TICK_NO)),
        busy_until=lit(0).cast("long"),
    )
    handoff = StateHandoff(
        ["busy_until"],
        _summarize_segment_ends,
        "last_entry long, busy_after long",
        _hand_on,
    )
    output_columns = ["seq", "ts", "signal", "entry_price", "atr", "outcome"]
    output_columns += ["exit_seq", "exit_ts", "exit_price"]
    flagged = handoff.settle(candidates).map_apart(
        lambda block: block.extended(taken=_non_overlapping_mask(block)),
        output_columns,
        "taken boolean",
    )
    return positions.with_rows(flagged.where("taken"))


def _non_overlapping_mask(block: SegmentBlock) -> np.ndarray:
    entry_ticks = block["tick_no"].tolist()
    exit_ticks = block["frees_at"].tolist()
    initial_busy_until = block["busy_until"][block.starts].tolist()
    mask = np.zeros(len(block), dtype=bool)
    for start, end, busy_until in zip(block.starts, block.ends, initial_busy_until):
        for row in range(start, end):
            if entry_ticks[row] > busy_until:
                mask[row], busy_until = True, exit_ticks[row]
    return mask


def _summarize_segment_ends(block: SegmentBlock) -> pa.Table:
    busy_after = np.maximum.reduceat(
        np.where(_non_overlapping_mask(block), block["frees_at"], 0), block.starts
    )
    last_entry = block["tick_no"][block.ends - 1]
    return block.extended(block.starts, last_entry=last_entry, busy_after=busy_after)


def _hand_on(state: tuple[int], segment: dict) -> tuple[int]:
    return state if state[0] >= segment["last_entry"] else (segment["busy_after"],)
