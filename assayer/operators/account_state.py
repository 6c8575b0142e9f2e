"""Incrementally update stored account state with one batch of ticks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, max_by, struct

from assayer.functions.columns import last_by_time
from assayer.functions.numeric import is_finite
from assayer.operators.indicators import price_history_state, with_signals
from assayer.operators.ledger import get_opening_balances
from assayer.sources.schemas import column_names
from assayer.sources.scratch import cached
from assayer.strategy import Strategy
from assayer.timelines.memory import HISTORY_STATE_SCHEMA

STATE_SCHEMA = f"account_id bigint, series_id bigint, cash double, units double, {HISTORY_STATE_SCHEMA}"

_BALANCE_COLUMNS = ("cash", "units")
_HISTORY_COLUMNS = ("last_seq", "last_ts", "recent")


class IncrementalBatch:
    """A batch of new ticks that resumes from the previous batch's price history and balances.

    Ticks are processed in event-time order or, with `by_arrival`, in arrival order with late ticks
    dropped. New accounts start with their opening balances. Accounts no longer in `accounts` keep
    their state but do not trade.

    Attributes:
        signals: the new ticks with their indicators.
        balances: the cash, units and risk of each active account.
    """

    def __init__(
        self,
        state: DataFrame,
        ticks: DataFrame,
        accounts: DataFrame,
        strategy: Strategy,
        by_arrival: bool = False,
    ) -> None:
        self._memory = price_history_state(strategy)
        longest_history = max_by(struct(*_HISTORY_COLUMNS), "seen").alias("history")
        histories = (
            state.groupBy("series_id")
            .agg(longest_history)
            .select("series_id", "history.*")
        )
        resume = (
            self._memory.resume_by_arrival
            if by_arrival
            else self._memory.resume_by_time
        )
        prices = resume(histories, ticks.where(is_finite("price")), ticks)
        self.signals = with_signals(prices, strategy).where("is_new")

        # The full join gives one row per active or stored account; only active ones have `risk`.
        active_df = get_opening_balances(accounts, strategy)
        active_df = active_df.select("account_id", struct("*").alias("listed"))
        merged_cols = {
            name: coalesce(name, f"listed.{name}")
            for name in ("series_id", *_BALANCE_COLUMNS)
        }
        self._accounts = state.join(active_df, "account_id", "full").withColumns(
            merged_cols
        )
        self.balances = self._accounts.where("listed IS NOT NULL").select(
            "account_id", "listed.series_id", *_BALANCE_COLUMNS, "listed.risk"
        )

    @contextmanager
    def held(self) -> Iterator[None]:
        """Cache the signals and accounts, which are used for both the trades and the next state."""
        with cached(self.signals.rows), cached(self._accounts):
            yield

    def next_state(self, fills: DataFrame) -> DataFrame:
        """Return every account's state after applying the fills and updating the price history."""
        closing_balances = fills.groupBy("account_id").agg(
            last_by_time(struct(*_BALANCE_COLUMNS)).alias("last")
        )
        balance_cols = {
            name: coalesce(f"last.{name}", name) for name in _BALANCE_COLUMNS
        }
        accounts_df = self._accounts.join(
            closing_balances, "account_id", "left"
        ).withColumns(balance_cols)
        updated_state = self._memory.updated(accounts_df, self.signals, "left")
        return updated_state.select(*column_names(STATE_SCHEMA))
