"""Test signals, fills and exits against worked examples and reference implementations."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, signum, when

from assayer.operators import backtests, indicators, ledger, orders
from assayer.operators.exit_search import ExitSearchTree, Stretches
from assayer.operators.rsi_trial import compare_rsi_variants
from assayer.plans import portfolios
from assayer.strategy import ALL_EXITS, BRACKET, BREAKOUT, ExitRule, Strategy
from assayer.timelines import Timeline
from tests import by_hand
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.made_up import (
    HOT_SERIES_ID,
    EDGE_CASE_TABLES,
    make_dataframe,
    make_minute_rows,
)

RISING_PRICES = [100.0 + step for step in range(15)]

# Each case pairs a price series with the expected (atr, rsi, signal) at its last tick.
SIGNAL_CASES = [
    (RISING_PRICES[:14], (0.0, 50.0, None)),
    (RISING_PRICES, (1.0, 100.0, "BUY")),
    (RISING_PRICES[::-1], (1.0, 0.0, "SELL")),
    ([155.14] * 15, (0.0, 50.0, None)),
    ([*RISING_PRICES[:14], 113.0], (13 / 14, 100.0, None)),
    ([100.0, *[96.0] * 13, 102.0], (10 / 14, 60.0, None)),
    ([*[2000.0] * 14, 155.14], (1844.86 / 14, 0.0, "SELL")),
    ([2000.0, 155.14, *[2000.0] * 15], (0.0, 50.0, None)),
]

# Each case pairs (signal, price, atr, cash, units) with the expected (qty, cash_after, units_after).
FILL_CASES = [
    (("BUY", 100.0, 2.0, 5000.0, 50.0), (12.5, 3750.0, 62.5)),
    (("BUY", 100.0, 0.5, 5000.0, 50.0), (50.0, 0.0, 100.0)),
    (("BUY", 100.0, 0.25, 5000.0, 50.0), (50.0, 0.0, 100.0)),
    (("BUY", 0.0, 2.0, 5000.0, 50.0), (12.5, 5000.0, 62.5)),
    (("SELL", 100.0, 2.0, 5000.0, 50.0), (12.5, 6250.0, 37.5)),
    (("SELL", 100.0, 0.25, 5000.0, 50.0), (50.0, 10000.0, 0.0)),
    (("SELL", 100.0, 2.0, 10000.0, 0.0), (0.0, 10000.0, 0.0)),
    (("SELL", 100.0, 2.0, 0.0, 100.0), (0.0, 0.0, 100.0)),
]


def make_signal_case_ticks(spark):
    rows = [
        row
        for case_id, (prices, _) in enumerate(SIGNAL_CASES)
        for row in make_minute_rows(prices, case_id)
    ]
    return make_dataframe(spark, "ticks", rows)


def test_signals_match_worked_examples(spark):
    latest_df = indicators.compute_tick_signals(make_signal_case_ticks(spark)).last(1)
    expected = [(case_id, *values) for case_id, (_, values) in enumerate(SIGNAL_CASES)]
    assert_rows_equal(latest_df.select("series_id", "atr", "rsi", "signal"), expected)


@pytest.mark.parametrize(
    "strategy",
    [
        BREAKOUT.watch_only(),
        Strategy(fixed_rsi=50.0),
        Strategy(channel_includes_current=True),
    ],
)
def test_either_watch_only_setting_suppresses_all_signals(spark, strategy):
    signals = indicators.compute_tick_signals(make_signal_case_ticks(spark), strategy)
    assert signals.rows.where("signal IS NOT NULL").isEmpty()


def test_single_orders_and_ledger_produce_same_fills(spark):
    rows = [
        (case_id, 1, *inputs, 0.005) for case_id, (inputs, _) in enumerate(FILL_CASES)
    ]
    requests_df = make_dataframe(spark, "order_requests", rows)
    expected = [(case_id, *outputs) for case_id, (_, outputs) in enumerate(FILL_CASES)]
    single_fills_df = orders.filled(requests_df).select(
        "account_id", "qty", "cash_after", "units_after"
    )
    ledger_df = ledger.execute(Timeline(requests_df, ("account_id",), ("seq",))).rows
    assert_rows_equal(single_fills_df, expected, rel=0, abs_tol=0)
    assert_rows_equal(
        ledger_df.select("account_id", "qty", "cash", "units"),
        expected,
        rel=0,
        abs_tol=0,
    )


def test_long_ledger_converges_in_few_passes_despite_cash_underflow(
    spark, short_segments, caplog
):
    # Each buy leaves 0.1% of the cash, so the balance is close to underflow after 100 buys.
    rows = [
        (1, seq, "BUY" if seq % 3 else "SELL", 1.0, 1.0, 5e3, 50.0, 0.999)
        for seq in range(600)
    ]
    timeline_args = (
        make_dataframe(spark, "order_requests", rows),
        ("account_id",),
        ("seq",),
    )
    with caplog.at_level("INFO", "assayer"):
        segmented_df = ledger.compute_closing_balances(Timeline.of(*timeline_args))
    assert caplog.records[-1].args[-1] <= 4
    assert_rows_equal(
        segmented_df, ledger.compute_closing_balances(Timeline(*timeline_args))
    )


def test_fill_preserves_portfolio_value(spark, odd_dir):
    value_after_fill = col("c1usd") + col("kau_grams") * col("kau_price")
    log_df = portfolios.portfolio_log(spark, odd_dir)
    assert (
        log_df.agg(F.max(F.abs(value_after_fill - col("portfolio_value")))).first()[0]
        < 1e-8
    )


@pytest.mark.parametrize(
    "values",
    [{"atr_period": 100}, {"lookback": 0}, {"atr_period": 1.5}, {"risk": math.nan}],
)
def test_strategy_rejects_invalid_parameters(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Strategy(**values)


def test_exit_distances_must_be_positive():
    with pytest.raises(ValueError, match="stop"):
        ExitRule(stop=0.0)


def test_invalid_settings_are_logged_with_reason(spark, caplog):
    valid_settings = backtests.iter_valid_settings(
        make_dataframe(
            spark, "strategy_settings", EDGE_CASE_TABLES["strategy_settings"]
        )
    )
    assert sorted(dict(valid_settings)) == [1, 2, 3]
    invalid_fields = {
        record.args[0]: str(record.args[1]).split()[0] for record in caplog.records
    }
    assert invalid_fields == {4: "atr_period", 5: "lookback", 6: "rsi_long"}


def test_accepts_large_number_of_settings(spark):
    settings_df = make_dataframe(
        spark, "strategy_settings", [(n, 14, 8, 60.0, 40.0, 0.1) for n in range(12_000)]
    )
    assert len(dict(backtests.iter_valid_settings(settings_df))) == 12_000


def test_multi_pass_sweep_matches_single_pass(spark, monkeypatch):
    input_dfs = [
        make_dataframe(spark, name, EDGE_CASE_TABLES[name])
        for name in ("ticks", "strategy_settings")
    ]
    single_pass_df = backtests.run_parameter_sweep(*input_dfs)
    monkeypatch.setattr(backtests, "SETTINGS_PER_PASS", 1)
    assert_rows_equal(backtests.run_parameter_sweep(*input_dfs), single_pass_df)


def test_portfolio_log_matches_tick_by_tick_replay(spark, odd_dir, whole_or_cut):
    log_df = portfolios.portfolio_log(spark, odd_dir)
    columns = ("account_id", "seq", "c1usd", "kau_grams", "portfolio_value")
    assert_rows_equal(
        log_df.select(*columns),
        by_hand.portfolio_log(EDGE_CASE_TABLES["ticks"], EDGE_CASE_TABLES["accounts"]),
    )


def test_ledger_executes_only_rows_with_signals(spark, odd_dir, monkeypatch):
    input_counts = []
    original_execute = ledger.execute

    def execute_spy(orders: Timeline, **kwargs) -> Timeline:
        input_counts.append(orders.rows.count())
        return original_execute(orders, **kwargs)

    monkeypatch.setattr(ledger, "execute", execute_spy)
    assert [
        portfolios.portfolio_log(spark, odd_dir).where("signal IS NOT NULL").count()
    ] == input_counts


def test_segment_with_unchanged_opening_balance_is_not_recomputed(
    spark, short_segments, caplog
):
    # With no units to sell, balances stay unchanged until the buy in the second-to-last segment.
    rows = [
        (1, seq, "BUY" if seq == 589 else "SELL", seq, 1.0, 5e3, 0.0, 0.1)
        for seq in range(600)
    ]
    orders = Timeline.of(
        make_dataframe(spark, "order_requests", rows), ("account_id",), ("seq",)
    )
    with caplog.at_level("INFO", "assayer"):
        ledger.compute_closing_balances(orders)
    assert orders.cuts.most > 50 and caplog.records[-1].args == (1, 2)


def test_segmentation_preserves_fill_signs(spark, odd_dir, request):
    def collect_signs() -> list[tuple]:
        fills_df = portfolios.account_ledger(spark, odd_dir)
        return to_sorted_tuples(
            fills_df.select("account_id", "seq", *map(signum, ("qty", "cash", "units")))
        )

    unsegmented_signs = collect_signs()
    request.getfixturevalue("short_segments")
    assert collect_signs() == unsegmented_signs


def test_custom_rsi_overrides_computed_rsi(spark, whole_or_cut):
    ticks_df, accounts_df = (
        make_dataframe(spark, name, EDGE_CASE_TABLES[name])
        for name in ("ticks", "accounts")
    )
    signals_df = indicators.compute_tick_signals(ticks_df).rows
    # The hot series keeps its computed RSI; the others get a neutral, non-finite or null value.
    no_signal_rsi = array(lit(50.0), lit(math.inf), lit(math.nan), lit(None))[
        F.abs("seq") % 4
    ]
    custom_rsi_df = signals_df.withColumn(
        "rsi",
        when(col("series_id") == HOT_SERIES_ID, col("rsi")).otherwise(no_signal_rsi),
    )
    rows = (
        compare_rsi_variants(ticks_df, custom_rsi_df, accounts_df)
        .join(accounts_df, "account_id")
        .collect()
    )
    assert {row.series_id == HOT_SERIES_ID for row in rows if row.base_signals} == {
        True,
        False,
    }
    for row in rows:
        assert (
            row.own_signals
            == row.shared_signals
            == row.base_signals * (row.series_id == HOT_SERIES_ID)
        )
        assert row.series_id != HOT_SERIES_ID or row.own_value == row.base_value


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=90),
    st.sampled_from([0.5, 2.0, 7.0]),
)
def test_exit_search_matches_linear_scan(steps, atr):
    prices = np.cumsum(steps, dtype=float)
    count = len(prices)
    tree = ExitSearchTree(Stretches.of_ticks(prices), BRACKET)
    for side in (1, -1):
        position_args = (
            np.full(count, side),
            prices,
            np.full(count, atr),
            np.full(count, np.nan),
        )
        exit_indices, _ = tree.next_event(
            *position_args, np.arange(count) + 1, np.full(count, count)
        )
        expected_exits = (
            by_hand.find_first_exit(prices, i, side, atr, BRACKET) for i in range(count)
        )
        assert exit_indices.tolist() == [
            exit_index or count for _, exit_index in expected_exits
        ]


def test_ledger_with_exits_matches_tick_by_tick_replay(spark, odd_dir, whole_or_cut):
    expected = by_hand.build_ledger_with_exits(
        EDGE_CASE_TABLES["ticks"], EDGE_CASE_TABLES["accounts"], ALL_EXITS
    )
    assert {fill[4] for fill in expected} == {"entry", "stop", "target", "trail"}
    assert_rows_equal(portfolios.ledger_with_exits(spark, odd_dir), expected)
