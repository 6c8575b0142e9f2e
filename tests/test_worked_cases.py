"""Test queries against small synthetic datasets with hand-calculated expected results."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from assayer.plans import archives, feeds, markets, portfolios, ratios, strategies
from tests import made_up
from tests.compare import assert_rows_equal

NOON = datetime(2026, 3, 2, 12)
SECONDS_PER_DAY = 86_400
RISING_PRICES = [100.0 + step for step in range(15)]


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def ticks(prices: list[float], series_id: int = 1, day: int = 0) -> list[tuple]:
    return [
        (series_id, 100 * day + n, at(day * SECONDS_PER_DAY + 60 * n), p)
        for n, p in enumerate(prices)
    ]


def poll(seq: int, seconds: float, **quotes: dict) -> tuple:
    body = {f"{name}-token": quote for name, quote in quotes.items()}
    return 1, seq, at(seconds), 200, json.dumps(body)


def feed(
    series_id: int, provider: str | None = None, offset: int | None = None
) -> tuple:
    return series_id, "kau", provider, None, offset


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, made_up.write_tables(tmp_path, **tables)
    )


def test_zscore_window_spans_one_hour_and_excludes_current_timestamp(run):
    history = [(n, 60 * n, 4 + 2 * (n % 2)) for n in range(14)]
    current = [(14, 3600, 9), (15, 3600, 5)]
    polls = [
        poll(n, s, velocity={"usd": usd}, gold={"usd": 1})
        for n, s, usd in history + current
    ]
    stddev = math.sqrt(14 / 13)
    expected = [(1, "kvt_kau", 14, at(3600), 9.0, 14, 5.0, stddev, 4 / stddev, "rich")]
    assert_rows_equal(run(ratios.ratio_zscores, quote_polls=polls), expected)


def test_change_24h_uses_latest_baseline_between_24_and_25_hours_earlier(run):
    prices = [
        (1, 0, 80),
        (2, 0, 100),
        (3, SECONDS_PER_DAY, 110),
        (4, SECONDS_PER_DAY + 3600, 50),
        (5, SECONDS_PER_DAY + 3601, 1),
    ]
    polls = [poll(n, s, gold={"usd": usd, "usd_24h_change": n}) for n, s, usd in prices]
    changes_df = run(ratios.change_24h, quote_polls=polls)
    expected = [
        (1, None, 1.0),
        (2, None, 2.0),
        (3, 10.0, 3.0),
        (4, -50.0, 4.0),
        (5, None, 5.0),
    ]
    assert_rows_equal(changes_df.select("seq", "change_pct", "reported_pct"), expected)


def test_align_archives_values_portfolio_at_nearest_valid_quote(run):
    def make_portfolio_line(seconds: int) -> str:
        fields = {
            "c1usd": 10,
            "kau_grams": 2,
            "kau_price": 1,
            "portfolio_value": 12,
            "atr": 0,
        }
        return json.dumps({"timestamp": at(seconds + 3600).isoformat(), **fields})

    def make_ratio_line(seconds: int, gold_price: float) -> str:
        other_fields = dict.fromkeys(
            ["kvt_usd", "kag_usd", "kvt_kau_ratio", "kvt_kag_ratio"], 1
        )
        timestamp = f"{at(seconds).isoformat()}+00:00"
        return json.dumps(
            {
                "timestamp": timestamp,
                "kau_usd": gold_price,
                "c1usd_usd": 0.5,
                **other_fields,
            }
        )

    aligned_df = run(
        archives.align_archives,
        portfolio_archive=[
            (7, 1, make_portfolio_line(0)),
            (7, 2, make_portfolio_line(151)),
            (8, 1, make_portfolio_line(0)),
        ],
        ratio_archive=[
            (1, 1, make_ratio_line(1, 0)),
            (1, 2, make_ratio_line(30, 100)),
            (1, 3, make_ratio_line(-30, 200)),
        ],
        accounts=[(7, 1, None, None, None)],
        feeds=[feed(1, offset=60)],
    )
    assert_rows_equal(
        aligned_df, [(7, 1, at(0), 2, 12.0, 205.0), (7, 2, at(151), None, 12.0, None)]
    )


def test_realized_gains_sell_opening_position_first(run):
    # Buys 25 units at 114, leaving 2150 in cash. The drop to 77 makes the ATR 50/14, so 3.01 units are sold.
    accounts = [(1, 1, None, 2.0, None), (2, 1, None, -1.0, None)]
    gains_df = run(
        portfolios.realized_gains,
        ticks=ticks([*RISING_PRICES, 77.0]),
        accounts=accounts,
    )
    assert_rows_equal(gains_df, [(1, 3.01, 3.01 * 77, 2 * 100 + 1.01 * 114)])


def test_exposure_includes_accounts_on_inactive_days(run):
    exposure_df = run(
        portfolios.asset_exposure,
        ticks=ticks(RISING_PRICES) + ticks([3.0], series_id=2, day=1),
        accounts=[
            (1, 1, None, None, None),
            (2, 2, 10.0, 2.0, None),
            (3, 9, None, None, None),
        ],
        feeds=[feed(1)],
    )
    gold_rows = [
        (date(2026, 3, day), "kau", 1, 2150.0, 75.0, 75.0 * 114) for day in (2, 3)
    ]
    assert_rows_equal(
        exposure_df, [*gold_rows, (date(2026, 3, 3), "unknown", 1, 10.0, 2.0, 6.0)]
    )


def test_incident_requires_three_feeds_down_and_majority_of_polls_failing(run):
    statuses_by_minute = [
        (500, 503, None, 200),
        (200, 500, 500, 500),
        (500, 500, 404, 200),
        (500,) * 3 + (200,) * 3,
    ]
    polls = [
        (series_id, minute, at(60 * minute + 5), status, None)
        for minute, statuses in enumerate(statuses_by_minute)
        for series_id, status in enumerate(statuses)
    ]
    feed_rows = [feed(series_id, "acme") for series_id in range(6)]
    incidents_df = run(feeds.provider_incidents, quote_polls=polls * 2, feeds=feed_rows)
    assert_rows_equal(incidents_df, [("acme", at(0), at(120), 8, 6, 4)])


def test_slippage_fills_from_best_price_first(run):
    bids = [(90.0, 10.0), (95.0, 20.0), (99.0, 0.0)]
    asks = [(200.0, 99.0), (100.0, 30.0)]
    slippage_df = run(markets.book_slippage, book_snapshots=[(1, 1, NOON, bids, asks)])
    expected = [
        ("BUY", 100.0, 40.0, 5000.0, 125.0, 1.0),
        ("SELL", 95.0, 30.0, 2800.0, 280 / 3, 0.6),
    ]
    assert_rows_equal(slippage_df.drop("series_id", "seq", "ts"), expected)


def test_arbitrage_buys_from_latest_snapshot_of_another_feed(run):
    snapshots = [
        (1, 1, at(10), [(105.0, 2.0), (105.0, 1.0)], [(90.0, 9.0)]),
        (2, 1, at(20), [], [(101.0, 8.0)]),
        (3, 1, at(30), [], [(95.0, 8.0)]),
        (3, 2, at(299), None, None),
        (2, 2, at(300), [], [(1.0, 1.0)]),
    ]
    arbitrage_df = run(
        markets.cross_feed_arbitrage,
        book_snapshots=snapshots,
        feeds=[*map(feed, (1, 2, 3))],
    )
    assert_rows_equal(arbitrage_df, [("kau", NOON, 2, 1, 101.0, 105.0, 3.0, 12.0)])


def test_walk_forward_evaluates_best_setting_on_next_day(run):
    # Setting 2 buys 5 units at the second price of each day, and setting 1 never trades.
    settings = [(1, 1, 1, 101.0, -1.0, 0.001), (2, 1, 1, 60.0, -1.0, 0.001)]
    prices_by_day = [[10.0, 11.0, 12.0], [10.0, 11.0, 9.0], [10.0, 11.0, 12.0]]
    tick_rows = [
        row
        for day, prices in enumerate(prices_by_day)
        for row in ticks(prices, day=day)
    ]
    selection_df = run(
        strategies.walk_forward_selection, ticks=tick_rows, strategy_settings=settings
    )
    expected = [
        (1, date(2026, 3, 3), date(2026, 3, 2), 2, 5605.0, 5440.0, 5450.0),
        (1, date(2026, 3, 4), date(2026, 3, 3), 1, 5450.0, 5600.0, 5600.0),
    ]
    assert_rows_equal(selection_df, expected)


def test_minute_grid_forward_fills_prices_for_less_than_five_minutes(run):
    tick_rows = [(1, 1, at(0), 5.0), (1, 2, at(30), -1.0), (1, 3, at(599.5), 6.0)]
    expected_before_gap = [(1, at(60 * n), 1, 5.0, 60.0 * n) for n in range(5)]
    expected_after_gap = [(1, at(600 + 60 * n), 3, 6.0, 60 * n + 0.5) for n in range(5)]
    assert_rows_equal(
        run(markets.minute_grid, ticks=tick_rows),
        expected_before_gap + expected_after_gap,
    )
