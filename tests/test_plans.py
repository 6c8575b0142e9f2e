"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest

from assayer.models import feed_bias, forecast
from assayer.operators import quotes
from assayer.plans import feeds, markets, models, portfolios, tracker
from assayer.sources.scratch import checkpointed
from assayer.sources.tables import Tables


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_ratio_history_parses_json_once_without_shuffling(spark, sample_dir, plan):
    polls_df = spark.read.parquet(f"{sample_dir}/quote_polls.parquet")
    plan_text = plan(
        quotes.ratio_history(polls_df).where("outcome = 'ok' AND kau_usd > 0")
    )
    assert plan_text.count("from_json(") == 1
    assert count_shuffles(plan_text) == 0


def test_signals_use_one_shuffle_one_sort_and_no_python_udfs(spark, sample_dir, plan):
    plan_text = plan(tracker.breakout_signal(spark, sample_dir))
    assert (
        count_shuffles(plan_text)
        == len(re.findall(r"^\(\d+\) Sort", plan_text, re.MULTILINE))
        == 1
    )
    assert "LessThan(price,Infinity)" in plan_text
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_series_filter_is_pushed_down_to_scan(spark, sample_dir, plan):
    assert "EqualTo(series_id,7)" in plan(
        tracker.atr(spark, sample_dir).where("series_id = 7")
    )


def test_polling_gaps_prunes_price_column(spark, sample_dir, plan):
    assert "price" not in plan(feeds.polling_gaps(spark, sample_dir))


@pytest.mark.parametrize("query", [markets.top_movers, markets.cross_feed_arbitrage])
def test_rankings_are_limited_before_the_shuffle(spark, sample_dir, plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query", [portfolios.asset_exposure, markets.asset_correlation]
)
def test_exposure_and_correlation_avoid_cross_joins(spark, sample_dir, plan, query):
    assert not re.search("CartesianProduct|NestedLoop", plan(query(spark, sample_dir)))


def forecast_features(spark, data_dir):
    return forecast.examples(Tables(spark, data_dir)["ticks"])


@pytest.mark.parametrize(
    "query", [feeds.frozen_prices, portfolios.account_performance, forecast_features]
)
def test_segmented_plans_scan_ticks_at_most_twice(
    spark, odd_dir, short_segments, plan, query
):
    scan_filters = re.findall(
        r"ticks\.parquet\]\nPushedFilters: (.*)", plan(query(spark, odd_dir))
    )
    assert 1 <= len(scan_filters) <= 2
    assert all("Not(In(series_id" in filters for filters in scan_filters)


def test_frequent_prices_shuffles_only_candidate_counts(spark, sample_dir, plan):
    plan_text = plan(feeds.frequent_prices(spark, sample_dir))
    assert count_shuffles(plan_text) == 1 and "SortMergeJoin" not in plan_text


def test_feed_bias_iterations_do_not_shuffle_aggregation_buffers(
    spark, odd_dir, plan, monkeypatch
):
    iteration_plans = []

    def checkpoint_spy(biases_df):
        iteration_plans.append(plan(biases_df))
        return checkpointed(biases_df)

    monkeypatch.setattr(feed_bias, "checkpointed", checkpoint_spy)
    models.feed_bias_fit(spark, odd_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*: (.*)", "".join(iteration_plans))
    assert len(iteration_plans) == 5 and not any(
        "buf#" in columns for columns in shuffle_inputs
    )
