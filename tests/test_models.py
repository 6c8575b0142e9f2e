"""Test models and approximate aggregates against reference implementations and held-out days."""

import json
import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, expr, lit, to_date, when

from assayer.jobs import scoring, training
from assayer.models import anomalies, breakout_success, forecast, regimes
from assayer.models.records import load_record
from assayer.operators.tick_quality import find_frequent_prices
from assayer.plans import markets, models, portfolios
from assayer.sources.tables import Tables
from assayer.timelines.cuts import MAX_KEY_ROWS_SETTING
from tests import by_hand, made_up
from tests.compare import assert_rows_equal
from tests.made_up import EDGE_CASE_TABLES


@pytest.fixture
def sample(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.fixture(scope="module")
def sample_series(sample_dir):
    return by_hand.group_ticks_by_series(by_hand.read_stored_rows(sample_dir, "ticks"))


def run_scoring_job(spark, job, training_dir, *input_paths: str):
    """Run a scoring job with the model saved under `training_dir` and return its output."""
    job(spark, *input_paths, str(training_dir / "model"), str(training_dir / "scored"))
    return spark.read.parquet(str(training_dir / "scored"))


def get_first_test_day(ticks_by_series: dict):
    return sorted(
        {ts.date() for rows in ticks_by_series.values() for ts, _, _ in rows}
    )[-3]


def is_within_rank_tolerance(
    value: float, values: list[float], quantile: float, tolerance: float
) -> bool:
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - tolerance) * count), 1)
    max_rank = min(math.ceil((quantile + tolerance) * count) + 1, count)
    return sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def test_move_quantiles_are_within_rank_tolerance(spark, odd_dir):
    asset_by_series = {feed[0]: feed[1] for feed in EDGE_CASE_TABLES["feeds"]}
    moves = defaultdict(list)
    for series_id, rows in by_hand.group_ticks_by_series(
        EDGE_CASE_TABLES["ticks"], above=0
    ).items():
        for (_, _, prev_price), (ts, _, price) in pairwise(rows):
            moves[asset_by_series.get(series_id, "unknown"), ts.date()].append(
                abs(price - prev_price) / prev_price
            )
    rows = markets.move_quantiles(spark, odd_dir).collect()
    assert {(row.asset, row.day): row.moves for row in rows} == {
        k: len(v) for k, v in moves.items()
    }
    for row in rows:
        for value, quantile in [(row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)]:
            assert is_within_rank_tolerance(
                value, moves[row.asset, row.day], quantile, 0.001
            )


def test_value_at_risk_uses_fifth_percentile_of_60_tick_price_ratios(spark, odd_dir):
    ticks_by_series = by_hand.group_ticks_by_series(EDGE_CASE_TABLES["ticks"], above=0)
    rows_by_account = {
        row.account_id: row
        for row in portfolios.account_value_at_risk(spark, odd_dir).collect()
    }
    assert rows_by_account
    for account_id, series_id, _, units, _ in EDGE_CASE_TABLES["accounts"]:
        prices = [price for _, _, price in ticks_by_series.get(series_id, [])]
        price_ratios = [later / earlier for earlier, later in zip(prices, prices[60:])]
        assert (account_id in rows_by_account) == (len(price_ratios) >= 100)
        if row := rows_by_account.get(account_id):
            assert row.samples == len(price_ratios)
            assert is_within_rank_tolerance(row.low_factor, price_ratios, 0.05, 0.002)
            assert row.holding_value == by_hand.usable(units, 50.0) * prices[-1]
            assert row.value_at_risk == row.holding_value * (1 - row.low_factor)


def test_feed_bias_matches_reference_median_polish(spark, odd_dir):
    expected = by_hand.fit_feed_bias(
        EDGE_CASE_TABLES["ticks"], EDGE_CASE_TABLES["feeds"]
    )
    assert len(expected) > 2
    assert_rows_equal(models.feed_bias_fit(spark, odd_dir), expected)


@pytest.mark.thorough
def test_feed_bias_is_unchanged_when_a_minute_exceeds_max_key_rows(spark, odd_dir):
    spark.conf.set(MAX_KEY_ROWS_SETTING, "3")
    try:
        bias_df = models.feed_bias_fit(spark, odd_dir)
    finally:
        spark.conf.unset(MAX_KEY_ROWS_SETTING)
    assert_rows_equal(
        bias_df,
        by_hand.fit_feed_bias(EDGE_CASE_TABLES["ticks"], EDGE_CASE_TABLES["feeds"]),
    )


def test_garch_fit_beats_coarse_grid_and_matches_reference_metrics(
    spark, odd_dir, whole_or_cut
):
    returns_by_series = {
        series_id: [
            math.log(later[2] / earlier[2]) for earlier, later in pairwise(rows)
        ]
        for series_id, rows in by_hand.group_ticks_by_series(
            EDGE_CASE_TABLES["ticks"], above=0
        ).items()
        if len(rows) > 100
    }
    fits = models.garch_volatility(spark, odd_dir).collect()
    assert sorted(fit.series_id for fit in fits) == sorted(returns_by_series)
    for fit in fits:
        returns = returns_by_series[fit.series_id]
        grid_losses = (
            by_hand.evaluate_garch(returns, a / 10, b / 10)[0]
            for a in range(10)
            for b in range(10 - a)
        )
        assert fit.samples == len(returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.loss <= min(grid_losses) + 1e-9
        expected = by_hand.evaluate_garch(returns, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_variance) == pytest.approx(expected, rel=1e-9)


def test_regime_clusters_are_compact_ordered_and_deterministic(
    spark, sample, sample_series, tmp_path
):
    hourly_df = training.train_regimes(spark, sample.path("ticks"), str(tmp_path))
    prices_by_series_hour = defaultdict(list)
    expected = []
    for series_id, rows in sample_series.items():
        for ts, _, price in (row for row in rows if row[2] > 0):
            prices_by_series_hour[
                series_id, ts.replace(minute=0, second=0, microsecond=0)
            ].append(price)
    for series_hour, prices in prices_by_series_hour.items():
        total_abs_return = sum(
            abs(math.log(later / earlier)) for earlier, later in pairwise(prices)
        )
        if len(prices) > 14 and total_abs_return:
            trend = abs(math.log(prices[-1] / prices[0])) / total_abs_return
            expected.append(
                (*series_hour, math.log(total_abs_return / (len(prices) - 1)), trend)
            )
    assert_rows_equal(hourly_df.drop("regime"), expected)

    hourly_pdf = hourly_df.toPandas()
    points = hourly_pdf[list(regimes.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[hourly_pdf.regime == regime].mean(axis=0) for regime in (1, 2, 3, 4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) + 1 == hourly_pdf.regime).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.45 * (points**2).sum()

    assert hourly_df.where(
        col("regime") != regimes.fit(hourly_df.repartition(3)).regime()
    ).isEmpty()
    assert_rows_equal(
        run_scoring_job(spark, scoring.score_regimes, tmp_path, sample.path("ticks")),
        hourly_df,
    )


def test_forecast_beats_current_atr_baseline_on_held_out_days(
    spark, sample, sample_series, tmp_path
):
    holdout_df = training.train_forecast(spark, sample.path("ticks"), str(tmp_path))
    first_test_day = get_first_test_day(sample_series)
    expected = []
    for series_id, rows in sample_series.items():
        prices = [price for _, _, price in rows]
        atrs = [by_hand.compute_atr_and_side(prices, i)[0] for i in range(len(rows))]
        expected += [
            (series_id, seq, atr, next_atr)
            for (ts, seq, _), atr, next_atr in zip(rows, atrs, atrs[14:])
            if atr and next_atr and ts.date() >= first_test_day
        ]
    assert_rows_equal(holdout_df.drop("forecast"), expected)

    holdout_pdf = holdout_df.toPandas()
    errors = [
        (np.log(holdout_pdf[column] / holdout_pdf.next_atr) ** 2).mean() ** 0.5
        for column in ("forecast", "atr")
    ]
    assert errors[0] <= 0.95 * errors[1]
    report = load_record(spark, forecast.ForecastReport, str(tmp_path / "report"))
    assert [report.forecast_error, report.current_atr_error] == pytest.approx(errors)

    # Check for look-ahead: the saved model must give the same forecasts without later ticks.
    truncated_path = str(tmp_path / "earlier")
    sample["ticks"].where(to_date("ts") <= first_test_day).write.parquet(truncated_path)
    rescored_df = run_scoring_job(
        spark, scoring.score_forecast, tmp_path, truncated_path
    )
    joined_df = holdout_df.join(
        rescored_df.withColumnRenamed("forecast", "again"), ["series_id", "seq"]
    )
    assert joined_df.agg(
        F.count("*") > 100, every(expr("forecast = again"))
    ).first() == (True, True)


@pytest.mark.thorough
def test_model_features_are_independent_of_segmentation(spark, odd_dir, request):
    ticks_df, feeds_df = (Tables(spark, odd_dir)[name] for name in ("ticks", "feeds"))

    def build_features() -> list:
        example_dfs = forecast.examples(ticks_df), breakout_success.build_examples(
            ticks_df, feeds_df
        )
        return [*example_dfs, regimes.compute_hourly_features(ticks_df)]

    unsegmented_dfs = build_features()
    request.getfixturevalue("short_segments")
    for segmented_df, expected_df in zip(build_features(), unsegmented_dfs):
        assert_rows_equal(segmented_df, expected_df)


def test_forecast_falls_back_to_atr_without_training_days(spark, odd_dir):
    rows = models.volatility_forecast(spark, odd_dir).collect()
    assert rows and all(row.forecast == row.atr for row in rows)


def test_breakout_probabilities_rank_held_out_signals(
    spark, sample, sample_series, tmp_path
):
    paths = sample.path("ticks"), sample.path("feeds"), str(tmp_path)
    holdout_df = training.train_success(spark, *paths)
    first_test_day = get_first_test_day(sample_series)
    expected = []
    for series_id, rows in sample_series.items():
        prices = [price for _, _, price in rows]
        for i, (ts, seq, price) in enumerate(rows[:-14]):
            if ts.date() >= first_test_day and (
                side := by_hand.compute_atr_and_side(prices, i)[1]
            ):
                won = side * (prices[i + 14] - price) > 0
                expected.append((series_id, seq, "BUY" if side > 0 else "SELL", won))
    assert_rows_equal(holdout_df.drop("probability"), expected)

    holdout_pdf = holdout_df.toPandas()
    wins = holdout_pdf.won.sum()
    losses = (~holdout_pdf.won).sum()
    auc = (
        (holdout_pdf.probability.rank()[holdout_pdf.won].sum() - wins * (wins + 1) / 2)
        / wins
        / losses
    )
    assert holdout_pdf.probability.between(0, 1).all() and auc >= 0.6
    report = load_record(
        spark, breakout_success.SuccessReport, str(tmp_path / "report")
    )
    assert (report.area_under_roc, report.hit_rate) == pytest.approx(
        (auc, holdout_pdf.won.mean()), 0.01
    )
    rescored_df = run_scoring_job(spark, scoring.score_success, tmp_path, *paths[:2])
    columns = ("series_id", "seq", "probability")
    assert holdout_df.select(*columns).exceptAll(rescored_df.select(*columns)).isEmpty()


def test_injected_quote_faults_are_flagged_as_anomalies(spark, tmp_path):
    rng = random.Random(3)
    base_prices = {
        "velocity-token": 860.0,
        "gold-token": 155.0,
        "silver-token": 39.0,
        "dollar-token": 1.0,
    }
    # Price multipliers by poll seq: a unit error, a zero price, and diverging metal prices.
    faults = {
        50: {"gold-token": 31.1},
        120: {"velocity-token": 0.0},
        200: {"gold-token": 1.012, "silver-token": 0.988},
    }

    def make_body(seq: int) -> str:
        market_move = 0.0 if seq in faults else rng.gauss(0, 0.01)
        prices = {
            token: base_price
            * (1 + (market_move if base_price > 1 else 0) + rng.gauss(0, 0.001))
            for token, base_price in base_prices.items()
            if seq in faults or rng.random() > 0.1
        }
        multipliers = faults.get(seq, {})
        return json.dumps(
            {
                token: {"usd": usd * multipliers.get(token, 1)}
                for token, usd in prices.items()
            }
        )

    polls = made_up.make_minute_rows(
        [(200, make_body(seq)) for seq in range(1, 400)] + [(500, make_body(0))]
    )
    tables = Tables(
        spark, made_up.write_tables(tmp_path, quote_polls=polls + polls[:9])
    )
    paths = tables.path("quote_polls"), tables.path("feeds"), str(tmp_path / "out")
    rows = training.train_anomalies(spark, *paths).collect()
    assert sorted(row.seq for row in rows) == list(range(1, 400))
    suspects = {row.seq: row.suspect for row in rows if row.is_anomaly}
    assert suspects.keys() == faults.keys()
    assert (suspects[50], suspects[120]) == ("kau", "kvt")
    model = load_record(spark, anomalies.AnomalyModel, str(tmp_path / "out" / "model"))
    assert model.correlations[1][2] > 0.9
    rescored_df = run_scoring_job(
        spark, scoring.score_anomalies, tmp_path / "out", paths[0]
    )
    assert_rows_equal(
        rescored_df.select("seq", "score"), [(row.seq, row.score) for row in rows]
    )


def test_high_frequency_faulty_feed_does_not_skew_anomaly_baseline(spark, tmp_path):
    rng = random.Random(4)

    def make_polls(
        series_id: int, interval_minutes: int, gold: float, cash: float
    ) -> list[tuple]:
        def make_body() -> str:
            base_prices = {
                "velocity-token": 860.0,
                "gold-token": gold,
                "silver-token": 39.0,
            }
            prices = {
                token: usd * rng.gauss(1, 0.001) for token, usd in base_prices.items()
            }
            return json.dumps(
                {k: {"usd": v} for k, v in (prices | {"dollar-token": cash}).items()}
            )

        rows = made_up.make_minute_rows(
            [(200, make_body()) for _ in range(600)], series_id
        )
        return rows[17 * series_id % interval_minutes :: interval_minutes]

    # Synthetic feeds: one heavily biased feed polls every minute; many healthy ones poll rarely.
    faulty_polls = make_polls(0, 1, gold=170.0, cash=0.97)
    healthy_polls = [
        row
        for n in range(1, 13)
        for row in make_polls(n, 150, gold=155.0, cash=1.00003)
    ]
    tables = Tables(
        spark, made_up.write_tables(tmp_path, quote_polls=faulty_polls + healthy_polls)
    )
    paths = tables.path("quote_polls"), tables.path("feeds"), str(tmp_path / "out")
    flagged_df = training.train_anomalies(spark, *paths).where(
        "is_anomaly OR suspect IS NOT NULL"
    )
    assert_rows_equal(flagged_df.groupBy("series_id").count(), [(0, len(faulty_polls))])


def test_saved_model_preserves_probabilities_for_high_cardinality_assets(
    spark, tmp_path
):
    asset_id = col("id") % 300
    examples_df = spark.range(30_000).select(
        asset_id.cast("string").alias("asset"), (asset_id % 2 == 0).alias("won")
    )
    examples_df = examples_df.withColumns(
        dict.fromkeys(breakout_success.FEATURES[1:], lit(0.0))
    )
    breakout_success.fit(examples_df).save(str(tmp_path))
    scored_df = breakout_success.SuccessModel.load(spark, str(tmp_path)).apply(
        examples_df
    )
    assert scored_df.where(
        F.abs(col("probability") - col("won").cast("int")) > 0.1
    ).isEmpty()


def test_frequent_prices_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    # Of 200,000 rows, one price exactly meets the minimum support and another is one row short.
    price = when(col("id") % 500 == 0, -1.0).when(col("id") % 500 == 1, -2.0)
    price = when(col("id") != 1, price)
    ticks_df = spark.range(200_000).select(
        lit(1).alias("series_id"), coalesce(price, "id").alias("price")
    )
    frequent_df = find_frequent_prices(
        ticks_df, made_up.make_dataframe(spark, "feeds", [(1, "kau", None, None, None)])
    )
    assert_rows_equal(frequent_df, [("kau", -1.0, 200_000, 400)])
