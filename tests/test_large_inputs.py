"""Tests for large-input query plans, triggered on small data by lowering the size thresholds."""

import gzip
import json
import re
import statistics
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from assayer.operators import exits, indicators, ledger
from assayer.operators.cross_source import resolve_failover_prices
from assayer.operators.rsi_trial import compare_rsi_variants
from assayer.plans import portfolios, ratios, strategies, streams
from assayer.session import prepare
from assayer.sources.tables import Tables
from assayer.strategy import BRACKET
from assayer.streaming import bars
from assayer.timelines.cuts import TASK_ROWS_SETTING
from assayer.timelines.medians import compute_median_by_rank
from tests.compare import assert_rows_equal, run_reference_sql
from tests.made_up import EDGE_CASE_TABLES


@pytest.fixture
def small_tasks(spark):
    """Yield a function that sets rows per task so that `n_rows` rows need two tasks per core."""

    def configure_task_size(n_rows: int) -> int:
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        spark.conf.set(TASK_ROWS_SETTING, str(-(-n_rows // n_tasks)))
        return n_tasks

    yield configure_task_size
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def read_gzipped_signals(log_df: DataFrame) -> list[str | None]:
    """Return the `signal` field of every line in the log's gzipped input files."""
    file_contents = (Path.from_uri(uri).read_bytes() for uri in log_df.inputFiles())
    lines = (
        line
        for content in file_contents
        for line in gzip.decompress(content).splitlines()
    )
    return [json.loads(line)["signal"] for line in lines]


def iter_scan_paths(plan_text: str) -> Iterator[list[str]]:
    """Yield the operator names on the path from the plan root to each Parquet scan."""
    path = []
    for line in plan_text.split("\n\n")[0].splitlines()[1:]:
        node = line.lstrip(" :+-")
        path[(len(line) - len(node)) // 3 :] = [node.split()[0]]
        if node.startswith("Scan parquet"):
            yield list(path)


def test_failover_handles_segmented_series_in_few_files(spark, odd_dir, short_segments):
    prepare(spark)
    poll_dfs = (
        spark.read.parquet(f"{odd_dir}/{source}_polls.parquet")
        for source in ("index", "quote")
    )
    assert_rows_equal(
        resolve_failover_prices(*poll_dfs),
        run_reference_sql(ratios.source_failover, odd_dir),
    )


def test_zscore_partition_count_scales_with_input_size(spark, odd_dir, small_tasks):
    n_tasks = small_tasks(6 * len(EDGE_CASE_TABLES["quote_polls"]))
    zscores_df = ratios.ratio_zscores(spark, odd_dir)
    assert zscores_df.rdd.getNumPartitions() == n_tasks
    assert_rows_equal(zscores_df, run_reference_sql(ratios.ratio_zscores, odd_dir))


def test_long_series_trading_plan_does_not_scan_short_series(
    spark, odd_dir, short_segments, plan
):
    tables = Tables(spark, odd_dir)
    signals = indicators.compute_tick_signals(tables["ticks"])
    fills = ledger.fills(signals, ledger.get_opening_balances(tables["accounts"]))
    for result in (fills, exits.simulate_positions(signals, BRACKET)):
        assert "ticks.parquet" in plan(result.rows)
        assert "ticks.parquet" not in plan(result.long_keys().rows)


def test_portfolio_log_is_gzip_compressed(spark, odd_dir):
    log_df = portfolios.write_portfolio_log(spark, odd_dir)
    signals = read_gzipped_signals(log_df)
    assert len(signals) == log_df.count() and set(signals) == {"BUY", "SELL", None}


def test_portfolio_stream_writes_backlog_gzip_compressed(
    spark, odd_dir, short_segments, small_tasks
):
    small_tasks(len(EDGE_CASE_TABLES["ticks"]))
    log_df = streams.portfolio_stream(spark, odd_dir)
    assert set(read_gzipped_signals(log_df)) == {"BUY", "SELL", None}
    assert_rows_equal(log_df, run_reference_sql(streams.portfolio_stream, odd_dir))


@pytest.mark.parametrize("spread", [3, 1009])
def test_median_partition_count_scales_with_input_size(
    spark, short_segments, small_tasks, plan, spread
):
    n_tasks = small_tasks(641)
    df = spark.range(641).selectExpr(
        "id div 600 AS key", f"double(id * id % {spread}) AS x"
    )
    medians_df = compute_median_by_rank(df, ["key"], "x", "median")
    assert re.search(
        rf"hashpartitioning\(key\S+ segment\S+ {n_tasks}\)", plan(medians_df)
    )
    groups = enumerate([range(600), range(600, 641)])
    expected = [
        (key, statistics.median(n * n % spread for n in ids)) for key, ids in groups
    ]
    assert_rows_equal(medians_df, expected, rel=0, abs_tol=0)


def test_bar_stream_partition_count_scales_with_backlog_size(
    spark, odd_dir, small_tasks, monkeypatch
):
    n_tasks = small_tasks(len(EDGE_CASE_TABLES["ticks"]))
    partition_counts = []
    one_tick_bars = bars.one_tick_bars

    def spy_one_tick_bars(ticks_df: DataFrame, bar_minutes: int) -> DataFrame:
        partition_counts.append(ticks_df.rdd.getNumPartitions())
        return one_tick_bars(ticks_df, bar_minutes)

    monkeypatch.setattr(bars, "one_tick_bars", spy_one_tick_bars)
    assert_rows_equal(
        streams.bar_stream(spark, odd_dir),
        run_reference_sql(streams.bar_stream, odd_dir),
    )
    assert partition_counts == [n_tasks]


def test_parameter_sweep_does_not_shuffle_short_series_orders(
    spark, odd_dir, short_segments, plan
):
    paths = iter_scan_paths(plan(strategies.parameter_sweep(spark, odd_dir)))
    fold_subpaths = [
        path[path.index("MapInArrow") :] for path in paths if "MapInArrow" in path
    ]
    order_subpaths = [path[: path.index("Generate")] for path in fold_subpaths]
    assert [nodes.count("Exchange") for nodes in order_subpaths] == [0]


def test_caller_supplied_rsi_is_computed_once(spark, odd_dir, short_segments):
    tables = Tables(spark, odd_dir)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches: Iterator) -> Iterator:
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    custom_rsi_df = tables["ticks"].selectExpr("series_id", "seq", "50D AS rsi")
    compare_rsi_variants(
        tables["ticks"],
        custom_rsi_df.mapInArrow(count_rows, custom_rsi_df.schema),
        tables["accounts"],
    )
    assert row_counter.value == len(EDGE_CASE_TABLES["ticks"])
