"""Compare every query that has reference SQL against its DuckDB result."""

import pytest

from assayer.plans.catalog import discover_queries
from assayer.plans.plain_sql import get_sql_for_query
from tests import made_up
from tests.compare import assert_rows_equal, run_reference_sql

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if get_sql_for_query(query)]


def make_sql_query_params(*default_queries: str) -> list:
    """Return a pytest param per SQL query, marking all but `default_queries` as `thorough`."""
    assert set(default_queries) <= set(SQL_QUERY_NAMES)
    return [
        pytest.param(n, marks=() if n in default_queries else pytest.mark.thorough)
        for n in SQL_QUERY_NAMES
    ]


def assert_query_matches_expected(spark, name: str, data_dir: str) -> None:
    expected = run_reference_sql(QUERIES[name], data_dir)
    assert expected.num_rows
    assert_rows_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_query_matches_expected(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    make_sql_query_params(
        "atr",
        "smoothed_indicators",
        "portfolio_log",
        "trailing_stop_exits",
        "frozen_prices",
        "gold_premium",
        "ratio_zscores",
        "ratio_daily_summary",
        "realized_gains",
        "parameter_sweep",
        "bracket_exits",
        "ingest_ticks",
        "tracker_cutover",
    ),
)
def test_query_matches_sql_on_segmented_edge_cases(
    spark, odd_dir, short_segments, name
):
    assert_query_matches_expected(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    make_sql_query_params(
        "collect_ratio_history",
        "track_portfolio_as_written",
        "track_portfolio_trading",
        "account_ledger",
    ),
)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_expected(spark, name, sample_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_feeds(spark, tmp_path, name):
    dimension_tables = {
        table: made_up.EDGE_CASE_TABLES[table] for table in ("feeds", "accounts")
    }
    data_dir = made_up.write_tables(tmp_path, **dimension_tables)
    expected = (
        run_reference_sql(QUERIES[name], data_dir) if name in SQL_QUERY_NAMES else []
    )
    assert_rows_equal(QUERIES[name](spark, data_dir), expected)
