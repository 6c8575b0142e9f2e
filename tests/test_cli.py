"""Tests for the command-line interface."""

import pytest

from assayer import cli
from assayer.plans.catalog import discover_queries
from assayer.streaming.signals import read_breakouts
from tests import made_up
from tests.compare import assert_rows_equal, run_reference_sql


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == sorted(discover_queries())


@pytest.mark.parametrize("command", ["query", *cli.JOBS])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "positional arguments" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, odd_dir, tmp_path):
    cli.main(
        ["query", "order_fills", odd_dir, "--output", str(tmp_path / "fills")], spark
    )
    output_df = spark.read.parquet(str(tmp_path / "fills"))
    assert_rows_equal(
        output_df, run_reference_sql(discover_queries()["order_fills"], odd_dir)
    )


def test_strategy_options_are_passed_to_streaming_job(spark, tmp_path):
    ticks_path = made_up.write_parquet_file(
        tmp_path / "ticks.parquet", "ticks", made_up.make_minute_rows([1.0, 2.0, 4.0])
    )
    output_path = str(tmp_path / "out")
    options = ["--atr-period", "2", "--lookback", "2"]
    cli.main(
        [
            "stream-signals",
            ticks_path,
            output_path,
            str(tmp_path / "checkpoint"),
            *options,
        ],
        spark,
    )
    last_signal_df = (
        read_breakouts(spark, output_path).where("seq = 3").select("atr", "signal")
    )
    assert_rows_equal(last_signal_df, [(1.5, "BUY")])


def test_custom_provider_responses_are_decoded_end_to_end(spark, tmp_path):
    # Synthetic responses with non-default JSON keys.
    body = '{"v":{"usd":900},"au":{"usd":150},"gold-token":3,"spot":{"eur":4000}}'
    polls = made_up.make_minute_rows([(200, body), (500, body)])
    polls = made_up.write_parquet_file(tmp_path / "polls.parquet", "quote_polls", polls)
    accounts = [(1, 1, None, None, None)]
    accounts = made_up.write_parquet_file(
        tmp_path / "accounts.parquet", "accounts", accounts
    )
    history_path, log_path, table_path = (
        str(tmp_path / name) for name in ("history", "log", "table")
    )

    cli.main(
        ["collect", polls, history_path, "--kvt-key", "v", "--kau-key", "au"], spark
    )
    assert_rows_equal(
        spark.read.json(history_path).select("seq", "kvt_kau_ratio"),
        [(1, 6.0), (2, 0.0)],
    )
    rate_options = [
        "--rate-path",
        "spot.eur",
        "--divisor",
        "40",
        "--fallback-price",
        "7",
    ]
    cli.main(["watch", polls, accounts, log_path, *rate_options], spark)
    assert_rows_equal(
        spark.read.json(log_path).select("seq", "kau_price"), [(1, 100.0), (2, 7.0)]
    )
    mapping = '{"a": {"key": "au", "divisor": 2}, "b": {"key": "pt"}, "c": {"rate_path": "no"}}'
    cli.main(["ingest-prices", polls, polls, table_path, mapping], spark)
    prices_df = (
        spark.read.parquet(table_path)
        .where("seq = 1")
        .select("label", "state", "price")
    )
    assert_rows_equal(
        prices_df, [("a", "read", 75.0), ("b", "absent", 0.0), ("c", "failed", 155.14)]
    )


def test_invalid_lookback_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["watch", "polls", "accounts", "log", "--lookback", "100"])
    assert "lookback must be from 1 to 99" in capsys.readouterr().err
