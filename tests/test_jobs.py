"""Tests for batch job output, rerun behavior and recovery from partial failures."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from assayer.formats import IndexRate
from assayer.jobs import (
    archive_loads,
    collector,
    cutover,
    history_merge,
    ingest,
    late_repair,
    nightly,
    tracker,
)
from assayer.operators.account_state import IncrementalBatch
from assayer.plans import archives as archive_queries
from assayer.plans import collector as collector_queries
from assayer.plans import portfolios as portfolio_queries
from assayer.plans import tracker as tracker_queries
from assayer.plans.plain_sql import get_sql_by_name
from assayer.sources.json_lines import ALERT_LOG, FILL_LOG
from assayer.sources.tables import SchemaMismatchError, Tables
from tests import made_up
from tests.compare import (
    assert_rows_equal,
    run_sql,
    run_reference_sql,
    to_sorted_tuples,
)


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def read_json_lines(directory: Path) -> list[str]:
    return [
        line
        for file in directory.glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]


def test_collector_appends_json_lines_in_column_order_with_iso_timestamps(
    spark, tmp_path
):
    rows = made_up.make_minute_rows([(429, "{}")])
    polls_path = made_up.write_parquet_file(
        tmp_path / "polls.parquet", "quote_polls", rows
    )
    for _ in range(2):
        history_df = collector.collect_history(
            spark, polls_path, str(tmp_path / "history")
        )
    first, second = map(json.loads, read_json_lines(tmp_path / "history"))
    assert first == second
    assert list(first) == history_df.columns
    assert first["timestamp"] == "2026-03-28T23:21:00.000000+00:00"


def test_watch_portfolios_appends_to_log_with_explicit_null_signals(spark, tmp_path):
    polls = made_up.make_minute_rows([(None, None)])
    accounts = [(5, 1, None, None, None)]
    input_tables = Tables(
        spark, made_up.write_tables(tmp_path, index_polls=polls, accounts=accounts)
    )
    for _ in range(2):
        paths = (
            input_tables.path("index_polls"),
            input_tables.path("accounts"),
            str(tmp_path / "log"),
        )
        tracker.watch_portfolios(spark, *paths)
    first, second = map(json.loads, read_json_lines(tmp_path / "log"))
    assert first == second
    assert (first["timestamp"], first["signal"]) == ("2026-03-28T23:21:00.000000", None)
    assert first["portfolio_value"] == 5000 + 50 * 155.14


def test_trade_portfolios_writes_every_alert_and_fill(spark, tables, odd_dir, tmp_path):
    tracker.trade_portfolios(
        spark, tables.path("index_polls"), tables.path("accounts"), str(tmp_path)
    )
    for log, subdir, sql_name in [
        (ALERT_LOG, "alerts", "signals"),
        (FILL_LOG, "fills", "ledger"),
    ]:
        output_df = log.read(spark, str(tmp_path / subdir))
        expected = run_sql(get_sql_by_name(sql_name, "index_ticks"), odd_dir)
        assert_rows_equal(output_df, expected.select(output_df.columns).drop_null())


def test_nightly_job_recovers_from_failure_and_is_idempotent(
    spark, tables, odd_dir, tmp_path, monkeypatch, whole_or_cut
):
    paths = tables.path("ticks"), tables.path("accounts"), str(tmp_path)
    nightly.run_day(spark, *paths, date(2026, 3, 28))
    first_state = to_sorted_tuples(nightly.read_state(spark, str(tmp_path)))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        failing_df = spark.range(1).select(
            raise_error(lit("made-up outage")).cast("int")
        )
        patch.setattr(IncrementalBatch, "next_state", lambda *_: failing_df)
        nightly.run_day(spark, *paths, date(2026, 3, 29))
    assert to_sorted_tuples(nightly.read_state(spark, str(tmp_path))) == first_state

    state_df = nightly.catch_up(spark, *paths)
    expected = to_sorted_tuples(
        run_reference_sql(tracker_queries.tracker_daily_resume, odd_dir)
    )
    assert_rows_equal(
        state_df.select("account_id", "cash", "units", "seen", "last_seq", "recent"),
        expected,
    )
    fills_df = spark.read.parquet(str(tmp_path / "fills")).drop("day")
    assert_rows_equal(
        fills_df, run_reference_sql(portfolio_queries.account_ledger, odd_dir)
    )

    files = sorted(tmp_path.rglob("*"))
    nightly.run_day(spark, *paths, date(2026, 3, 29))
    assert sorted(tmp_path.rglob("*")) == files
    with pytest.raises(ValueError, match="already reached"):
        nightly.run_day(spark, *paths, date(2026, 3, 1))


def test_nightly_job_handles_accounts_added_and_removed_between_runs(spark, tmp_path):
    ticks_dir = tmp_path / "ticks"
    output_path = str(tmp_path / "out")
    rising_ticks = made_up.make_minute_rows([100.0 + step for step in range(15)])
    made_up.write_parquet_file(
        ticks_dir / "day=2026-03-28" / "part.parquet", "ticks", rising_ticks
    )
    for account_id, day in [(1, 28), (2, 29)]:
        account_rows = [(account_id, 1, None, None, None)]
        accounts_path = made_up.write_parquet_file(
            tmp_path / f"accounts-{day}.parquet", "accounts", account_rows
        )
        nightly.run_day(
            spark, str(ticks_dir), accounts_path, output_path, date(2026, 3, day)
        )
    state_df = nightly.read_state(spark, output_path).select(
        "account_id", "cash", "units", "seen"
    )
    assert_rows_equal(
        state_df, [(1, 5000.0 - 25 * 114, 75.0, 15), (2, 5000.0, 50.0, 0)]
    )


def test_history_merge_handles_out_of_order_and_duplicate_batches(
    spark, tables, odd_dir, tmp_path
):
    polls_df = tables["quote_polls"]
    table_path = str(tmp_path)
    history_merge.merge_polls(polls_df.where("seq > 100"), table_path)
    history_merge.merge_polls(polls_df.where("seq < 150"), table_path)
    history_merge.merge_archive(tables["ratio_archive"], table_path)
    row_count = spark.read.parquet(table_path).count()
    history_merge.merge_polls(polls_df.where("seq > 100"), table_path)
    assert spark.read.parquet(table_path).count() == row_count
    expected = run_reference_sql(collector_queries.ratio_history_merge, odd_dir)
    assert_rows_equal(history_merge.read_history(spark, table_path), expected)


def test_ingest_deduplicates_ticks_and_is_idempotent(spark, tables, tmp_path):
    report = ingest.ingest_ticks(spark, tables.path("ticks"), str(tmp_path))
    files = sorted(tmp_path.rglob("*"))
    assert_rows_equal(
        ingest.ingest_ticks(spark, tables.path("ticks"), str(tmp_path)), report
    )
    assert sorted(tmp_path.rglob("*")) == files
    accepted_df = ingest.accepted_table(spark, str(tmp_path)).read().drop("day")
    rejected_df = ingest.quarantine_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        accepted_df.union(rejected_df.drop("reason")), tables["ticks"].distinct()
    )
    reasons_df = rejected_df.select(col("price").isNull(), "reason").distinct()
    assert_rows_equal(reasons_df, [(True, "null_price"), (False, "non_finite")])


@pytest.mark.parametrize(
    "price", [None, pa.array(["1.5"])], ids=["missing", "mistyped"]
)
def test_ingest_fails_on_schema_mismatch_before_writing(spark, tmp_path, price):
    ticks = made_up.table("ticks", made_up.make_minute_rows([1.5])).drop_columns(
        "price"
    )
    pq.write_table(
        ticks.append_column("price", price) if price else ticks, tmp_path / "in.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="price"):
        ingest.ingest_ticks(spark, str(tmp_path / "in.parquet"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_late_tick_repair_matches_full_recomputation(spark, tables, odd_dir, tmp_path):
    paths = tables.path("ticks"), str(tmp_path)
    table = late_repair.signal_table(spark, str(tmp_path))
    late_repair.store_on_time_signals(spark, *paths)
    changes_df = late_repair.repair_late_ticks(spark, *paths)
    history_count = table.history().count()
    assert_rows_equal(late_repair.repair_late_ticks(spark, *paths), changes_df)
    assert table.history().count() == history_count
    expected = run_reference_sql(tracker_queries.breakout_signal, odd_dir).drop_columns(
        "rsi"
    )
    assert_rows_equal(table.read().drop("revision", "day"), expected)


def test_late_tick_repair_prunes_unaffected_partitions(spark, tmp_path):
    ticks_per_day = [30, 30, 5, 30, 3, 30, 30]
    timestamps = [
        datetime(2026, 3, 1 + d, 12, m)
        for d, n in enumerate(ticks_per_day)
        for m in range(n)
    ]
    timestamps += [datetime(2026, 3, 4, 11), datetime(2026, 3, 4, 13)]
    rows = [(1, seq, ts, 100.0 + seq % 7) for seq, ts in enumerate(timestamps)]
    data_dir = made_up.write_tables(tmp_path, ticks=rows)
    paths = Tables(spark, data_dir).path("ticks"), str(tmp_path / "signals")
    late_repair.store_on_time_signals(spark, *paths)
    for file in tmp_path.glob("signals/day=2026-03-0[17]/*.parquet"):
        file.write_text("made-up damage, on which any read would fail")
    changes_df = late_repair.repair_late_ticks(spark, *paths)
    assert_rows_equal(
        changes_df, run_reference_sql(tracker_queries.late_tick_repair, data_dir)
    )


def test_cutover_resumes_from_last_run_without_repeating_warm_up(spark, tmp_path):
    def make_line(minute: int, price: float, atr: float) -> str:
        local_ts = made_up.START_TIME + timedelta(minutes=60 + minute)
        numeric_fields = {
            "c1usd": 3000,
            "kau_grams": 5,
            "kau_price": price,
            "portfolio_value": 1,
            "atr": atr,
        }
        return json.dumps({"timestamp": local_ts.isoformat(), **numeric_fields})

    last_run = [make_line(step - 12, 100.0 + step, 0) for step in range(14)]
    logs = {
        1: [make_line(-99, 7.0, 2), *last_run],
        2: [make_line(-99, 7.0, 2), *last_run[1:]],
        3: ["{"],
        4: last_run,
    }
    data_dir = made_up.write_tables(
        tmp_path,
        portfolio_archive=[
            (account_id, *row)
            for account_id in logs
            for row in enumerate(logs[account_id], 1)
        ],
        index_polls=made_up.make_minute_rows(
            [(200, '{"usd":50}'), (200, '{"usd":114}')]
        ),
        accounts=[(account_id, 1, None, None, None) for account_id in (1, 2, 3)],
        feeds=[(1, "kau", None, None, 60)],
    )
    paths = map(
        Tables(spark, data_dir).path,
        ("portfolio_archive", "index_polls", "accounts", "feeds"),
    )
    log_df = cutover.take_over(
        spark, *paths, str(tmp_path / "out"), rate=IndexRate("usd", 1.0)
    )
    expected = [
        (1, 2, "BUY", 3000.0 - 15 * 114, 20.0, 1.0),
        (2, 2, None, 3000.0, 5.0, 0.0),
    ]
    assert_rows_equal(
        log_df.select("account_id", "seq", "signal", "c1usd", "kau_grams", "atr"),
        expected,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "refused"))
    assert_rows_equal(
        rejected_df, [(3, "no line is valid"), (4, "the account is not listed")]
    )


@pytest.mark.parametrize(
    "query, archive, statement",
    [
        (archive_queries.load_ratio_archive, "ratio_archive", "ratio_lines"),
        (
            archive_queries.load_portfolio_archive,
            "portfolio_archive",
            "portfolio_lines",
        ),
    ],
)
def test_every_archive_line_is_parsed_or_has_rejection_reason(
    spark, odd_dir, query, archive, statement
):
    loaded_rows = query(spark, odd_dir).toArrow().to_pylist()
    valid_rows = run_sql(get_sql_by_name(statement), odd_dir).to_pylist()
    expected = {tuple(row.values())[:2]: row for row in valid_rows}
    assert (
        len(loaded_rows)
        == len(set(made_up.EDGE_CASE_TABLES[archive]))
        > len(expected)
        > 0
    )
    for row in loaded_rows:
        key, (is_valid, *fields, reason) = (
            tuple(row.values())[:2],
            tuple(row.values())[2:],
        )
        assert is_valid == (key in expected) == (reason is None)
        if not is_valid:
            assert reason and set(fields) == {None}
            continue
        row["timestamp"] = row["timestamp"].replace(tzinfo=None)
        assert all(
            row[name] == value for name, value in expected[key].items() if name in row
        )
        if "is_placeholder" in row:
            assert row["is_placeholder"] == (
                row["kvt_usd"] == row["kau_usd"] == row["kag_usd"] == 0
            )


def test_archive_load_from_log_files_matches_load_from_table(spark, odd_dir, tmp_path):
    (tmp_path / "files").mkdir()
    for series_id, line_no, raw_line in sorted(
        set(made_up.EDGE_CASE_TABLES["ratio_archive"])
    ):
        with (tmp_path / "files" / f"{series_id}-part{line_no // 50}.jsonl").open(
            "a"
        ) as file:
            print(raw_line, file=file)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        for _ in range(2):
            paths = str(tmp_path / "files"), str(tmp_path / "out")
            loaded_df = archive_loads.load_ratio_archive(spark, *paths, from_files=True)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(loaded_df, archive_queries.load_ratio_archive(spark, odd_dir))
    quarantined_rows = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).drop("reason")
    )
    assert quarantined_rows and set(quarantined_rows) < set(
        made_up.EDGE_CASE_TABLES["ratio_archive"]
    )
