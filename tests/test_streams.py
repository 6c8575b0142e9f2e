"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import json
import os
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from assayer.plans import streams
from assayer.sources.json_lines import PORTFOLIO_LOG, RATIO_HISTORY
from assayer.streaming import alerts, bars, portfolios, quotes, signals
from assayer.streaming.micro_batches import MicroBatch, TriggerConfig
from tests import made_up
from tests.compare import assert_rows_equal, run_reference_sql

NUM_BATCHES = 3

# Each case is (query, start function, input tables, output reader).
STREAM_CASES = [
    (
        streams.ratio_stream,
        quotes.start_ratio_history,
        ["quote_polls"],
        RATIO_HISTORY.read,
    ),
    (
        streams.latest_quote_stream,
        quotes.start_latest_quotes,
        ["quote_polls"],
        quotes.read_latest,
    ),
    (streams.signal_stream, signals.start_breakouts, ["ticks"], signals.read_breakouts),
    (
        streams.ratio_signal_stream,
        signals.start_crossovers,
        ["quote_polls"],
        signals.read_crossovers,
    ),
    (
        streams.portfolio_stream,
        portfolios.start_portfolio_log,
        ["ticks", "accounts"],
        PORTFOLIO_LOG.read,
    ),
    (streams.bar_stream, bars.start_bars, ["ticks"], bars.read_bars),
    (
        streams.outage_alert_stream,
        alerts.start_outage_alerts,
        ["index_polls"],
        alerts.read_outage_alerts,
    ),
    (
        streams.premium_alert_stream,
        alerts.start_premium_alerts,
        ["quote_polls", "index_polls"],
        alerts.read_premium_alerts,
    ),
]


def split_into_batches(rows: list[tuple]) -> list[list[tuple]]:
    """Split each series by seq into `NUM_BATCHES` batches, deferring duplicates to the last."""
    rows_by_series = defaultdict(dict)
    batches = [[] for _ in range(NUM_BATCHES)]
    for row in rows:
        if row[1] in rows_by_series[row[0]]:
            batches[-1].append(row)
        rows_by_series[row[0]][row[1]] = row
    for rows_by_seq in rows_by_series.values():
        for i, seq in enumerate(sorted(rows_by_seq)):
            batches[i * NUM_BATCHES // (len(rows_by_seq) + 7)].append(rows_by_seq[seq])
    return batches


def write_input_batch(input_dir: Path, table: str, batch_index: int) -> str:
    """Write one batch of an edge-case table and return the table's source path."""
    if table == "accounts":
        return made_up.write_parquet_file(
            input_dir / "accounts.parquet", table, made_up.EDGE_CASE_TABLES[table]
        )
    made_up.write_parquet_file(
        input_dir / table / f"{batch_index}.parquet",
        table,
        split_into_batches(made_up.EDGE_CASE_TABLES[table])[batch_index],
    )
    return str(input_dir / table)


@pytest.fixture
def places(tmp_path):
    """Return the output and checkpoint paths for a stream."""
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


EXTRA_MULTI_BATCH_STREAMS = (
    streams.signal_stream,
    streams.portfolio_stream,
    streams.bar_stream,
)


def test_failure_between_output_and_state_writes_creates_no_duplicates(
    spark, odd_dir, tmp_path, places, monkeypatch
):
    def run_batch(batch_index: int) -> None:
        sources = [
            write_input_batch(tmp_path, table, batch_index)
            for table in ("ticks", "accounts")
        ]
        portfolios.start_portfolio_log(spark, *sources, *places).awaitTermination()

    def fail_save_state(*_):
        raise OSError("made-up outage")

    write_input_batch(tmp_path, "ticks", 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MicroBatch, "save_state", fail_save_state)
        run_batch(1)
    run_batch(2)
    assert_rows_equal(
        PORTFOLIO_LOG.read(spark, places[0]),
        run_reference_sql(streams.portfolio_stream, odd_dir),
    )

    lines = [line for file in Path(places[0]).glob("*/*.json") for line in file.open()]
    assert {json.loads(line)["signal"] for line in lines} == {"BUY", "SELL", None}
    state_df = spark.read.parquet(f"{places[1]}/carried")
    assert state_df.agg(F.max(size("recent"))).first()[0] == 100


def test_single_feed_batch_upserts_one_latest_quote(spark, tmp_path, places):
    source = write_input_batch(tmp_path, "quote_polls", 0)
    quotes.start_latest_quotes(spark, source, *places).awaitTermination()
    made_up.write_parquet_file(
        Path(source, "one.parquet"),
        "quote_polls",
        made_up.make_minute_rows([(200, "{}")]),
    )
    quotes.start_latest_quotes(spark, source, *places).awaitTermination()
    upserted_df = (
        quotes.latest_quotes_table(spark, places[0]).history().where("batch = 1")
    )
    assert_rows_equal(upserted_df.select("series_id", "last_ok"), [(1, True)])


def test_finalized_bars_are_evicted_from_state(spark, tmp_path, places):
    ticks = made_up.make_minute_rows([float(price) for price in range(1, 61)])
    for batch_index in range(3):
        made_up.write_parquet_file(
            tmp_path / "in" / f"{batch_index}.parquet",
            "ticks",
            ticks[batch_index * 20 :][:20],
        )
        os.utime(tmp_path / "in" / f"{batch_index}.parquet", (batch_index, batch_index))
    bars.start_bars(
        spark, str(tmp_path / "in"), *places, pace=TriggerConfig(max_files=1)
    ).awaitTermination()

    state_df = spark.read.parquet(f"{places[1]}/carried")
    assert_rows_equal(state_df.select("batch").distinct(), [(1,), (2,)])
    open_bars_df = state_df.where("batch = 2").select("bar_start")
    assert_rows_equal(
        open_bars_df,
        [(made_up.START_TIME + timedelta(minutes=minute),) for minute in (50, 55, 60)],
    )
    assert bars.read_bars(spark, places[0]).agg(F.sum("tick_count")).first()[0] == 60


def test_late_rows_raise_update_and_retract_premium_alert(spark, tmp_path, places):
    sources = [tmp_path / "quote_polls", tmp_path / "index_polls"]
    for source in sources:
        source.mkdir()

    def ingest_and_get_alerts(
        table: str, offset_seconds: int, payload: dict
    ) -> list[tuple]:
        row = (
            1,
            offset_seconds,
            made_up.START_TIME + timedelta(seconds=offset_seconds),
            200,
            json.dumps(payload),
        )
        made_up.write_parquet_file(
            tmp_path / table / f"{offset_seconds}.parquet", table, [row]
        )
        alerts.start_premium_alerts(
            spark, *map(str, sources), *places
        ).awaitTermination()
        active_alerts_df = alerts.read_premium_alerts(spark, places[0]).select(
            "kau_usd", "stance"
        )
        return [tuple(alert) for alert in active_alerts_df.collect()]

    assert ingest_and_get_alerts("quote_polls", 10, {"gold-token": {"usd": 110}}) == []
    index_at_100_usd_per_gram = {"bpi": {"USD": {"rate_float": 3110.35}}}
    assert ingest_and_get_alerts("index_polls", 5, index_at_100_usd_per_gram) == [
        (110, "rich")
    ]
    assert ingest_and_get_alerts("quote_polls", 20, {"gold-token": {"usd": 90}}) == [
        (90, "cheap")
    ]
    assert ingest_and_get_alerts("quote_polls", 30, {"gold-token": {"usd": 100}}) == []


def test_rejects_existing_output_with_new_checkpoint(spark, tmp_path, places):
    Path(places[0], "batch=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="checkpoint"):
        signals.start_breakouts(spark, write_input_batch(tmp_path, "ticks", 0), *places)
