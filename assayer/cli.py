"""Command-line interface for listing and running queries, batch jobs and streams."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayer.formats import IndexRate, QuoteKeys
from assayer.jobs import (
    archive_loads,
    collector,
    cutover,
    history_merge,
    ingest,
    late_repair,
    nightly,
    price_ingest,
    scoring,
    tracker,
    training,
)
from assayer.operators.mapped_prices import PriceMapping
from assayer.plans.catalog import discover_queries
from assayer.session import build_session
from assayer.strategy import Strategy
from assayer.streaming import alerts, bars, portfolios, quotes, signals
from assayer.streaming.micro_batches import TriggerConfig

JOBS = {
    "collect": collector.collect_history,
    "watch": tracker.watch_portfolios,
    "trade": tracker.trade_portfolios,
    "nightly": nightly.run_day,
    "catch-up": nightly.catch_up,
    "take-over": cutover.take_over,
    "ingest": ingest.ingest_ticks,
    "ingest-prices": price_ingest.ingest_prices,
    "merge-archive": history_merge.merge_stored_archive,
    "merge-polls": history_merge.merge_stored_polls,
    "load-ratio-archive": archive_loads.load_ratio_archive,
    "load-portfolio-archive": archive_loads.load_portfolio_archive,
    "store-signals": late_repair.store_on_time_signals,
    "repair-signals": late_repair.repair_late_ticks,
    "train-regimes": training.train_regimes,
    "train-forecast": training.train_forecast,
    "train-success": training.train_success,
    "train-anomalies": training.train_anomalies,
    "score-regimes": scoring.score_regimes,
    "score-forecast": scoring.score_forecast,
    "score-success": scoring.score_success,
    "score-anomalies": scoring.score_anomalies,
    "stream-ratios": quotes.start_ratio_history,
    "stream-latest-quotes": quotes.start_latest_quotes,
    "stream-signals": signals.start_breakouts,
    "stream-crossovers": signals.start_crossovers,
    "stream-portfolios": portfolios.start_portfolio_log,
    "stream-bars": bars.start_bars,
    "stream-outages": alerts.start_outage_alerts,
    "stream-premiums": alerts.start_premium_alerts,
}

# Config types whose fields are exposed as individual flags, e.g. `--atr-period 21`.
_FIELD_TYPES = {
    cls: {
        field.name: field.type
        for field in fields(cls)
        if field.type in (int, float, str)
    }
    for cls in (Strategy, QuoteKeys, IndexRate)
} | {TriggerConfig: {"every_seconds": int, "max_files": int}}

# Parsers for argument types that cannot be constructed directly from a string.
_ARG_PARSERS = {date: date.fromisoformat, PriceMapping: price_ingest.parse_mapping}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a Spark session if none is provided."""
    parser = _build_parser()
    cli_args = vars(parser.parse_args(argv))
    command = cli_args.pop("command")
    master = cli_args.pop("master")
    if command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28}{_get_doc_summary(query)}")
        return
    job = JOBS.get(command, run_query)
    try:
        job_kwargs = _build_job_kwargs(job, cli_args)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("assayer").setLevel(logging.INFO)
    result = job(spark or build_session(master), **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def run_query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a built-in query and write the result to a new Parquet folder, or show its first rows."""
    result_df = discover_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayer", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not that of the environment")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in {"query": run_query, **JOBS}.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    param_type = parameter.annotation
    default = parameter.default
    if param_type in _FIELD_TYPES:
        for field, field_type in _FIELD_TYPES[param_type].items():
            subparser.add_argument(
                _to_flag(field),
                type=field_type,
                help=f"default {getattr(default, field)}",
            )
    elif name == "name":
        subparser.add_argument(name, choices=discover_queries(), metavar=name)
    elif default is parameter.empty:
        subparser.add_argument(name, type=_ARG_PARSERS.get(param_type, param_type))
    elif param_type is bool:
        subparser.add_argument(_to_flag(name), action="store_true")
    else:
        subparser.add_argument(
            _to_flag(name), type=param_type, help=f"default {default or None}"
        )


def _build_job_kwargs(job: Callable, cli_args: dict) -> dict:
    kwargs = {}
    for parameter in _get_job_parameters(job):
        param_type = parameter.annotation
        if param_type in _FIELD_TYPES:
            kwargs[parameter.name] = param_type(
                **{f: cli_args[f] for f in _FIELD_TYPES[param_type] if f in cli_args}
            )
        elif parameter.name in cli_args:
            kwargs[parameter.name] = cli_args[parameter.name]
    return kwargs


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
