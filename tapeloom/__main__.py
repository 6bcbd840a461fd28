"""Command-line interface. Run ``python -m tapeloom --help``, or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapeloom.plans import picks
from tapeloom.plans.prices import consolidate, ingest
from tapeloom.session import build_session
from tapeloom.sources.bar_store import SignalStore
from tapeloom.sources.price_files import read_price_lines
from tapeloom.streaming.inbox import Inbox, await_all
from tapeloom.streaming.prices import start_market_breadth, start_price_upsert
from tapeloom.streaming.signals import start_signals
from tapeloom.streaming.tape import start_trade_bars

STREAMS = {
    "prices": start_price_upsert,
    "breadth": start_market_breadth,
    "signals": start_signals,
    "trade-bars": start_trade_bars,
}


def _read_input_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_price_lines(spark, args.input, args.date_format)


def _daily_picks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the forest on price files and publish the buy list."""
    print(
        picks.run_daily_picks(
            spark, args.input, args.output, picks.JobOptions(args.date_format)
        ).message,
        end="",
    )


def _next_day_movers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank each day's likeliest movers of the next day."""
    print(
        picks.run_next_day_movers(
            spark, args.input, args.output, picks.JobOptions(args.date_format)
        ).message,
        end="",
    )


def _dated_picks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on one date range and list the positive predictions in another."""
    options = picks.JobOptions(args.date_format)
    print(
        picks.run_dated_picks(
            spark, args.input, args.output, args.train, args.test, options
        ).message,
        end="",
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Type price files and quarantine their unusable lines."""
    report = ingest(_read_input_lines(spark, args), args.output, args.strict)
    print(
        f"{report.n_headers} headers, {report.n_accepted} accepted, {report.n_rejected} rejected"
    )


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge price files into a table with the latest bar per symbol and day."""
    print(f"{consolidate(_read_input_lines(spark, args), args.output).count()} bars")


def _refresh_signals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a signal table up to date with the price files that it hasn't seen."""
    SignalStore(spark, args.output).apply(_read_input_lines(spark, args), args.delivery)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in the files that have arrived in a folder since the last run."""
    inbox = Inbox(args.input, poll_every=args.poll_every, file_format=args.format)
    await_all(STREAMS[args.job](spark, inbox, args.output))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a folder of market tables and write it as Parquet."""
    args.name(spark, args.input).write.parquet(args.output)


def _find_report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tapeloom.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no report {name!r}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapeloom", description="Market data analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    for handler in (
        _daily_picks,
        _next_day_movers,
        _dated_picks,
        _ingest,
        _consolidate,
        _refresh_signals,
        _stream,
        _report,
    ):
        parsers[handler] = subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"), help=handler.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(run=handler)
        if handler not in (_stream, _report):
            subparser.add_argument(
                "--date-format",
                help="a Spark date pattern, if dates aren't like 2019-Jun-01",
            )
    for option, dates in (
        ("--train", picks.DEFAULT_TRAIN_DATES),
        ("--test", picks.DEFAULT_TEST_DATES),
    ):
        parsers[_dated_picks].add_argument(
            option, nargs=2, type=date.fromisoformat, default=dates, metavar="DATE"
        )
    parsers[_ingest].add_argument(
        "--strict", action="store_true", help="fail on an unreadable close"
    )
    parsers[_refresh_signals].add_argument(
        "--delivery", required=True, help="a label for the rows that this run writes"
    )
    parsers[_stream].add_argument("--job", required=True, choices=STREAMS)
    parsers[_stream].add_argument(
        "--format", default="parquet", choices=["parquet", "csv"]
    )
    parsers[_stream].add_argument(
        "--poll-every",
        help="keep running and look for files this often, such as '1 minute'",
    )
    parsers[_report].add_argument(
        "--name", required=True, type=_find_report, help="such as tape.hourly_bars"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tapeloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    main()
