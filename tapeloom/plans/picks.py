"""Daily jobs that ingest price files, retrain a random forest, and write picks and their notification message.

Each job writes the ``picks``, ``messages`` and ``quarantine`` tables under its output directory, partitioned by date.
A run overwrites only its own date partitions, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.ml.empty import TooFewRows, empty_if_unfittable
from tapeloom.ml.estimators import random_forest, with_forecast
from tapeloom.ml.training_sets import (
    MOVES,
    TRAIN_SHARE,
    ModelTable,
    next_day_table,
    same_day_table,
)
from tapeloom.operators.cleaning import latest_per_key
from tapeloom.operators.picks import (
    first_positive_forecasts,
    likeliest_movers,
    message_parts,
    positive_forecasts,
    whole_messages,
)
from tapeloom.operators.prices import (
    close_returns,
    latest_closes_and_rejected,
    parse_lines,
)
from tapeloom.operators.signals import DEFAULT_SETTINGS, SignalSettings
from tapeloom.sources.price_files import read_price_lines
from tapeloom.sources.store import (
    exists,
    read_table,
    replace_partition,
    replace_partitions,
)
from tapeloom.sources.tables import load, table_path
from tapeloom.workspace import materialize, run_concurrently, new_scratch_path

log = logging.getLogger(__name__)

DateRange = tuple[date, date]

BUY_LIST_SCHEMA = (
    "symbol string, trade_date date, target int, predicted int, line string"
)
DEFAULT_TRAIN_DATES = (date(2019, 6, 1), date(2020, 4, 29))
DEFAULT_TEST_DATES = (date(2020, 4, 30), date(2020, 7, 24))


@dataclass(frozen=True)
class JobOptions:
    """Options for parsing feed dates, building and splitting the model table, and publishing each message part."""

    date_format: str | None = None
    signals: SignalSettings = DEFAULT_SETTINGS
    train_share: float = TRAIN_SHARE
    notify: Callable[[str], None] | None = None


DEFAULTS = JobOptions()


@dataclass(frozen=True)
class PicksRun:
    """The result of a job. ``run_date`` is the latest date in its input, and ``picks`` reads the stored rows."""

    run_date: date
    n_train: int
    n_test: int
    picks: DataFrame
    message_parts: DataFrame
    model_path: str | None = None
    publish_error: Exception | None = None

    def parts(self) -> Iterator[str]:
        """Iterate over the stored message parts in order. A message is split only if it has over 10,000 picks."""
        return (
            part.message
            for part in self.message_parts.orderBy("part_no").toLocalIterator()
        )

    @property
    def message(self) -> str:
        """The full message text."""
        return "".join(self.parts())


def run_daily_picks(
    spark: SparkSession, input_path: str, output: str, options: JobOptions = DEFAULTS
) -> PicksRun:
    """Train on the first 70% of the same-day table and list every symbol predicted to move in the test split."""
    is_train = F.col("split") == "train"
    return _run_same_day(
        spark,
        input_path,
        output,
        is_train,
        ~is_train,
        first_positive_forecasts,
        options,
    )


def run_dated_picks(
    spark: SparkSession,
    input_path: str,
    output: str,
    train_dates: DateRange = DEFAULT_TRAIN_DATES,
    test_dates: DateRange = DEFAULT_TEST_DATES,
    options: JobOptions = DEFAULTS,
) -> PicksRun:
    """Train on one date range of the same-day table and list every positive prediction in another (both inclusive)."""
    is_train, is_test = (
        F.col("trade_date").between(*dates) for dates in (train_dates, test_dates)
    )
    return _run_same_day(
        spark, input_path, output, is_train, is_test, positive_forecasts, options
    )


def run_next_day_movers(
    spark: SparkSession, input_path: str, output: str, options: JobOptions = DEFAULTS
) -> PicksRun:
    """Train on past data only and rank each test day's ten most likely movers. The message covers the latest day.

    Scoring uses the reloaded model, so the scores match those from any later load of it.
    """
    table, run_date = _ingest_and_build_model_table(
        spark, input_path, output, next_day_table, options
    )
    split_counts = _count_split_rows(
        table.rows, F.col("split") == "train", F.col("split") == "test"
    )
    model_path = save_next_day_model(
        table, f"{output}/models/{run_date}-{uuid.uuid4().hex}"
    )
    picks = likeliest_movers(with_forecast(PipelineModel.load(model_path), table.test))
    picks = materialize(
        picks.select("trade_date", "pick_rank", "symbol", "probability", "next_return")
    )
    replace_partitions(picks, f"{output}/picks", ["trade_date"], one_file_each=True)
    latest_picks = picks.filter(
        F.col("trade_date") == picks.agg(F.max("trade_date")).first()[0]
    )
    message = _write_run_partition(
        message_parts(latest_picks, ["pick_rank"]), f"{output}/messages", run_date
    )
    return _publish(
        PicksRun(run_date, *split_counts, picks, message, model_path), options.notify
    )


def save_next_day_model(table: ModelTable, model_dir: str) -> str:
    """Fit a random forest on the table's training rows, save it with the table's scaler, and return the model path."""
    table.scaler.save(table.rows.sparkSession, f"{model_dir}/scaler")
    MOVES.fit(random_forest(), table.train).save(f"{model_dir}/forest")
    return f"{model_dir}/forest"


def _run_same_day(
    spark: SparkSession,
    input_path: str,
    output: str,
    is_train: Column,
    is_test: Column,
    select_picks: Callable[[DataFrame], DataFrame],
    options: JobOptions,
) -> PicksRun:
    table, run_date = _ingest_and_build_model_table(
        spark, input_path, output, same_day_table, options
    )
    split_counts = _count_split_rows(table.rows, is_train, is_test)
    forecasts = with_forecast(
        MOVES.fit(random_forest(), table.rows.filter(is_train)),
        table.rows.filter(is_test),
    )
    picks = _write_run_partition(select_picks(forecasts), f"{output}/picks", run_date)
    message = _write_run_partition(
        message_parts(picks, MOVES.key), f"{output}/messages", run_date
    )
    return _publish(PicksRun(run_date, *split_counts, picks, message), options.notify)


def _write_run_partition(df: DataFrame, path: str, run_date: date) -> DataFrame:
    return read_table(
        df.sparkSession, replace_partition(df, path, "run_date", run_date), df.schema
    )


def _ingest_and_build_model_table(
    spark: SparkSession,
    input_path: str,
    output: str,
    build_table: Callable[[DataFrame, SignalSettings, float], ModelTable],
    options: JobOptions,
) -> tuple[ModelTable, date]:
    """Return the model table built from daily returns, and the run date. Quarantine rejected lines concurrently."""
    closes, rejected = latest_closes_and_rejected(
        parse_lines(read_price_lines(spark, input_path, options.date_format))
    )
    run_date, n_closes = closes.agg(F.max("trade_date"), F.count("*")).first()
    if run_date is None:
        raise TooFewRows("there is no usable price line in the input")
    table, _ = run_concurrently(
        spark,
        lambda: build_table(
            close_returns(closes, n_closes), options.signals, options.train_share
        ),
        lambda: _write_run_partition(rejected, f"{output}/quarantine", run_date),
    )
    return table, run_date


def _count_split_rows(
    df: DataFrame, is_train: Column, is_test: Column
) -> tuple[int, int]:
    n_train, n_test = df.agg(F.count_if(is_train), F.count_if(is_test)).first()
    log.info("%d train rows, %d test rows", n_train, n_test)
    if not n_train:
        raise TooFewRows(
            "there are no train rows: the price history is too short or lies outside the train dates"
        )
    return n_train, n_test


def _publish(run: PicksRun, notify: Callable[[str], None] | None) -> PicksRun:
    """Send the message to the notifier. Errors are reported rather than raised, as the output is already stored."""
    for part in run.parts() if notify else ():
        try:
            notify(part)
        except Exception as error:
            log.exception(
                "the message of %s was stored but not published", run.run_date
            )
            return replace(run, publish_error=error)
    return run


@empty_if_unfittable(
    "trade_date date, pick_rank int, symbol string, probability double, next_return double"
)
def next_day_movers_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run :func:`run_next_day_movers` on the stored price lines and return each day's top ten next-day picks."""
    output = output or new_scratch_path(spark, "movers")
    return run_next_day_movers(spark, table_path(data_dir, "price_lines"), output).picks


@empty_if_unfittable(BUY_LIST_SCHEMA)
def dated_split_picks_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run :func:`run_dated_picks` on the stored price lines and return the positive predictions for the test dates."""
    output = output or new_scratch_path(spark, "dated-picks")
    return run_dated_picks(spark, table_path(data_dir, "price_lines"), output).picks


def store_digest(calls: DataFrame, output: str) -> DataFrame:
    """Write each desk's picks and messages, overwriting only the dates in ``calls``, and return the messages.

    A pick is a desk's latest call for a symbol and day, provided its ``prob_up`` is in (0.5, 1]. Long messages
    are stored in multiple parts.
    """
    latest_calls = materialize(
        latest_per_key(
            calls.drop("target_px"), ["desk", "trade_date", "symbol"], ["call_id"]
        )
    )
    is_pick = (F.col("prob_up") > 0.5) & (F.col("prob_up") <= 1)
    picks = latest_calls.filter(is_pick)
    desk_dates = latest_calls.select("desk", "trade_date").distinct()
    digest = materialize(message_parts(picks, ["symbol"], lists=desk_dates))
    *_, dates_without_picks = run_concurrently(
        calls.sparkSession,
        lambda: replace_partitions(picks, f"{output}/picks", ["trade_date"]),
        lambda: replace_partitions(
            digest, f"{output}/messages", ["trade_date"], one_file_each=True
        ),
        latest_calls.groupBy("trade_date")
        .agg(F.count_if(is_pick).alias("n"))
        .filter(F.col("n") == 0)
        .collect,
    )
    for trade_date, _ in dates_without_picks:
        if exists(calls.sparkSession, f"{output}/picks/trade_date={trade_date}"):
            replace_partition(
                picks.drop("trade_date").limit(0),
                f"{output}/picks",
                "trade_date",
                trade_date,
            )
    return whole_messages(digest, desk_dates.columns)


def picks_digest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format each desk's daily buy list as a subscriber message and write it, partitioned by date, for a notifier."""
    return store_digest(
        load(spark, data_dir, "analyst_calls"),
        output or new_scratch_path(spark, "digest"),
    )
