"""Ingestion of raw price files into daily bars, and data quality checks on the feed."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import first_by, last_by, sum_or_zero
from tapeloom.functions.temporal import week_end
from tapeloom.operators.cleaning import nans_to_nulls
from tapeloom.operators.joins import differing_cells, patch_table
from tapeloom.operators.ordering import RunningAggregate, with_running
from tapeloom.operators.prices import (
    BAR_KEY,
    BAR_VALUES,
    LINE_KEY,
    accepted,
    close_returns,
    is_header,
    latest_bars,
    latest_closes,
    parse_lines,
)
from tapeloom.operators.resample import summarise_cadence, fill_empty_buckets
from tapeloom.sources.price_files import read_price_lines
from tapeloom.sources.store import MonthlyTable, read_table
from tapeloom.sources.tables import SCHEMAS, load, table_path
from tapeloom.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The parsed lines of an ingestion run, with counts of header, accepted and rejected lines."""

    typed: DataFrame
    n_headers: int
    n_accepted: int
    n_rejected: int


def ingest(lines: DataFrame, output: str, strict: bool = False) -> IngestReport:
    """Type raw lines into the new tables ``<output>/outcome=accepted`` and ``<output>/outcome=quarantined``.

    Quarantined lines keep their ``raw`` fields. With ``strict`` an unreadable close fails the job and neither appears.
    """
    parsed = parse_lines(lines, strict)
    is_accepted = F.isnull("reject_reason")
    tagged = parsed.withColumn("raw", F.when(~is_accepted, F.col("raw")))
    tagged = tagged.withColumn(
        "outcome", F.when(is_accepted, "accepted").otherwise("quarantined")
    )
    tagged.write.partitionBy("outcome").parquet(output)

    stored = read_table(lines.sparkSession, output, parsed.drop("raw").schema)
    counts = [
        lines.filter(is_header()).count(),
        *stored.agg(F.count_if(is_accepted), F.count("reject_reason")).first(),
    ]
    log.info("price lines: %d headers, %d accepted, %d rejected", *counts)
    return IngestReport(stored, *counts)


def consolidate(lines: DataFrame, path: str) -> DataFrame:
    """Write the latest bar per symbol and day from raw lines and return the table. Reruns are idempotent."""
    schema = f"{SCHEMAS['price_archive']}, source_file string, n_lines bigint"
    table = MonthlyTable(lines.sparkSession, path, schema)
    table.write(
        latest_bars(accepted(parse_lines(lines)))
        .withColumnRenamed("file_name", "source_file")
        .drop("line_no")
    )
    return table.read()


def archive_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the price history table. ``action`` records how the last merge into a row's month affected that row."""
    return MonthlyTable(spark, path, f"{SCHEMAS['price_archive']}, action string")


def merge_into_archive(archive: MonthlyTable, bars: DataFrame) -> None:
    """Upsert bars into the archive, rewriting only the affected months. Nulls never overwrite existing values."""
    updates = materialize(bars.select(*BAR_KEY, *BAR_VALUES))
    archive.rewrite(
        archive.parts_of(updates),
        lambda existing: patch_table(existing.drop("action"), updates, BAR_KEY),
    )


def load_accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all price files and return the valid lines."""
    return accepted(
        parse_lines(read_price_lines(spark, table_path(data_dir, "price_lines")))
    )


def price_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the price files and return every parsed non-header line, with a reject reason if it was quarantined."""
    lines = read_price_lines(spark, table_path(data_dir, "price_lines"))
    return ingest(lines, output or new_scratch_path(spark, "ingest")).typed


def price_archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all incoming bars into a working copy of the price history and return the stored result."""
    archive = archive_table(
        spark, f"{output or new_scratch_path(spark, 'upsert')}/archive"
    )
    archive.write(
        nans_to_nulls(load(spark, data_dir, "price_archive")).withColumn(
            "action", F.lit("kept")
        )
    )
    merge_into_archive(archive, latest_bars(load_accepted_lines(spark, data_dir)))
    return archive.read()


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns from the latest line received for each symbol and day."""
    return close_returns(
        latest_closes(load_accepted_lines(spark, data_dir)),
        load(spark, data_dir, "price_lines").count(),
    )


def archive_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff between the incoming bars and the stored history."""
    stored = nans_to_nulls(load(spark, data_dir, "price_archive"))
    diffs = differing_cells(
        stored, latest_bars(load_accepted_lines(spark, data_dir)), BAR_KEY, BAR_VALUES
    )
    return diffs.withColumn("difference", F.col("new_value") - F.col("stored_value"))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weeks ending on Friday, including empty weeks. Nulls are ignored per column."""
    bars = latest_bars(load_accepted_lines(spark, data_dir))
    order_by = ["trade_date"]
    weekly = bars.groupBy("symbol", week_end("trade_date").alias("week_end")).agg(
        first_by("open_px", order_by).alias("open_px"),
        F.max("high_px").alias("high_px"),
        F.min("low_px").alias("low_px"),
        last_by("close_px", order_by).alias("close_px"),
        sum_or_zero("volume").alias("volume"),
        F.count("*").cast("int").alias("n_days"),
    )
    return fill_empty_buckets(
        weekly, ["symbol"], "week_end", timedelta(weeks=1), {"volume": 0, "n_days": 0}
    )


def feed_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's feed cadence: gaps, missing trading days and the number of out-of-order lines."""
    lines = materialize(
        load_accepted_lines(spark, data_dir).select(*BAR_KEY, *LINE_KEY)
    )
    previous_line = {
        "previous": RunningAggregate(F.max, F.struct(*LINE_KEY, "trade_date"), "before")
    }
    out_of_order = with_running(lines, ["symbol"], LINE_KEY, previous_line).groupBy(
        "symbol"
    )
    out_of_order = out_of_order.agg(
        F.count_if(F.col("trade_date") < F.col("previous.trade_date")).alias(
            "n_backward"
        )
    )
    cadence = summarise_cadence(
        lines, ["symbol"], "trade_date", load(spark, data_dir, "market_days")
    )
    return cadence.join(out_of_order, "symbol").withColumn(
        "in_order", F.col("n_backward") == 0
    )
