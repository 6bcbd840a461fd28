"""Streaming jobs that update the consolidated price table and daily market breadth from daily files.

Late data is always accepted, so there is no watermark or streaming state: the bar table records each bar's source line.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.operators.cleaning import latest_per_key
from tapeloom.operators.prices import (
    BAR_KEY,
    accepted,
    close_returns,
    daily_breadth,
    rejected,
    parse_lines,
)
from tapeloom.operators.signals import DEFAULT_SETTINGS
from tapeloom.sources.bar_store import bar_table, upsert_bars
from tapeloom.sources.price_files import read_price_files
from tapeloom.sources.store import MonthlyTable, escape_glob_path, write_batch
from tapeloom.sources.tables import SCHEMAS
from tapeloom.streaming.inbox import Inbox
from tapeloom.workspace import cached

BREADTH_SCHEMA = (
    "trade_date date, n_symbols bigint, n_up bigint, n_down bigint, n_flat bigint, n_movers bigint, "
    "mean_return double, advance_line bigint"
)


def start_price_upsert(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    on_change: Callable[[MonthlyTable, date], None] | None = None,
) -> StreamingQuery:
    """Upsert incoming price lines into ``<output>/bars`` and write invalid ones to ``<output>/quarantine``.

    A ``csv`` inbox contains the daily price files; a ``parquet`` inbox contains tables of their raw lines. After each
    upsert that changes the table, ``on_change`` is called with the table and the earliest changed month.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df
        if inbox.file_format == "csv":
            lines = read_price_files(
                spark, [escape_glob_path(file.path) for file in batch_df.collect()]
            )
        bars = bar_table(lines.sparkSession, f"{output}/bars")
        with cached(parse_lines(lines)) as parsed:
            write_batch(rejected(parsed), f"{output}/quarantine", batch_id)
            changed_partitions = upsert_bars(bars, accepted(parsed))
        if on_change and changed_partitions:
            on_change(bars, min(month for month, _ in changed_partitions))

    stream_df = (
        inbox.file_paths(spark)
        if inbox.file_format == "csv"
        else inbox.read(spark, SCHEMAS["price_lines"])
    )
    return inbox.start(
        stream_df.writeStream.foreachBatch(process_batch), output, "bars"
    )


def read_current_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the current bars with their ``source_file`` and ``source_line`` lineage columns."""
    bars = bar_table(spark, f"{output}/bars").read()
    return bars.withColumnsRenamed(
        {"file_name": "source_file", "line_no": "source_line"}
    )


def start_market_breadth(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    move_threshold: float = DEFAULT_SETTINGS.move_threshold,
) -> StreamingQuery:
    """Run :func:`start_price_upsert` and maintain daily advancer, decliner and mover counts in ``<output>/breadth``.

    A late or corrected close also changes later returns, so breadth is recomputed from the earliest changed month on.
    For earlier months, only each symbol's last known close is shuffled.
    """

    def refresh_breadth(bars: MonthlyTable, since: date) -> None:
        breadth = MonthlyTable(bars.spark, f"{output}/breadth", BREADTH_SCHEMA)
        is_earlier = F.col("trade_date") < since
        closes = bars.read().select(*BAR_KEY, "close_px")
        prior_closes = latest_per_key(
            closes.filter(is_earlier).dropna(), ["symbol"], ["trade_date"]
        )
        daily_df = daily_breadth(
            close_returns(closes.filter(~is_earlier).unionByName(prior_closes)),
            move_threshold,
        )
        offset = (
            breadth.read()
            .filter(is_earlier)
            .agg(F.max_by("advance_line", "trade_date"))
            .first()[0]
            or 0
        )
        stale_partitions = [
            (month, bucket) for month, bucket in bars.parts() if month >= since
        ]
        breadth.rewrite(
            stale_partitions,
            lambda _: daily_df.withColumn(
                "advance_line", F.col("advance_line") + offset
            ),
        )

    return start_price_upsert(spark, inbox, output, refresh_breadth)


def read_market_breadth(spark: SparkSession, output: str) -> DataFrame:
    """Read the current daily market breadth table."""
    return MonthlyTable(spark, f"{output}/breadth", BREADTH_SCHEMA).read()
