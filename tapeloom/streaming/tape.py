"""Streaming price bars and sector turnover from the live trade feed, which arrives in ``received_at`` order.

Trades are deduplicated, and included only if reported within ``ALLOWED_LATENESS``. That rule depends on the trade
alone, so results don't depend on batch sizes. It also gives a safe *watermark*: the latest on-time arrival minus the
allowed lateness.

A window is finalized and written once, when the watermark has passed its end. Until then it is *open*: readers see its
partial aggregates, and its trades are retained. Spark's built-in windows expose neither these nor the rows they drop,
so the jobs store that state in their own tables. Every trade rejected for its timing goes to ``<output>/untimely``.

The feed may send *heartbeats*, rows with both timestamps and no ``trade_id``, to finalize windows in a quiet market.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.functions.aggregates import ohlcv_aggregates
from tapeloom.functions.numeric import holds
from tapeloom.functions.temporal import epoch_micros, floor_time, to_micros
from tapeloom.sources.store import (
    list_folder,
    read_table,
    replace_partition,
    write_batch,
)
from tapeloom.sources.tables import SCHEMAS, is_valid_trade
from tapeloom.streaming.inbox import Inbox
from tapeloom.workspace import cached, resolve_hadoop_path, run_concurrently

ALLOWED_LATENESS = timedelta(minutes=10)
BAR_SCHEMA = (
    "symbol string, bar_start timestamp_ntz, open_px double, high_px double, low_px double, close_px double, "
    "volume bigint, n_trades bigint"
)
TURNOVER_SCHEMA = "sector string, window_start timestamp_ntz, n_trades bigint, volume bigint, turnover double"

_TRADE_SCHEMA = "trade_id bigint, symbol string, traded_at timestamp_ntz, price double, quantity bigint"


def is_on_time() -> Column:
    """Return whether a trade's reporting delay is between zero and ``ALLOWED_LATENESS``."""
    return holds(
        (F.col("received_at") - F.col("traded_at")).between(
            timedelta(0), ALLOWED_LATENESS
        )
    )


@dataclass(frozen=True)
class _Progress:
    """A job's last committed batch ID and the resulting watermark, in epoch microseconds.

    Open trades and windows are double-buffered: batches alternate between two slots, so a retried batch can still read
    its starting state. An empty marker file named after the batch ID and watermark commits a batch.
    """

    spark: SparkSession
    output: str
    batch_id: int = -1
    watermark: int = -(2**62)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> _Progress:
        markers = [
            tuple(map(int, name.split("_")))
            for name in list_folder(spark, f"{output}/watermarks")
        ]
        return cls(spark, output, *max(markers, default=()))

    def save(self) -> None:
        fs, marker_path = resolve_hadoop_path(
            self.spark, f"{self.output}/watermarks/{self.batch_id}_{self.watermark}"
        )
        fs.createNewFile(marker_path)

    def read_open(self, name: str, schema: str) -> DataFrame:
        return read_table(
            self.spark, f"{self.output}/open_{name}/slot={self.batch_id % 2}", schema
        )

    def write_open(self, name: str, df: DataFrame) -> None:
        replace_partition(df, f"{self.output}/open_{name}", "slot", self.batch_id % 2)


def _start_window_aggregation(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    start_column: str,
    length: timedelta,
) -> StreamingQuery:
    """Maintain table ``name`` with the trade windows from ``aggregate``, spanning ``length`` from ``start_column``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = _Progress.load(batch_df.sparkSession, output)
        if batch_id <= previous.batch_id:
            return
        traded_at = epoch_micros("traded_at")
        window_end = epoch_micros(start_column) + to_micros(length)
        is_timely = is_on_time() & (traded_at >= previous.watermark)
        buffered = previous.read_open("trades", _TRADE_SCHEMA)
        combined = buffered.union(
            batch_df.filter(
                F.isnotnull("trade_id") & is_valid_trade() & is_timely
            ).select(buffered.columns)
        )
        max_arrival = (
            batch_df.filter(is_timely)
            .agg(F.max(epoch_micros("received_at")))
            .first()[0]
        )
        watermark = (
            previous.watermark
            if max_arrival is None
            else max(previous.watermark, max_arrival - to_micros(ALLOWED_LATENESS))
        )
        current = _Progress(batch_df.sparkSession, output, batch_id, watermark)
        with cached(combined.distinct()) as trades, cached(
            aggregate(trades).filter(window_end > previous.watermark)
        ) as windows:
            run_concurrently(
                batch_df.sparkSession,
                lambda: write_batch(
                    windows.filter(window_end <= watermark),
                    f"{output}/{name}",
                    batch_id,
                ),
                lambda: write_batch(
                    batch_df.filter(F.isnotnull("trade_id") & ~is_timely),
                    f"{output}/untimely",
                    batch_id,
                ),
                lambda: current.write_open(
                    name, windows.filter(window_end > watermark)
                ),
                lambda: current.write_open(
                    "trades", trades.filter(traded_at > watermark - to_micros(length))
                ),
            )
        current.save()

    return inbox.start(
        inbox.read(spark, SCHEMAS["trades"]).writeStream.foreachBatch(process_batch),
        output,
        name,
    )


def _read_windows(
    spark: SparkSession, output: str, name: str, schema: str, finalized_only: bool
) -> DataFrame:
    progress = _Progress.load(spark, output)
    stored = read_table(spark, f"{output}/{name}", f"{schema}, batch_id bigint")
    finalized = stored.filter(F.col("batch_id") <= progress.batch_id).drop("batch_id")
    return (
        finalized
        if finalized_only
        else finalized.union(progress.read_open(name, schema))
    )


def start_trade_bars(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    length: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Append each finalized OHLCV bar to ``<output>/bars``."""

    def aggregate_bars(trades: DataFrame) -> DataFrame:
        grouped = trades.groupBy(
            "symbol", floor_time("traded_at", length).alias("bar_start")
        )
        return grouped.agg(
            *ohlcv_aggregates("price", "quantity", ["traded_at", "trade_id"])
        )

    return _start_window_aggregation(
        spark, inbox, output, "bars", aggregate_bars, "bar_start", length
    )


def read_trade_bars(
    spark: SparkSession, output: str, finalized_only: bool = False
) -> DataFrame:
    """Read the current bars. Open bars, which may still change, are included unless ``finalized_only`` is set."""
    return _read_windows(spark, output, "bars", BAR_SCHEMA, finalized_only)


def start_sector_turnover(
    spark: SparkSession,
    inbox: Inbox,
    listings: DataFrame,
    output: str,
    length: timedelta = timedelta(minutes=30),
    slide: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Append each sector's finalized sliding windows to ``<output>/turnover``. Unlisted symbols map to ``unknown``.

    Trades are pre-aggregated by symbol and time pane, so a hot symbol has only one row per pane in the listings join.
    """
    pane_length = timedelta(microseconds=math.gcd(to_micros(length), to_micros(slide)))

    def aggregate_turnover(trades: DataFrame) -> DataFrame:
        panes = trades.groupBy(
            "symbol", floor_time("traded_at", pane_length).alias("pane")
        ).agg(
            F.count("*").alias("n_trades"),
            F.sum("quantity").alias("volume"),
            F.sum(F.col("price") * F.col("quantity")).alias("turnover"),
        )
        enriched = panes.join(
            listings.select("symbol", "sector"), "symbol", "left"
        ).fillna({"sector": "unknown"})
        window_starts = F.array(
            *[
                floor_time("pane", slide) - i * slide
                for i in range(math.ceil(length / slide))
            ]
        )
        enriched = enriched.withColumn("window_start", F.explode(window_starts))
        enriched = enriched.filter(F.col("window_start") + length > F.col("pane"))
        sums = [F.sum(name).alias(name) for name in ("n_trades", "volume", "turnover")]
        return enriched.groupBy("sector", "window_start").agg(*sums)

    return _start_window_aggregation(
        spark, inbox, output, "turnover", aggregate_turnover, "window_start", length
    )


def read_sector_turnover(
    spark: SparkSession, output: str, finalized_only: bool = False
) -> DataFrame:
    """Read the current sector turnover windows. See :func:`read_trade_bars` for ``finalized_only``."""
    return _read_windows(spark, output, "turnover", TURNOVER_SCHEMA, finalized_only)
