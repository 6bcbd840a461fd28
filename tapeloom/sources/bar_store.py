"""Storage for consolidated bars and the signals derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.operators.cleaning import latest_per_key
from tapeloom.operators.prices import (
    BAR_KEY,
    LINE_KEY,
    accepted,
    close_returns,
    parse_lines,
)
from tapeloom.operators.signals import (
    DEFAULT_SETTINGS,
    FEATURES,
    SignalSettings,
    symbol_signals,
)
from tapeloom.sources.store import MonthlyTable, PartitionKey, read_table
from tapeloom.sources.tables import SCHEMAS
from tapeloom.workspace import materialize

BAR_SCHEMA = f"{SCHEMAS['price_archive']}, file_name string, line_no bigint"
SIGNAL_SCHEMA = ", ".join(
    [
        "symbol string",
        "trade_date date",
        *(f"{name} double" for name in ("daily_return", *FEATURES)),
        "target int",
    ]
)


def bar_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the table holding the latest bar per symbol and day, with its source file and line number."""
    return MonthlyTable(spark, path, BAR_SCHEMA)


def upsert_bars(table: MonthlyTable, lines: DataFrame) -> list[PartitionKey]:
    """Upsert accepted lines into a bar table and return the affected partitions.

    The latest line per key is kept regardless of arrival order, so the upsert is idempotent.
    """
    partitions = table.parts_of(lines)
    table.rewrite(
        partitions,
        lambda existing_df: latest_per_key(
            existing_df.unionByName(lines), BAR_KEY, LINE_KEY
        ),
    )
    return partitions


@dataclass(frozen=True)
class SignalStore:
    """A signal table that is updated incrementally, one delivery at a time.

    ``path`` contains the ``bars``, ``signals`` and ``applied_files`` tables. Each signal row records the ``delivery``
    that last wrote it. Signals are partitioned by month and into ``n_buckets`` symbol buckets, so a historical
    correction rewrites the later months of its own bucket only. The bucket count is fixed once the store is created.
    """

    spark: SparkSession
    path: str
    settings: SignalSettings = DEFAULT_SETTINGS
    n_buckets: int = 8

    @property
    def signals(self) -> MonthlyTable:
        """The stored signal table."""
        return MonthlyTable(
            self.spark,
            f"{self.path}/signals",
            f"{SIGNAL_SCHEMA}, delivery string",
            self.n_buckets,
        )

    def applied_files(self) -> DataFrame:
        """Return the price files that have already been applied to the table."""
        return read_table(
            self.spark,
            f"{self.path}/applied_files",
            "file_name string, delivery string",
        )

    def apply(self, lines: DataFrame, delivery: str) -> None:
        """Ingest raw lines from files that have not been applied yet.

        Each symbol's signals are recomputed from its earliest new or corrected date; earlier rows are unchanged. Files
        are marked as applied last, and every preceding step is idempotent, so an interrupted run is safe to retry.
        """
        new_lines = lines.join(self.applied_files(), "file_name", "left_anti")
        updates_df = materialize(
            latest_per_key(accepted(parse_lines(new_lines)), BAR_KEY, LINE_KEY)
        )
        bars = bar_table(self.spark, f"{self.path}/bars")
        upsert_bars(bars, updates_df)

        changed_symbols = updates_df.groupBy("symbol").agg(
            F.min("trade_date").alias("since")
        )
        start_months = {
            bucket: month
            for month, bucket in reversed(self.signals.parts_of(updates_df))
        }
        is_stale = F.col("trade_date") >= F.col("since")

        def recompute_signals(existing_df: DataFrame) -> DataFrame:
            history = bars.read().join(changed_symbols, "symbol", "left_semi")
            returns = close_returns(history, bars.read().count())
            recomputed_df = symbol_signals(returns, self.settings).withColumn(
                "delivery", F.lit(delivery)
            )
            unchanged_df = existing_df.join(changed_symbols, "symbol", "left").filter(
                F.isnull("since") | ~is_stale
            )
            return unchanged_df.unionByName(
                recomputed_df.join(changed_symbols, "symbol").filter(is_stale)
            ).drop("since")

        months = [month for month, _ in bars.parts()]
        stale_partitions = [
            (month, bucket)
            for bucket, start in start_months.items()
            for month in months
            if month >= start
        ]
        self.signals.rewrite(stale_partitions, recompute_signals)
        new_files = new_lines.select(
            "file_name", F.lit(delivery).alias("delivery")
        ).distinct()
        new_files.write.mode("append").parquet(f"{self.path}/applied_files")
