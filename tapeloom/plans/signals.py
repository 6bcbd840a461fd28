"""Trading signals and the model tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.ml.training_sets import next_day_table, same_day_table
from tapeloom.operators.signals import backtest, pooled_signals, symbol_signals
from tapeloom.plans.prices import daily_returns
from tapeloom.sources.bar_store import SignalStore
from tapeloom.sources.price_files import read_price_lines
from tapeloom.sources.store import read_table
from tapeloom.sources.tables import table_path
from tapeloom.workspace import new_scratch_path


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three signals, their 17 features and a label for returns above 2%, per symbol and day."""
    return symbol_signals(daily_returns(spark, data_dir))


def pooled_trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading signals with windows spanning all symbols in date order, as used by the daily buy list."""
    return pooled_signals(daily_returns(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's daily return from trading on the previous day's signal."""
    return backtest(trading_signals(spark, data_dir))


def scaled_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same-day model table: pooled features, min-max scaled and split 70/30 by row position."""
    return same_day_table(daily_returns(spark, data_dir)).rows


def next_day_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the leakage-free model table, writing it to ``<output>/rows`` and its scaler to ``<output>/scaler``."""
    output = output or new_scratch_path(spark, "training-set")
    table = next_day_table(daily_returns(spark, data_dir))
    dataset = table.rows.drop("next_date")
    dataset.write.parquet(f"{output}/rows")
    table.scaler.save(spark, f"{output}/scaler")
    return read_table(spark, f"{output}/rows", dataset.schema)


def incremental_signal_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a signal table from all earlier deliveries, then update it incrementally with the latest one.

    ``refreshed`` flags the rows that the latest delivery inserted or recomputed.
    """
    lines = read_price_lines(spark, table_path(data_dir, "price_lines"))
    delivery_date = F.substring("file_name", len("prices_") + 1, len("yyyyMMdd"))
    latest_date = lines.agg(F.max(delivery_date)).first()[0] or ""
    store = SignalStore(spark, output or new_scratch_path(spark, "signal-store"))
    store.apply(
        lines.filter(delivery_date < latest_date), delivery=f"before {latest_date}"
    )
    store.apply(lines.filter(delivery_date == latest_date), delivery=latest_date)
    return (
        store.signals.read()
        .withColumn("refreshed", F.col("delivery") == latest_date)
        .drop("delivery")
    )
