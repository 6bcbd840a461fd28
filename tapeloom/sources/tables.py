"""Schemas and loaders for the market tables, each a ``<table>.parquet`` file or directory. Timestamps are in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import is_positive

SCHEMAS = {
    # Every line of the end-of-day CSV files, split but not parsed.
    "price_lines": (
        "file_name string, line_no bigint, symbol string, date_text string, open_text string, high_text string, "
        "low_text string, close_text string, volume_text string"
    ),
    # Stored daily bars, one per symbol and day.
    "price_archive": (
        "symbol string, trade_date date, open_px double, high_px double, low_px double, close_px double, volume bigint"
    ),
    # One row per trading day.
    "market_days": "trade_date date, index_close double",
    # One row per security.
    "listings": "symbol string, company_name string, sector string, tier string, tags array<string>, fact_sheet string",
    # Intraday trades. Rows with the same ID are duplicates of a replayed trade.
    "trades": (
        "trade_id bigint, symbol string, traded_at timestamp_ntz, received_at timestamp_ntz, price double, "
        "quantity bigint, venue string, side string, conditions array<string>"
    ),
    # Best bids and offers.
    "book_quotes": (
        "quote_id bigint, symbol string, quoted_at timestamp_ntz, bid_px double, bid_qty bigint, ask_px double, "
        "ask_qty bigint"
    ),
    # Trading halts. A null ends_at means the halt was never lifted.
    "halt_periods": "halt_id bigint, symbol string, starts_at timestamp_ntz, ends_at timestamp_ntz, reason string",
    # External analyst forecasts. Revisions have a higher ID.
    "analyst_calls": "call_id bigint, desk string, symbol string, trade_date date, prob_up double, target_px double",
    # Month-end company factors, risk exposures and labels.
    "factor_snapshots": (
        "snapshot_id bigint, symbol string, as_of date, f_value double, f_growth double, f_quality double, "
        "f_momentum double, f_size double, f_leverage double, exposures array<double>, rating string, style string, "
        "next_return double, beat_index int, upgrades int"
    ),
    # Message-board posts.
    "board_posts": "post_id bigint, symbol string, posted_text string, topic string, body string, meta_json string",
    # Loans secured by shares, with the lender's monthly cash flows to date.
    "margin_loans": (
        "loan_id bigint, symbol string, principal double, monthly_rate double, n_months int, pay_early boolean, "
        "quoted_payment double, cash_flows array<double>"
    ),
    # Shareholdings of one company in another.
    "ownership_links": "holder_symbol string, held_symbol string, stake double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_valid_trade() -> Column:
    """Return a predicate matching trades with a finite positive price and a positive quantity."""
    return is_positive("price") & (F.col("quantity") > 0)


def load_distinct_trades(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load deduplicated trades. Only ``trade_id`` and ``columns`` are read and shuffled."""
    return load(spark, data_dir, "trades").select("trade_id", *columns).distinct()


def valid_trades(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load trades with a valid price and quantity, deduplicated as in :func:`load_distinct_trades`."""
    return (
        load(spark, data_dir, "trades")
        .filter(is_valid_trade())
        .select("trade_id", *columns)
        .distinct()
    )
