"""Read and write the fixed-width daily bar feed: 52 characters per line, with prices in ten-thousandths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import clip, finite
from tapeloom.sources.text_files import (
    FixedField,
    fits_layout,
    read_fixed_width,
    write_fixed_width,
)

LAYOUT = (
    FixedField("symbol", 12),
    FixedField("day", 8),
    FixedField("close", 16, right_aligned=True),
    FixedField("volume", 16, right_aligned=True),
)
PRICE_UNITS = 10_000
DATE_FORMAT = "yyyyMMdd"


def write_bar_feed(bars: DataFrame, path: str) -> None:
    """Write bars to the feed, skipping rows with an oversized field or a symbol that is not visible ASCII."""
    scaled_close = clip(F.rint(finite("close_px") * PRICE_UNITS), -1e18, 1e18).cast(
        "long"
    )
    formatted_df = bars.filter(F.col("symbol").rlike(r"\A[!-~]*\z")).select(
        "symbol",
        F.date_format("trade_date", DATE_FORMAT).alias("day"),
        scaled_close.cast("string").alias("close"),
        F.col("volume").cast("string"),
    )
    write_fixed_width(formatted_df.filter(fits_layout(LAYOUT)), path, LAYOUT)


def read_bar_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed as ``symbol``, ``trade_date``, ``close_px`` and ``volume``."""
    return read_fixed_width(spark, path, LAYOUT).select(
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.to_date("day", DATE_FORMAT).alias("trade_date"),
        (F.col("close").cast("long") / PRICE_UNITS).alias("close_px"),
        F.col("volume").cast("long"),
    )
