"""Jobs that clean, store and summarise intraday trades."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import (
    first_by,
    last_by,
    sample_kurtosis,
    sample_skewness,
    standard_error,
    sum_or_zero,
)
from tapeloom.functions.numeric import is_positive
from tapeloom.functions.temporal import time_of_day, to_zone
from tapeloom.functions.vectors import normalize, project
from tapeloom.ml.decomposition import Patterns
from tapeloom.ml.empty import count_training_rows, empty_if_unfittable
from tapeloom.ml.encoding import Encoder
from tapeloom.ml.passes import CachedMatrix
from tapeloom.ml.projections import (
    additive_chi_square_features,
    skewed_chi_square_features,
)
from tapeloom.operators import quantiles
from tapeloom.operators.cleaning import nans_to_nulls, apply_sql_rules
from tapeloom.operators.joins import (
    compare_sets,
    merge_all,
    stack,
    with_group_aggregates,
    with_membership,
)
from tapeloom.operators.ordering import with_codes, with_positions
from tapeloom.operators.resample import trade_bars
from tapeloom.operators.sampling import stratified_sample, weighted_sample
from tapeloom.operators.statistics import crosstab
from tapeloom.operators.ticks import (
    KeyWidths,
    bucket_width,
    with_time_decayed_mean,
    with_trailing_aggregates,
)
from tapeloom.sources.store import read_table, replace_partitions
from tapeloom.sources.tables import load_distinct_trades, load, valid_trades
from tapeloom.workspace import (
    map_concurrently,
    materialize,
    write_small_table,
    new_scratch_path,
    create_local_dataframe,
)

EXCHANGE_ZONE = "America/New_York"
SESSION_OPEN = timedelta(hours=9, minutes=30)
SESSION_CLOSE = timedelta(hours=16)
STORE_FORMATS = ("parquet", "orc")

SCREEN_FILTERS = (
    "price > 0 AND price < double('infinity')",
    "side IS DISTINCT FROM 'cross'",
    "array_contains(conditions, 'cancelled') IS NOT TRUE",
)
SCREEN_COLUMNS = {
    "venue": "coalesce(venue, 'unknown')",
    "side_sign": "CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END",
    "capped_quantity": "if(quantity > 0, least(quantity, 10000), NULL)",
    "notional": "if(quantity > 0, price * quantity, NULL)",
    "is_block": "(notional >= 200000) IS TRUE",
}


def compute_trade_bucket_widths(spark: SparkSession, data_dir: str) -> KeyWidths:
    """Compute a time bucket width per symbol so that each bucket's trades fit in one task."""
    return bucket_width(load(spark, data_dir, "trades"), ["symbol"], "traded_at")


def trade_screening(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[str] = SCREEN_FILTERS,
    derived: Mapping[str, str] = SCREEN_COLUMNS,
) -> DataFrame:
    """Filter, enrich and deduplicate trades. Rules are Spark SQL strings, so they can be defined in configuration."""
    screened = apply_sql_rules(load(spark, data_dir, "trades"), filters, derived)
    return screened.select("trade_id", "symbol", "price", *derived).distinct()


def store_trades(trades: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write trades partitioned by date and venue, overwriting only those partitions, and return the stored table."""
    venue = F.coalesce(F.nullif("venue", F.lit("")), F.lit("unknown"))
    df = trades.withColumns({"trade_date": F.to_date("traded_at"), "venue": venue})
    replace_partitions(df, path, ["trade_date", "venue"], file_format)
    return read_table(trades.sparkSession, path, df.schema, file_format)


def partitioned_trade_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated trades as Parquet and ORC, and return control totals for each stored table."""
    output, trades = (
        output or new_scratch_path(spark, "trade-store"),
        load(spark, data_dir, "trades").distinct(),
    )
    tables = map_concurrently(
        spark, lambda fmt: store_trades(trades, f"{output}/{fmt}", fmt), STORE_FORMATS
    )
    return (
        stack(dict(zip(STORE_FORMATS, tables, strict=True)), "file_format")
        .groupBy("file_format", "trade_date", "venue")
        .agg(
            F.count("*").alias("n_trades"),
            sum_or_zero("quantity").alias("total_quantity"),
            F.min("traded_at").alias("first_at"),
            F.max("traded_at").alias("last_at"),
            sum_or_zero(F.array_size("conditions")).alias("n_conditions"),
        )
    )


def approx_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and price quantiles per day and venue using fixed-size, mergeable sketches."""
    trades = load(spark, data_dir, "trades").filter(is_positive("price"))
    keys = [
        F.to_date("traded_at").alias("trade_date"),
        F.coalesce("venue", F.lit("unknown")).alias("venue"),
    ]
    percentiles = F.percentile_approx("price", [0.5, 0.99], accuracy=2_000)
    return trades.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("symbol"), 14)).alias(
            "approx_symbols"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("trade_id", 14)).alias("approx_trades"),
        percentiles[0].alias("price_p50"),
        percentiles[1].alias("price_p99"),
    )


def stratified_trade_sample(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, randomly ordered sample of trades, stratified by symbol (10% by default)."""
    sample = stratified_sample(
        load_distinct_trades(spark, data_dir, "symbol"),
        ["symbol"],
        ["trade_id"],
        share,
        seed,
    )
    return sample.select("symbol", "draw_no", "stratum_size", "trade_id")


def trade_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample each day's trades for audit, without replacement and weighted by notional value."""
    trades = valid_trades(spark, data_dir, "symbol", "traded_at", "price", "quantity")
    notional = (F.col("price") * F.col("quantity")).alias("notional")
    with_notional = trades.select(
        F.to_date("traded_at").alias("trade_date"), "trade_id", "symbol", notional
    )
    return weighted_sample(
        with_notional, ["trade_date"], ["trade_id"], "notional", size, seed
    )


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by symbol, exchange date and session, with volume in the first and last 30 minutes traded."""
    trades = valid_trades(spark, data_dir, "symbol", "traded_at", "quantity")
    local_ts = F.col("local")
    local_time = time_of_day("local")
    session = (
        F.when(local_time < SESSION_OPEN, "pre")
        .when(local_time <= SESSION_CLOSE, "regular")
        .otherwise("post")
    )
    session_trades = trades.withColumn("local", to_zone("traded_at", EXCHANGE_ZONE))
    session_trades = session_trades.withColumns(
        {"local_date": F.to_date(local_ts), "session": session}
    )
    keys = ["symbol", "local_date", "session"]
    half_hour = timedelta(minutes=30)
    with_bounds = with_group_aggregates(
        session_trades, keys, {"first": F.min(local_ts), "last": F.max(local_ts)}
    )
    return with_bounds.groupBy(*keys).agg(
        F.count("*").alias("n_trades"),
        F.sum("quantity").alias("volume"),
        F.min(local_ts).alias("first_local"),
        F.sum(F.when(local_ts - F.col("first") < half_hour, F.col("quantity"))).alias(
            "opening_volume"
        ),
        F.sum(F.when(F.col("last") - local_ts < half_hour, F.col("quantity"))).alias(
            "closing_volume"
        ),
    )


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trades to hourly bars, including empty hours between each day's first and last trade."""
    return trade_bars(
        valid_trades(spark, data_dir, "symbol", "traded_at", "price", "quantity"),
        timedelta(hours=1),
    )


def trailing_trade_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol trailing 5-minute aggregates and a decayed mean price (30-minute half-life) at each trade."""
    trades = valid_trades(spark, data_dir, "symbol", "traded_at", "price", "quantity")
    window_args = (
        ["symbol"],
        "traded_at",
        "trade_id",
        compute_trade_bucket_widths(spark, data_dir),
    )
    aggregates = {
        "n_trades_5m": (F.sum, F.lit(1)),
        "volume_5m": (F.sum, "quantity"),
        "turnover": (F.sum, F.col("price") * F.col("quantity")),
        "high_5m": (F.max, "price"),
    }
    windowed = with_trailing_aggregates(
        trades, *window_args, timedelta(minutes=5), aggregates
    )
    result = with_time_decayed_mean(
        windowed,
        *window_args,
        "price",
        timedelta(minutes=30),
        "decayed_px",
        history=trades,
    )
    vwap = (F.col("turnover") / F.col("volume_5m")).alias("vwap_5m")
    return result.select(
        "trade_id", "n_trades_5m", "volume_5m", vwap, "high_5m", "decayed_px"
    )


def trade_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, price moments, first and last side, highest-priced trade and modal size per symbol and venue."""
    keys = ["symbol", "venue"]
    time_order = ["traded_at", "trade_id"]
    trades = valid_trades(
        spark, data_dir, *keys, "traded_at", "price", "quantity", "side"
    )
    trades = trades.filter(F.isnotnull("symbol") & F.isnotnull("venue"))
    summary = trades.groupBy(*keys).agg(
        F.count("*").alias("n_trades"),
        F.sum("quantity").alias("volume"),
        F.avg("price").alias("mean_px"),
        F.stddev_samp("price").alias("std_px"),
        standard_error("price").alias("sem_px"),
        sample_skewness("price").alias("skew_px"),
        sample_kurtosis("price").alias("kurt_px"),
        first_by("side", time_order).alias("first_side"),
        last_by("side", time_order).alias("last_side"),
        first_by("trade_id", [-F.col("price"), *time_order]).alias("peak_trade_id"),
    )
    with_mean = with_group_aggregates(trades, keys, {"mean_px": F.avg("price")})
    by_size = with_mean.groupBy(*keys, F.col("quantity").alias("value")).agg(
        F.count("*").alias("n_equal"),
        F.sum(F.abs(F.col("price") - F.col("mean_px"))).alias("gaps"),
    )
    size_stats = by_size.groupBy(*keys).agg(
        (F.sum("gaps") / F.sum("n_equal")).alias("mad_px"),
        F.count("*").alias("n_sizes"),
        quantiles.mode().alias("usual_size"),
    )
    price_cols = ["mean_px", "std_px", "sem_px", "mad_px", "skew_px", "kurt_px"]
    return summary.join(size_stats, keys).select(
        *keys,
        "n_trades",
        "volume",
        *price_cols,
        "first_side",
        "last_side",
        "peak_trade_id",
        "n_sizes",
        "usual_size",
    )


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles and robust averages of each symbol's trade prices."""
    price_counts = quantiles.value_counts(
        valid_trades(spark, data_dir, "symbol", "price"), "price", ["symbol"]
    )
    interpolation_methods = ("linear", "lower", "higher", "midpoint", "nearest")
    return price_counts.groupBy("symbol").agg(
        F.sum("n_equal").alias("n_trades"),
        quantiles.quantile(0.5).alias("median_px"),
        *[
            quantiles.quantile(0.75, method).alias(f"p75_{method}")
            for method in interpolation_methods
        ],
        quantiles.trimmed_mean(0.2).alias("trimmed_mean"),
        quantiles.geometric_mean().alias("geometric_mean"),
        quantiles.harmonic_mean().alias("harmonic_mean"),
        quantiles.harrell_davis(0.5).alias("hd_median"),
    )


def venue_side_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate trades by venue and side, with totals and a test of independence."""
    table = crosstab(
        load_distinct_trades(spark, data_dir, "venue", "side"), "venue", "side"
    )
    return table.withColumnsRenamed({"n": "n_trades", "row_share": "venue_share"})


def sector_activity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trade, post and loan totals by sector and tier. Unlisted symbols are grouped under null keys."""
    keys = ["sector", "tier"]
    listings = load(spark, data_dir, "listings")
    n_rows = F.count("*")
    turnover = F.sum(F.col("price") * F.col("quantity")).alias("turnover")
    trades = valid_trades(spark, data_dir, "symbol", "price", "quantity")
    symbol_totals = [
        trades.groupBy("symbol").agg(n_rows.alias("n_trades"), turnover),
        load(spark, data_dir, "board_posts")
        .groupBy("symbol")
        .agg(n_rows.alias("n_posts")),
        load(spark, data_dir, "margin_loans")
        .groupBy("symbol")
        .agg(n_rows.alias("n_loans")),
    ]

    def aggregate_by_sector(totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in totals.columns[1:]]
        return totals.join(listings, "symbol", "left").groupBy(*keys).agg(*sums)

    return merge_all(map(aggregate_by_sector, symbol_totals), keys)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol and date appears in trades, quotes or both, and whether the symbol is listed."""
    trade_keys, quote_keys = (
        load(spark, data_dir, table).select(
            "symbol", F.to_date(time_col).alias("trade_date")
        )
        for table, time_col in (("trades", "traded_at"), ("book_quotes", "quoted_at"))
    )
    coverage = (
        F.when(~F.col("in_right"), "trades_only")
        .when(~F.col("in_left"), "quotes_only")
        .otherwise("both")
    )
    symbol_dates = compare_sets(trade_keys, quote_keys).select(
        *trade_keys.columns, coverage.alias("coverage")
    )
    return with_membership(
        symbol_dates, load(spark, data_dir, "listings"), ["symbol"], "is_listed"
    )


def market_event_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union trades and quotes into one event log, with a global sequence number and an integer code per symbol."""
    trades = load_distinct_trades(spark, data_dir, "traded_at", "symbol", "price")
    quotes = load(spark, data_dir, "book_quotes").select(
        "quote_id", "quoted_at", "symbol", "bid_px", "ask_px"
    )
    sources = {"trade": trades, "quote": quotes}
    events = stack(
        {
            kind: df.toDF("event_id", "event_at", *df.columns[2:])
            for kind, df in sources.items()
        },
        "kind",
    )
    order_by = ["event_at", "symbol", F.desc_nulls_last("price"), "kind", "event_id"]
    symbols = (
        load(spark, data_dir, "trades").select("symbol").union(quotes.select("symbol"))
    )
    event_log = with_codes(
        with_positions(nans_to_nulls(events), order_by, name="tape_no"),
        ["symbol"],
        "symbol_code",
        symbols,
    )
    return event_log.select(
        "kind",
        "event_id",
        "tape_no",
        "event_at",
        "symbol",
        "symbol_code",
        "price",
        "bid_px",
        "ask_px",
    )


@empty_if_unfittable(
    "symbol string, shares array<double>, weights array<double>, fitted array<double>"
)
def intraday_activity_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 3
) -> DataFrame:
    """Decompose each symbol's trade distribution by UTC hour into a weighted sum of ``count`` intraday patterns.

    The fitted patterns are written to ``<output>/patterns``.
    """
    trades = load_distinct_trades(spark, data_dir, "symbol", "traded_at").select(
        "symbol", F.hour("traded_at").alias("hour")
    )
    hourly_shares = F.array(
        *[F.count_if(F.col("hour") == hour) / F.count("*") for hour in range(24)]
    )
    profiles = materialize(trades.groupBy("symbol").agg(hourly_shares.alias("shares")))
    with CachedMatrix(profiles, "shares") as matrix:
        model = Patterns.fit(matrix, count)
    patterns = create_local_dataframe(
        spark,
        enumerate(model.patterns.tolist()),
        "pattern_no int, shares array<double>",
    )
    write_small_table(
        patterns, f"{output or new_scratch_path(spark, 'activity')}/patterns"
    )
    with_weights = profiles.withColumn("weights", model.weights("shares"))
    return with_weights.withColumn("fitted", project("weights", model.patterns.T))


@empty_if_unfittable(
    "symbol string, trade_date date, shares array<double>, additive array<double>, skewed array<double>"
)
def venue_mix_features(
    spark: SparkSession, data_dir: str, n_skewed: int = 64
) -> DataFrame:
    """Compute each symbol's daily ``shares`` of volume by venue, with kernel approximation features for linear models.

    Venues are in sorted order. Dot products of ``additive`` and of ``skewed`` approximate the two chi-square kernels.
    """
    trades = valid_trades(
        spark, data_dir, "symbol", "traded_at", "venue", "quantity"
    ).dropna(subset="venue")
    venue_volumes = trades.groupBy(
        "symbol", F.to_date("traded_at").alias("trade_date"), "venue"
    )
    venue_volumes = venue_volumes.agg(
        F.sum(F.col("quantity").cast("double")).alias("volume")
    )
    volume_map = F.map_from_entries(F.collect_list(F.struct("venue", "volume")))
    daily_mix = materialize(
        venue_volumes.groupBy("symbol", "trade_date").agg(volume_map.alias("mix"))
    )
    count_training_rows(daily_mix)
    encoder = Encoder.fit(daily_mix, ["mix"])
    return daily_mix.select(
        "symbol", "trade_date", normalize(encoder.map_values("mix"), 1).alias("shares")
    ).withColumns(
        {
            "additive": additive_chi_square_features("shares"),
            "skewed": skewed_chi_square_features(
                "shares", len(encoder.levels["mix"]), n_skewed
            ),
        }
    )
