"""Check that every report expressible in SQL matches its reference query on normal, corrupted and empty tables."""

import pytest

from tapeloom.plans import (
    calls,
    factor_preparation,
    history,
    listings,
    market,
    peers,
    picks,
    posts,
    prices,
    quotes,
    signals,
    tape,
)
from tapeloom.plans.sql import load_sql
from tests.support import assert_same_rows, run_sql

REPORTS = [
    calls.desk_calls_wide,
    calls.desk_vote,
    calls.ordered_target_merge,
    calls.call_classification_report,
    calls.call_threshold_curves,
    calls.call_ranking_quality,
    calls.call_calibration,
    calls.target_price_errors,
    factor_preparation.factor_profile,
    factor_preparation.sector_relative_factors,
    factor_preparation.factor_scaling,
    factor_preparation.simple_imputation,
    factor_preparation.neighbour_imputation,
    factor_preparation.validation_folds,
    history.calendar_gap_fill,
    history.bar_arithmetic,
    history.running_performance,
    history.rolling_price_statistics,
    history.robust_price_trends,
    history.index_correlations,
    history.moving_index_comovement,
    listings.listing_cleanup,
    listings.listing_encoding,
    listings.listing_text_export,
    listings.ownership_laplacian,
    market.index_outperformers,
    market.daily_top_movers,
    market.most_correlated_symbols,
    market.return_density,
    market.sector_volume_pivot,
    peers.nearest_peers,
    peers.neighbour_style_vote,
    peers.local_outlier_factors,
    picks.picks_digest,
    posts.post_mentions,
    posts.post_time_parsing,
    posts.post_tfidf,
    posts.post_topic_classifier,
    prices.price_file_ingest,
    prices.price_archive_upsert,
    prices.daily_returns,
    prices.archive_differences,
    prices.weekly_bars,
    prices.feed_cadence,
    quotes.trade_quote_asof,
    quotes.time_weighted_spread,
    quotes.quote_sides_long,
    quotes.trades_in_halts,
    quotes.overlapping_halts,
    signals.trading_signals,
    signals.pooled_trading_signals,
    signals.signal_backtest,
    signals.scaled_model_input,
    signals.next_day_training_set,
    signals.incremental_signal_refresh,
    tape.trade_screening,
    tape.partitioned_trade_store,
    tape.session_activity,
    tape.hourly_bars,
    tape.trailing_trade_window,
    tape.trade_statistics,
    tape.sector_activity_join,
    tape.symbol_coverage,
    tape.market_event_tape,
    market.latest_bars,
    peers.factor_crowding,
    quotes.halt_spells,
    quotes.realised_volatility,
]


@pytest.mark.parametrize("folder", ["small", "damaged", "empty"])
@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, request, report, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        report(spark, data_dir), run_sql(data_dir, load_sql(report.__name__))
    )
