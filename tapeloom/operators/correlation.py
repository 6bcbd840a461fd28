"""Per-series correlation statistics and top-k search for the most correlated series."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import correlation
from tapeloom.operators.joins import with_group_aggregates
from tapeloom.operators.ordering import top_rows
from tapeloom.operators.series import SeriesSpec
from tapeloom.workspace import materialize, repartition_by_keys

# Correlations that are equal when rounded to this many decimal places are treated as ties.
TIE_DECIMALS = 9
_SIGNS_PER_STEP = 4_000_000
_SYMBOLS_PER_STEP = 1_000


def series_correlations(df: DataFrame, series: SeriesSpec, x: str, y: str) -> DataFrame:
    """Compute covariance, Pearson, Spearman and Kendall correlations, and the autocorrelation of ``y`` per series.

    Expects ``x`` and ``y`` to be non-null in every row.
    """

    def average_rank(column: str) -> Column:
        window = Window.partitionBy(*series.by).orderBy(column)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    ranked_df = df.withColumn("_before", series.shift(y)).withColumns(
        {"_x": average_rank(x), "_y": average_rank(y)}
    )
    return ranked_df.groupBy(*series.by).agg(
        F.count("*").alias("n_pairs"),
        F.covar_samp(x, y).alias("covariance"),
        correlation(x, y).alias("pearson"),
        correlation("_x", "_y").alias("spearman"),
        F.arrow_udf(_kendall_taus, "double")(
            F.flatten(F.collect_list(F.array("_x", "_y")))
        ).alias("kendall"),
        correlation(y, "_before").alias("autocorrelation"),
    )


def _kendall_taus(interleaved_ranks: pa.Array) -> pa.Array:
    def compute_tau_b(ranks: np.ndarray) -> float | None:
        net_concordant = x_untied = y_untied = 0.0
        for batch in np.array_split(ranks, 1 + len(ranks) ** 2 // _SIGNS_PER_STEP):
            x_sign, y_sign = (
                np.sign(batch[:, col, None] - ranks[:, col]).ravel() for col in (0, 1)
            )
            net_concordant += float(x_sign @ y_sign)
            x_untied += float(x_sign @ x_sign)
            y_untied += float(y_sign @ y_sign)
        return (
            net_concordant / np.sqrt(x_untied * y_untied)
            if x_untied and y_untied
            else None
        )

    series_ranks = (
        ranks.values.to_numpy().astype(np.float32).reshape(-1, 2)
        for ranks in interleaved_ranks
    )
    return pa.array([compute_tau_b(ranks) for ranks in series_ranks], pa.float64())


def most_correlated(
    returns_df: DataFrame,
    groups_df: DataFrame,
    k: int,
    min_days: int,
    block_size: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` peers of each ``symbol`` within its ``group``, ranked by ``daily_return`` correlation.

    The search is exact, so it scores every pair in a group, but without materializing all pairs as rows. Each group
    is hash-partitioned into blocks of symbols with about ``block_size`` returns. Blocks should be as large as task
    memory allows, since each is replicated once per block in its group. A task scores a pair of blocks (a tile) by
    matrix multiplication and emits only the top ``k`` per symbol from each product.
    """
    history = F.sort_array(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "daily_return"))
    )
    df = (
        returns_df.groupBy("symbol")
        .agg(history.alias("history"))
        .filter(F.size("history") >= min_days)
    )
    df = materialize(
        df.join(groups_df, "symbol").select(
            "group", "symbol", "history.day", "history.daily_return"
        )
    )
    sized_df = with_group_aggregates(
        df, ["group"], {"n_blocks": F.ceil(F.sum(F.size("day")) / block_size)}
    )
    blocks_df = sized_df.withColumn("block", F.pmod(F.xxhash64("symbol"), "n_blocks"))
    replicated_df = blocks_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    tiles_df = replicated_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def score_tile(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [*_best_peers(tile.sort_by("symbol"), k, min_days)] or [pa.table({})]
        )

    schema = "symbol string, peer_symbol string, n_days bigint, correlation double, score double"
    tile_keys = ["group", "low", "high"]
    candidates_df = (
        repartition_by_keys(tiles_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(score_tile, schema)
    )
    return top_rows(
        candidates_df, ["symbol"], [F.desc("score"), "peer_symbol"], k, "peer_rank"
    ).drop("score")


def _best_peers(tile: pa.Table, k: int, min_days: int) -> Iterator[pa.Table]:
    """Yield top-``k`` candidates per symbol, pruning those below the ``k``-th best score of an earlier batch."""
    thresholds = np.full(len(tile), -np.inf)
    blocks = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    batches = [
        [
            rows[i : i + _SYMBOLS_PER_STEP]
            for i in range(0, len(rows), _SYMBOLS_PER_STEP)
        ]
        for rows in blocks
    ]

    is_diagonal_tile = tile["low"][0] == tile["high"][0]
    for left, right in (
        combinations_with_replacement(batches[0], 2)
        if is_diagonal_tile
        else product(*batches)
    ):
        day_counts, scores = _pairwise_pearson(
            *_align_on_common_days(tile.take(left), tile.take(right)), min_days
        )
        scores[left[:, None] == right] = np.nan
        directions = [
            (left, right, day_counts, scores),
            (right, left, day_counts.T, scores.T),
        ]
        for queries, peers, n_days, correlations in (
            directions[:1] if left is right else directions
        ):
            rounded = correlations.round(TIE_DECIMALS)
            top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
            top_scores = np.take_along_axis(rounded, top_indices, axis=1)
            if len(peers) >= k > 0:
                thresholds[queries] = np.fmax(thresholds[queries], top_scores[:, -1])
            row, rank = np.nonzero(top_scores >= thresholds[queries, None])
            column = top_indices[row, rank]
            symbols = {
                "symbol": tile["symbol"].take(queries[row]),
                "peer_symbol": tile["symbol"].take(peers[column]),
            }
            metrics = {
                "n_days": n_days.astype(np.int64),
                "correlation": correlations,
                "score": rounded,
            }
            yield pa.table(
                symbols
                | {name: matrix[row, column] for name, matrix in metrics.items()}
            )


def _align_on_common_days(left: pa.Table, right: pa.Table) -> Iterator[np.ndarray]:
    """Yield a symbol-by-day returns matrix for each table over their common days, with NaN for missing returns."""
    day_lists = [table["day"].combine_chunks() for table in (left, right)]
    common_days = np.intersect1d(
        *[days.flatten().unique().to_numpy() for days in day_lists]
    )
    for table, days in zip((left, right), day_lists, strict=True):
        columns = (
            pc.index_in(days.flatten(), pa.array(common_days)).fill_null(-1).to_numpy()
        )
        matrix = np.full((len(table), len(common_days) + 1), np.nan)
        matrix[days.value_parent_indices().to_numpy(), columns] = pc.list_flatten(
            table["daily_return"]
        ).to_numpy()
        yield matrix[:, :-1]


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise-complete observation count and Pearson correlation (or NaN) for each left/right row pair."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    with np.errstate(all="ignore"):
        sum_sq_x = x**2 @ has_y.T
        sum_sq_y = has_x @ (y**2).T
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlations = (x @ y.T - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    is_valid = (n >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlations[~is_valid] = np.nan
    # Near-constant series cause catastrophic cancellation above, so recompute those few pairs directly.
    for i, j in np.argwhere(
        is_valid & ((sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y))
    ):
        paired_values = np.array([left[i], right[j]])[:, has_x[i] * has_y[j] > 0]
        correlations[i, j] = (
            np.corrcoef(paired_values)[0, 1]
            if np.ptp(paired_values, axis=1).all()
            else np.nan
        )
    return n, correlations
