"""Exponentially weighted moving (EWM) means, variances and correlations, implemented with window sums.

A running sum of ``x * 2^(t / half_life)`` would overflow after about a thousand half-lives. To avoid this, each series
is partitioned into blocks of a few hundred half-lives, with exponents relative to the block's end. Each row then adds
the decayed totals of all preceding blocks whose weights have not underflowed to zero. Block lengths are powers of two,
so the blocks of different half-lives nest and all windows share one sort.

Variances and covariances use Welford's updates rather than differences of raw moments, so they remain numerically
stable for near-constant series.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import safe_divide
from tapeloom.operators.series import SeriesSpec
from tapeloom.workspace import with_columns_no_pushdown

HALF_LIVES_PER_BLOCK = 200
_MAX_HALF_LIVES_PER_BLOCK = 820

# A double-precision weight underflows to zero after this many half-lives.
_HALF_LIVES_TO_ZERO = 1075

# Maps each output column name to a (value expression, half-life) pair.
Terms = Mapping[str, tuple[Column, float]]


@dataclass(frozen=True)
class EwmStatistic:
    """An exponentially weighted statistic of column ``x``, or of ``x`` and ``y`` over rows where both are non-null."""

    statistic: Literal["mean", "var", "std", "cov", "corr"]
    half_life: float
    x: str
    y: str | None = None
    biased: bool = False


def half_life_of(
    *,
    alpha: float | None = None,
    span: float | None = None,
    centre_of_mass: float | None = None,
) -> float:
    """Convert a smoothing factor, span or centre of mass to the equivalent half-life."""
    if [alpha, span, centre_of_mass].count(None) != 2:
        raise ValueError("give exactly one of alpha, span and centre_of_mass")
    if alpha is None:
        alpha = 1 / (1 + centre_of_mass) if span is None else 2 / (span + 1)
    if not 0 < alpha < 1:
        raise ValueError("the smoothing factor must lie strictly between 0 and 1")
    return -1 / math.log2(1 - alpha)


def with_ewm_statistics(
    df: DataFrame,
    series: SeriesSpec,
    statistics: Mapping[str, EwmStatistic],
    clock: Column | None = None,
    recursive: bool = False,
    min_periods: int = 1,
) -> DataFrame:
    """Add exponentially weighted statistics over all rows up to and including the current row.

    Half-lives are measured in ticks of ``clock``. The default is the row number, so null rows still decay earlier
    weights. Pass a running non-null count to ignore nulls, or a time column to decay by elapsed time. Statistics are
    forward-filled across null rows, regardless of gap length.

    With ``recursive``, the first value seeds the mean as if it had an infinite history. A value ``g`` ticks after the
    previous one updates the mean ``m`` to ``(d^g * m + (1 - d) * x) / (d^g + 1 - d)``, where ``d`` is the decay per
    tick.
    """
    moment_keys = dict.fromkeys(
        (spec.x, spec.y or spec.x, spec.half_life) for spec in statistics.values()
    )
    builders = {key: _Moments(f"_ew{i}", *key) for i, key in enumerate(moment_keys)}
    helper_cols = {"_tick": series.row_number() if clock is None else clock}
    results = {}
    for name, spec in statistics.items():
        builder = builders[spec.x, spec.y or spec.x, spec.half_life]
        result = builder.statistic(spec)
        if min_periods > 1:
            helper_cols[f"{builder.name}_seen"] = builder.rows_seen(series)
            result = F.when(F.col(f"{builder.name}_seen") >= min_periods, result)
        results[name] = F.when(builder.is_known, F.struct(result.alias("value")))

    sums_df = df.withColumns(helper_cols)
    tick = F.col("_tick")
    if recursive:
        for b in builders.values():
            weight, decay_ticks = b.recursive_step(series, tick)
            sums_df = sums_df.withColumns({b.name: weight, "_ageing": decay_ticks})
            sums_df = with_decayed_sums(
                sums_df,
                series,
                series.cumulative(F.sum, "_ageing"),
                b.levels,
                b.spreads,
            )
    else:
        mean_terms = {
            name: term for b in builders.values() for name, term in b.levels.items()
        }
        covariance_terms = {
            name: term for b in builders.values() for name, term in b.spreads.items()
        }
        weights = {b.name: b.is_known.cast("double") for b in builders.values()}
        sums_df = with_decayed_sums(
            sums_df.withColumns(weights), series, tick, mean_terms, covariance_terms
        )
    filled_cols = [series.forward_fill(name)["value"].alias(name) for name in results]
    return with_columns_no_pushdown(sums_df, results).select(*df.columns, *filled_cols)


class _Moments:
    """Builds the decayed-sum terms required for the statistics of one column pair at one half-life."""

    def __init__(self, name: str, x: str, y: str, half_life: float):
        self.name = name
        self.x = x
        self.y = y
        self.half_life = half_life
        self.is_known = F.col(x).isNotNull() & F.col(y).isNotNull()
        self.own_weight = F.col(name)
        self.past_weight = F.col(f"{name}_weight")
        self.weight = self.past_weight + self.own_weight
        self.levels = {f"{name}_weight": (self.own_weight, half_life)}
        self.levels |= {
            f"{name}_sum_{col}": (self.own_weight * F.col(col), half_life)
            for col in (x, y)
        }
        self.spreads: dict[str, tuple[Column, float]] = {}

    def rows_seen(self, series: SeriesSpec) -> Column:
        return F.count_if(self.is_known).over(series.expanding().window)

    def recursive_step(self, series: SeriesSpec, tick: Column) -> tuple[Column, Column]:
        """Return the row's weight in the recursive mean and the ticks needed to decay prior rows to ``1 - weight``."""
        gap = (
            tick
            - F.last(F.when(self.is_known, tick), ignorenulls=True).over(series.earlier)
        ).cast("double")
        alpha = -math.expm1(-math.log(2) / self.half_life)
        total_weight = _decay(gap, self.half_life) + alpha
        weight = F.coalesce(alpha / total_weight, F.lit(1.0))
        decay_ticks = gap + self.half_life * F.log2(total_weight)
        return _or_zero(F.when(self.is_known, weight)), _or_zero(
            F.when(self.is_known, decay_ticks)
        )

    def statistic(self, spec: EwmStatistic) -> Column:
        if spec.statistic == "mean":
            return F.try_divide(
                self._through_now(f"{self.name}_sum_{self.x}", self.levels), self.weight
            )
        comoment = self._product(self.x, self.y)
        if spec.statistic == "corr":
            return F.try_divide(
                comoment,
                F.sqrt(self._product(self.x, self.x) * self._product(self.y, self.y)),
            )
        if spec.biased:
            covariance = F.try_divide(comoment, self.weight)
        else:
            # Accumulate the weight of all distinct row pairs directly to avoid the subtraction in (sum w)^2 - sum(w^2).
            pair_weight_col = f"{self.name}_pairs"
            self.spreads[pair_weight_col] = (
                2 * self.own_weight * self.past_weight,
                self.half_life / 2,
            )
            covariance = F.try_divide(
                comoment * self.weight, self._through_now(pair_weight_col, self.spreads)
            )
        return F.sqrt(covariance) if spec.statistic == "std" else covariance

    def _product(self, x: str, y: str) -> Column:
        """Register and return the co-moment: the weighted sum of products of deviations from the means."""
        name = f"{self.name}_product_{x}_{y}"
        dx, dy = (
            F.col(col) - F.try_divide(f"{self.name}_sum_{col}", self.past_weight)
            for col in (x, y)
        )
        self.spreads[name] = (
            dx * dy * safe_divide(self.own_weight * self.past_weight, self.weight),
            self.half_life,
        )
        return self._through_now(name, self.spreads)

    @staticmethod
    def _through_now(name: str, terms: Terms) -> Column:
        return F.col(name) + _or_zero(terms[name][0])


def with_decayed_sums(
    df: DataFrame, series: SeriesSpec, clock: Column, *passes: Terms
) -> DataFrame:
    """Add the exponentially decayed sum of each term over all preceding rows, excluding the current row.

    Terms in a later pass may reference sums from an earlier pass. ``clock`` must be non-decreasing within a series.
    """
    blocks = _Blocks(
        series, {half_life for terms in passes for _, half_life in terms.values()}
    )
    sums_df = blocks.label(df.withColumn("_clock", clock.cast("double")))
    for terms in filter(None, passes):
        sums_df = blocks.add_earlier_blocks(blocks.sum_within(sums_df, terms), terms)
    return sums_df.select(*df.columns, *[name for terms in passes for name in terms])


class _Blocks:
    """Partitions a series into nested blocks by half-life and computes decayed sums within, then across, blocks."""

    def __init__(self, series: SeriesSpec, half_lives: Iterable[float]):
        self.lengths = _block_lengths(half_lives)
        lengths_desc = sorted(set(self.lengths.values()), reverse=True)
        self.block_of = {
            half_life: f"_block{lengths_desc.index(size)}"
            for half_life, size in self.lengths.items()
        }
        self.scale_of = {
            half_life: f"_scale{i}" for i, half_life in enumerate(self.lengths)
        }
        # All windows share one sort order and differ only in how it is split into partition and order columns.
        block_cols = list(dict.fromkeys(self.block_of.values()))
        self.whole_series = SeriesSpec(series.by, [*block_cols, *series.order_by])
        self.within = {
            block: SeriesSpec(
                [*series.by, *block_cols[:depth]],
                [*block_cols[depth:], *series.order_by],
            )
            for depth, block in enumerate(block_cols, 1)
        }

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's block IDs and, per half-life, the decay factor from the row to the end of its block."""
        block_ids = {
            block: f"floor(_clock / {self.lengths[h]!r}D)"
            for h, block in self.block_of.items()
        }
        scales = {
            scale: _decay_sql(f"{self._end(h)} - _clock", h)
            for h, scale in self.scale_of.items()
        }
        return df.withColumns(_parsed(block_ids)).withColumns(_parsed(scales))

    def sum_within(self, df: DataFrame, terms: Terms) -> DataFrame:
        """Sum each term over the preceding rows of the same block, decayed to the end of that block."""
        scaled_terms, sums = {}, {}
        for block, half_lives in self._by_block(terms).items():
            preceding_window = self.within[block].earlier
            for name, half_life in half_lives.items():
                scaled_terms[f"{name}_own"] = _or_zero(terms[name][0]) * F.col(
                    self.scale_of[half_life]
                )
                sums[name] = _or_zero(F.sum(f"{name}_own").over(preceding_window))
            sums[f"{block}_ends"] = self.within[block].shift(block, -1).isNull()
        return df.withColumns(scaled_terms).withColumns(sums)

    def add_earlier_blocks(self, df: DataFrame, terms: Terms) -> DataFrame:
        """Add the totals from the last row of each preceding block, and rescale all sums to the current row's time.

        The sums are built as SQL strings because the Column API would need separate JVM calls for each of roughly a
        thousand expression nodes.
        """
        summaries = {}
        lag_cols = {}
        totals = {}
        series_window = self.whole_series.window
        for block, half_lives in self._by_block(terms).items():
            max_half_life = max(half_lives.values())
            sums = ", ".join(
                f"`{name}` + `{name}_own` AS `{name}`" for name in half_lives
            )
            summaries[f"{block}_summary"] = (
                f"if({block}_ends, struct({self._end(max_half_life)} AS _end, {sums}), NULL)"
            )
            offsets = range(
                1,
                math.ceil(
                    _HALF_LIVES_TO_ZERO * max_half_life / self.lengths[max_half_life]
                )
                + 1,
            )
            lags = {
                f"{block}_back{offset}": f"lag({block}_summary, {offset}) IGNORE NULLS"
                for offset in offsets
            }
            lag_cols |= {
                lag: summary.over(series_window)
                for lag, summary in _parsed(lags).items()
            }
            for name, half_life in half_lives.items():
                decayed = (
                    f"{lag}.`{name}` * " + _decay_sql(f"_clock - {lag}._end", half_life)
                    for lag in lags
                )
                carry = " + ".join(f"coalesce({term}, 0D)" for term in decayed)
                totals[name] = f"`{name}` / {self.scale_of[half_life]} + ({carry})"
        totals_df = (
            df.withColumns(_parsed(summaries))
            .withColumns(lag_cols)
            .withColumns(_parsed(totals))
        )
        return totals_df.drop(*summaries, *lag_cols)

    def _by_block(self, terms: Terms) -> dict[str, dict[str, float]]:
        """Group terms by block ID column, as ``{block column: {term name: half-life}}``."""
        by_block = {}
        for name, (_, half_life) in terms.items():
            by_block.setdefault(self.block_of[half_life], {})[name] = half_life
        return by_block

    def _end(self, half_life: float) -> str:
        return f"({self.block_of[half_life]} + 1) * {self.lengths[half_life]!r}D"


class ArrayEwmStatistics:
    """NumPy version of the :func:`with_ewm_statistics` mean and standard deviation, for a series held in one task.

    ``statistics`` maps each output name to a statistic (``mean`` or ``std``) and a half-life in rows. The blocks and
    summation order match the window implementation, and Spark computes the decay factors, so results are identical.
    """

    def __init__(
        self, spark: SparkSession, statistics: Mapping[str, tuple[str, float]]
    ):
        self.statistics = statistics
        half_lives = {half_life for _, half_life in statistics.values()}
        half_lives |= {
            half_life / 2
            for statistic, half_life in statistics.values()
            if statistic == "std"
        }
        self.lengths = {
            h: math.ceil(length) for h, length in _block_lengths(half_lives).items()
        }
        self.steps = {
            h: math.ceil(_HALF_LIVES_TO_ZERO * h / length)
            for h, length in self.lengths.items()
        }
        ages_df = spark.range(
            max(self.steps[h] * length for h, length in self.lengths.items()) + 1,
            numPartitions=1,
        )
        factors = ages_df.select(
            *[_decay(F.col("id"), h) for h in self.lengths]
        ).toArrow()
        self.decay = {
            h: column.to_numpy()
            for h, column in zip(self.lengths, factors.columns, strict=True)
        }

    def of(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Compute each statistic up to and including each row. NaN represents null."""
        is_valid = ~np.isnan(values)
        row_weight = is_valid.astype(float)
        x = np.where(is_valid, values, 0.0)
        last_valid_idx = np.maximum.accumulate(np.arange(len(values)) * is_valid)
        half_lives = {half_life for _, half_life in self.statistics.values()}
        results = {}
        with np.errstate(all="ignore"):
            prior_totals = {
                h: (self._earlier(row_weight, h), self._earlier(x, h))
                for h in half_lives
            }
            for name, (statistic, h) in self.statistics.items():
                prior_weight, prior_sum = prior_totals[h]
                weight = prior_weight + row_weight
                if statistic == "mean":
                    result = (prior_sum + x) / weight
                else:
                    delta, pair_weight = (
                        x - prior_sum / prior_weight,
                        2 * row_weight * prior_weight,
                    )
                    m2 = np.where(
                        pair_weight > 0, delta * delta * (prior_weight / weight), 0.0
                    )
                    m2, pair_weight = (
                        self._earlier(m2, h) + m2,
                        self._earlier(pair_weight, h / 2) + pair_weight,
                    )
                    result = np.sqrt(
                        np.where(pair_weight > 0, m2 * weight / pair_weight, np.nan)
                    )
                results[name] = result[last_valid_idx]
        return results

    def _earlier(self, terms: np.ndarray, half_life: float) -> np.ndarray:
        """Return the decayed sum of the preceding terms at each position, using 1-based row numbers as the clock."""
        length = self.lengths[half_life]
        decay = self.decay[half_life]
        sums = np.zeros(len(terms) + 1)
        totals = []
        terms = np.concatenate([[0.0], terms])
        for start in range(0, len(terms), length):
            block = sums[start : start + length]
            for offset, total in enumerate(reversed(totals[-self.steps[half_life] :])):
                block += total * decay[offset * length :][: len(block)]
            scale = decay[length:0:-1][: len(block)]
            running_sum = np.cumsum(terms[start : start + length] * scale)
            block[1:] += running_sum[:-1] / scale[1:]
            totals.append(running_sum[-1])
        return sums[1:]


def _parsed(expressions: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in expressions.items()}


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def _decay(age: Column, half_life: float) -> Column:
    return F.exp(age * (-math.log(2) / half_life))


def _decay_sql(age: str, half_life: float) -> str:
    return f"exp(({age}) * {-math.log(2) / float(half_life)!r}D)"


def _block_lengths(half_lives: Iterable[float]) -> dict[float, float]:
    """Choose a power-of-two block length per half-life, reusing a length while the weights still fit in a double."""
    lengths, length = {}, math.inf
    for half_life in sorted(set(half_lives), reverse=True):
        if half_life <= 0:
            raise ValueError("a half-life must be positive")
        if length > _MAX_HALF_LIVES_PER_BLOCK * half_life:
            length = 2.0 ** math.ceil(math.log2(HALF_LIVES_PER_BLOCK * half_life))
        lengths[half_life] = length
    return lengths
