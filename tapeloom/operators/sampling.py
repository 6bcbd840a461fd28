"""Sampling, random ordering and cross-validation folds.

Randomness comes from hashing row keys with a seed, never from ``rand``. Results are therefore deterministic
regardless of input order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import to_arrow
from tapeloom.functions.numeric import integer_divide
from tapeloom.operators.joins import join_summary, with_group_aggregates
from tapeloom.operators.ordering import top_rows, with_positions
from tapeloom.workspace import repartition_by_keys


def random_sort_key(keys: Sequence[Column | str], seed: int) -> Column:
    """Return a seeded 64-bit hash that sorts rows in a reproducible random order."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(keys: Sequence[Column | str], seed: int) -> Column:
    """Map :func:`random_sort_key` to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_sort_key(keys, seed), 12) + 0.5) / 2.0**52


def shuffled(
    frame: DataFrame, row_key: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` in a random permutation of its group, and the group size ``n_rows``."""
    return with_positions(
        frame, [random_sort_key([*by, *row_key], seed), *row_key], by, size="n_rows"
    )


def sample_rows(
    frame: DataFrame, row_key: Sequence[str], sample_size: int, seed: int, n_rows: int
) -> DataFrame:
    """Sample ``sample_size`` of ``n_rows`` rows (all if fewer) in random order, prefiltering to limit the shuffle."""
    random_value = uniform(row_key, seed)
    return (
        frame.filter(random_value < (2 * sample_size + 100) / max(n_rows, 1))
        .orderBy(random_value)
        .limit(sample_size)
    )


def stratified_sample(
    frame: DataFrame,
    by: Sequence[str],
    row_key: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Sample exactly ``ceil(fraction * stratum_size)`` rows per stratum, with a 1-based random rank ``draw_no``."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    sampled = shuffled(frame, row_key, seed, by)
    sampled = sampled.filter(
        F.col("position") * ratio.denominator < F.col("n_rows") * ratio.numerator
    )
    return sampled.select(
        *frame.columns,
        (F.col("position") + 1).alias("draw_no"),
        F.col("n_rows").alias("stratum_size"),
    )


def weighted_sample(
    frame: DataFrame,
    by: Sequence[str],
    row_key: Sequence[str],
    weight_col: str,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows per group by weight, without replacement (Efraimidis and Spirakis, 2006)."""
    exponential_key = -F.log(uniform(row_key, seed)) / F.col(weight_col)
    return top_rows(
        frame.filter(F.col(weight_col) > 0),
        by,
        [exponential_key, *row_key],
        sample_size,
        "draw_no",
    )


def bootstrap_means(
    frame: DataFrame,
    by: Sequence[str],
    id_col: str,
    value_col: str,
    weight_col: str,
    n_resamples: int,
    seed: int,
    rows_per_shard: int = 20_000,
) -> DataFrame:
    """Compute the bootstrap ``mean`` per group and ``resample``, using weighted sampling with replacement.

    Each resample is the same size as its group. Groups are split into shards, draws are allocated by total shard
    weight, and each shard then samples its own rows. This is exactly equivalent to one multinomial draw per group.
    """
    with_shard_count = with_group_aggregates(
        frame, by, {"_shards": F.ceil(F.count("*") / rows_per_shard)}
    )
    sharded = with_shard_count.select(
        *by,
        F.pmod(random_sort_key([id_col], seed), "_shards").alias("shard"),
        id_col,
        value_col,
        weight_col,
    )
    shard_key = [*by, "shard"]
    shard_stats = sharded.groupBy(*shard_key).agg(
        F.count("*").alias("n"), F.sum(weight_col).alias("weight")
    )
    shard_stats = shard_stats.withColumn(
        "seed", F.shiftrightunsigned(random_sort_key(shard_key, seed), 1)
    )

    def allocate_draws(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        weights = group["weight"].to_numpy()
        rng = np.random.default_rng([group["seed"][0].as_py(), 1])
        draws = rng.multinomial(
            group["n"].to_numpy().sum(), weights / weights.sum(), n_resamples
        )
        return group.select([*shard_key, "seed"]).append_column(
            "draws", to_arrow(draws.T)
        )

    def resample_shard(shard: pa.Table, allocation: pa.Table) -> pa.Table:
        shard = shard.sort_by(id_col)
        weights = shard[weight_col].to_numpy()
        draws = allocation["draws"][0].values.to_numpy()
        counts = np.random.default_rng([allocation["seed"][0].as_py(), 2]).multinomial(
            draws, weights / weights.sum()
        )
        keys = allocation.select(list(by)).take(np.zeros(n_resamples, dtype=np.int32))
        result_arrays = [
            np.arange(n_resamples, dtype=np.int32),
            draws,
            counts @ shard[value_col].to_numpy(),
        ]
        return pa.table(
            [*keys.columns, *result_arrays], names=[*by, "resample", "n", "total"]
        )

    by_ddl = frame.select(*by).schema.toNullable().toDDL()
    allocations = shard_stats.groupBy(*by).applyInArrow(
        allocate_draws, f"{by_ddl}, shard bigint, seed bigint, draws array<bigint>"
    )
    cogrouped = (
        repartition_by_keys(sharded, *shard_key)
        .groupBy(*shard_key)
        .cogroup(repartition_by_keys(allocations, *shard_key).groupBy(*shard_key))
    )
    partial_sums = cogrouped.applyInArrow(
        resample_shard, f"{by_ddl}, resample int, n bigint, total double"
    )
    return partial_sums.groupBy(*by, "resample").agg(
        (F.sum("total") / F.sum("n")).alias("mean")
    )


def with_block_folds(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    folds: int,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign contiguous folds of nearly equal size, larger ones first. Order by :func:`random_sort_key` to randomise."""
    position = F.col("_position")
    n_rows = F.col("_rows")
    base_size = integer_divide(n_rows, folds)
    n_large_folds = n_rows % folds
    large_fold_index = integer_divide(position, base_size + 1)
    fold = F.when(large_fold_index < n_large_folds, large_fold_index).otherwise(
        integer_divide(position - n_large_folds, base_size)
    )
    numbered = with_positions(frame, order_by, name="_position", size="_rows")
    return numbered.select(*frame.columns, fold.cast("int").alias(fold_col))


def with_stratified_folds(
    frame: DataFrame,
    label_col: str,
    order_by: Sequence[Column | str],
    folds: int,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign the ordered rows of each class to folds round-robin. Null labels form a separate class."""
    return with_positions(frame, order_by, [label_col], fold_col).withColumn(
        fold_col, (F.col(fold_col) % folds).cast("int")
    )


def group_folds(
    frame: DataFrame, group_col: str, folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Map distinct groups to folds round-robin, largest group first, so that no group spans folds."""
    ranked_groups = with_positions(
        frame.groupBy(group_col).count(), [F.desc("count"), group_col], name=fold_col
    )
    return ranked_groups.select(
        group_col, (F.col(fold_col) % folds).cast("int").alias(fold_col)
    )


def time_folds(
    frame: DataFrame, time_col: str, folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Map distinct times to equal-sized contiguous folds, after an initial training-only period whose fold is null."""
    times = with_positions(
        frame.select(time_col).distinct(), [time_col], size="n_times"
    )
    fold_size = integer_divide("n_times", folds + 1)
    test_offset = F.col("position") - (F.col("n_times") - folds * fold_size)
    return times.select(
        time_col,
        F.when(test_offset >= 0, integer_divide(test_offset, fold_size))
        .cast("int")
        .alias(fold_col),
    )


def with_key_folds(frame: DataFrame, folds: DataFrame) -> DataFrame:
    """Join the fold assignments from :func:`group_folds` or :func:`time_folds` to ``frame``."""
    return join_summary(frame, folds, folds.columns[:1])


def is_held_out(keys: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Flag a random test set of approximately ``test_fraction``. Pass a group key to hold out whole groups."""
    return uniform(keys, seed) < test_fraction
