"""Null-safe equi-joins, and the upserts and table comparisons built on them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import all_of, any_of
from tapeloom.workspace import broadcast_if_small, materialize, repartition_by_keys

TILE_ROWS = 2_000


def join_summary(
    facts: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key to a fact table, using null-safe equality.

    Spark plans a null-safe join with a separate shuffle on each side. Adaptive query execution (AQE) needs both to
    split a skewed key across tasks, and would not get them if ``summary`` kept the partitioning of the aggregation
    that produced it. A summary that turns out to be small is broadcast instead.
    """
    key_aliases = {name: f"_summary_{name}" for name in on}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return facts.join(
        summary.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never needs a whole group in one task.

    Filtering on the new columns keeps or drops whole groups.
    """
    return join_summary(
        df,
        df.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggregates.items()]),
        by,
    )


def tile_for_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int = TILE_ROWS,
    few_keys: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and repartition two DataFrames for a many-to-many join, and return them with the join keys.

    AQE detects skew by input size, so it misses keys with few input rows but very many output pairs. Both sides of
    each key are salted into buckets of about ``tile_rows`` rows and replicated so that each pair of buckets is joined
    once under its own key. Keys present on only one side are dropped. With ``few_keys``, the bucket counts are
    materialized first and broadcast if small enough, which saves a shuffle on each side.
    """
    salt_cols = ["_left_part", "_right_part"]
    count_exprs = [
        F.ceil(F.count_if(F.col("_side") == name) / tile_rows).alias(f"{name}s")
        for name in salt_cols
    ]
    tagged_keys = stack(
        {
            name: df.select(*on)
            for name, df in zip(salt_cols, (left, right), strict=True)
        },
        "_side",
    )
    bucket_counts = (
        tagged_keys.groupBy(*on)
        .agg(*count_exprs)
        .filter(all_of(F.col(f"{name}s") > 0 for name in salt_cols))
    )
    if few_keys:
        bucket_counts = broadcast_if_small(materialize(bucket_counts))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), f"{salt_col}s").alias(salt_col)
        other_salts = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{other_salt_col}s") - 1)
        ).alias(other_salt_col)
        return repartition_by_keys(
            join_summary(df, bucket_counts, on).select(*df.columns, salt, other_salts),
            *on,
            *salt_cols,
        )

    return (
        add_salt(left, *salt_cols),
        add_salt(right, *reversed(salt_cols)),
        [*on, *salt_cols],
    )


def derive_per_distinct_value(
    df: DataFrame, column: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add expensive expressions of one column, evaluating them once per distinct value."""
    return join_summary(
        df, df.select(column).distinct().withColumns(dict(exprs)), [column]
    )


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_left", "_right"),
    indicator: str | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, right or full join.

    Non-key columns present on both sides get ``suffixes``. ``indicator`` names a column that records each row's
    source: ``both``, ``left`` or ``right``.
    """
    common_cols = set(left.columns) & set(right.columns)

    def prepare_side(df: DataFrame, suffix: str, marker_col: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in on]
        aliased_cols = [
            F.col(name).alias(name + suffix if name in common_cols else name)
            for name in value_cols
        ]
        return df.select(
            F.struct(*on).alias("_key"), *aliased_cols, F.lit(True).alias(marker_col)
        )

    joined = prepare_side(left, suffixes[0], "_in_left").join(
        prepare_side(right, suffixes[1], "_in_right"), "_key", how
    )
    if indicator:
        origin = F.when(F.col("_in_right").isNull(), "left").when(
            F.col("_in_left").isNull(), "right"
        )
        joined = joined.withColumn(indicator, origin.otherwise("both"))
    return joined.select("_key.*", "*").drop("_key", "_in_left", "_in_right")


def merge_all(
    dfs: Iterable[DataFrame], on: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join multiple DataFrames on common keys, using null-safe equality."""
    return reduce(lambda left, right: merge(left, right, on, how), dfs)


def with_membership(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``lookup_df``."""
    lookup_keys = lookup_df.select(*on).distinct().withColumn(output_col, F.lit(True))
    return join_summary(df, lookup_keys, on, "left").fillna({output_col: False})


def stack(
    dfs: Iterable[DataFrame] | Mapping[str, DataFrame], label_col: str = "source"
) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. A mapping also labels each row with its key."""
    if isinstance(dfs, Mapping):
        dfs = [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compare_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of two DataFrames with ``in_left`` and ``in_right`` flags, using one aggregation.

    Filtering on the two flags gives the union, intersection, difference or symmetric difference.
    """
    side = F.col("_side")
    grouped = stack({"left": left, "right": right}, "_side").groupBy(*left.columns)
    return grouped.agg(
        F.bool_or(side == "left").alias("in_left"),
        F.bool_or(side == "right").alias("in_right"),
    )


def patch_table(
    target: DataFrame,
    updates: DataFrame,
    on: Sequence[str],
    overwrite: bool = True,
    insert: bool = True,
) -> DataFrame:
    """Upsert ``updates`` into a ``target`` with the same columns. Nulls never overwrite existing values.

    With ``overwrite=False`` only nulls in the target are filled, and with ``insert=False`` new keys are ignored.
    ``action`` records whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    value_cols = [name for name in updates.columns if name not in on]
    joined = merge(
        target, updates, on, "full" if insert else "left", ("_old", "_new"), "_origin"
    )
    precedence = ("_new", "_old") if overwrite else ("_old", "_new")
    merged_cols = {
        name: F.coalesce(*[name + suffix for suffix in precedence])
        for name in value_cols
    }
    has_changed = any_of(
        ~expr.eqNullSafe(F.col(f"{name}_old")) for name, expr in merged_cols.items()
    )
    action = (
        F.when(F.col("_origin") == "right", "inserted")
        .when(has_changed, "updated")
        .otherwise("kept")
    )
    return joined.select(
        *on,
        *[expr.alias(name) for name, expr in merged_cols.items()],
        action.alias("action"),
    )


def differing_cells(
    old_df: DataFrame, new_df: DataFrame, on: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per mismatched field for keys present in both DataFrames, using null-safe equality.

    Values are compared in their original types, then widened to a common type for ``stored_value`` and ``new_value``.
    """
    comparisons = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(f"{field}_old").alias("stored_value"),
            F.col(f"{field}_new").alias("new_value"),
            F.col(f"{field}_old").eqNullSafe(F.col(f"{field}_new")).alias("_agree"),
        )
        for field in fields
    ]
    joined = merge(
        old_df.select(*on, *fields),
        new_df.select(*on, *fields),
        on,
        suffixes=("_old", "_new"),
    )
    return (
        joined.select(*on, F.inline(F.array(*comparisons)))
        .filter(~F.col("_agree"))
        .drop("_agree")
    )
