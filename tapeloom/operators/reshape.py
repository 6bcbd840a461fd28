"""Reshaping between long and wide formats."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import any_of
from tapeloom.workspace import collect_bounded

MAX_LEVELS = 10_000


def distinct_levels(
    df: DataFrame, column: Column | str, limit: int = MAX_LEVELS
) -> list:
    """Collect the sorted, distinct, non-null values of a column for pivoting or encoding."""
    levels = df.select(column).dropna().distinct()
    return sorted(
        level
        for (level,) in collect_bounded(levels, limit, f"levels of {levels.columns[0]}")
    )


def pivot_table(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    levels: Sequence[str],
    agg_func: Callable[[Callable[[str], Column]], Column],
    fill: float | None = None,
    margin: str | None = None,
) -> DataFrame:
    """Aggregate into one column per level, in a single pass.

    ``agg_func`` receives a function that masks a column to one pivot cell, as in ``lambda cell: F.avg(cell("x"))``.
    ``margin`` names a total column across all levels and adds subtotal rows, with null in the rolled-up index columns.
    """
    filtered = df.filter(F.col(pivot_col).isin(*levels))
    conditions = {level: F.col(pivot_col) == level for level in levels} | (
        {margin: F.lit(True)} if margin else {}
    )

    def aggregate_cell(condition: Column) -> Column:
        return F.coalesce(
            agg_func(lambda name: F.when(condition, F.col(name))), F.lit(fill)
        )

    grouped = filtered.cube(*index_cols) if margin else filtered.groupBy(*index_cols)
    return grouped.agg(
        *[
            aggregate_cell(condition).alias(name)
            for name, condition in conditions.items()
        ]
    )


def to_wide(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    levels: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Pivot to one column per level; ``n_cells`` counts the levels present. Duplicate rows in a cell fail the job."""
    level = F.col(pivot_col)
    pivoted = (
        df.filter(level.isin(*levels))
        .groupBy(*index_cols)
        .agg(
            *[
                F.max(F.when(level == name, F.col(value_col))).alias(name)
                for name in levels
            ],
            F.count("*").alias("n_cells"),
            any_of(F.count_if(level == name) > 1 for name in levels).alias(
                "_ambiguous"
            ),
        )
    )
    error_message = F.concat(
        F.lit(f"cannot reshape: two rows have the same {pivot_col} at "),
        F.to_json(F.struct(*index_cols)),
    )
    return pivoted.filter(
        F.assert_true(~F.col("_ambiguous"), error_message).isNull()
    ).drop("_ambiguous")


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    level_col: str,
    levels: Sequence[str],
    column_patterns: Mapping[str, str],
) -> DataFrame:
    """Unpivot several column groups to one row per level, dropping rows whose values are all missing.

    ``column_patterns`` maps each output column to a format string for its source columns, such as ``{"px": "{}_px"}``.
    """
    structs = [
        F.struct(
            F.lit(level).alias(level_col),
            *[
                F.col(pattern.format(level)).alias(name)
                for name, pattern in column_patterns.items()
            ],
        )
        for level in levels
    ]
    return df.select(*id_cols, F.inline(F.array(*structs))).dropna(
        how="all", subset=list(column_patterns)
    )


def dummies(
    df: DataFrame, column: str, drop_first: bool = False, mark_null: bool = False
) -> dict[str, Column]:
    """Build a one-hot column named ``<column>_<level>`` for each level in ``df``. Unseen levels encode as all zeros.

    Levels that are not plain lowercase names are sanitised and given a numeric suffix to avoid name collisions.
    """
    indicators = {}
    for i, level in enumerate(distinct_levels(df, column)[drop_first:]):
        slug = re.sub(r"[^a-z0-9]+", "_", str(level).lower())
        indicators[slug if slug == str(level) != "null" else f"{slug}__{i}"] = F.col(
            column
        ).eqNullSafe(level)
    if mark_null:
        indicators["null"] = F.isnull(column)
    return {
        f"{column}_{name}": indicator.cast("int")
        for name, indicator in indicators.items()
    }


def with_dummies(
    df: DataFrame, column: str, drop_first: bool = False, mark_null: bool = False
) -> DataFrame:
    """Add the one-hot encoded columns built by :func:`dummies`."""
    return df.withColumns(dummies(df, column, drop_first, mark_null))


def unnest(
    df: DataFrame, array_col: str, element_col: str, position_col: str
) -> DataFrame:
    """Explode an array with 1-based positions. A null or empty array produces one row with position 0."""
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded.withColumn(
        position_col, F.coalesce(F.col(position_col) + 1, F.lit(0))
    )
