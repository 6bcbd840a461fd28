"""Deduplication, null handling, type casting and rule-based filtering."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tapeloom.functions.numeric import nan_to_null
from tapeloom.operators.joins import with_group_aggregates


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per key. ``count`` names an optional column with each key's input row count.

    Uses an aggregation, so each task reduces a key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    agg_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"),
        F.count("*").alias("_rows"),
    )
    return agg_df.select(
        *key_cols, "_row.*", *([F.col("_rows").alias(count)] if count else [])
    )


def with_duplicate_flags(
    df: DataFrame, key_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Flag the first (``is_first``) and last (``is_last``) row per key, ordered by a unique ``row_id``.

    Filter on either flag to deduplicate, or on both to keep only keys without duplicates.
    """
    bounds_df = with_group_aggregates(
        df, key_cols, {"is_first": F.min(row_id), "is_last": F.max(row_id)}
    )
    return bounds_df.withColumns(
        {flag: F.col(flag) == F.col(row_id) for flag in ("is_first", "is_last")}
    )


def column_names(
    df: DataFrame, pattern: str = "", kind: type | tuple[type, ...] = DataType
) -> list[str]:
    """Return the names of columns that match a regular expression and have one of the given Spark types."""
    return [
        field.name
        for field in df.schema
        if re.search(pattern, field.name) and isinstance(field.dataType, kind)
    ]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that ``dropna``, ``fillna`` and aggregates treat missing values consistently."""
    float_cols = column_names(df, kind=(DoubleType, FloatType))
    return df.withColumns(
        {name: nan_to_null(name).cast(df.schema[name].dataType) for name in float_cols}
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], coerce: bool = False
) -> DataFrame:
    """Cast columns. A failed cast raises an error naming the value and column, or yields null with ``coerce``."""
    cast_exprs = {}
    for name, target_type in types.items():
        column = F.col(name)
        error_message = F.format_string(
            f"cannot read '%s' in column {name} as {target_type}", column.cast("string")
        )
        fallback = (
            [] if coerce else [F.when(column.isNotNull(), F.raise_error(error_message))]
        )
        cast_exprs[name] = F.coalesce(column.try_cast(target_type), *fallback)
    return df.withColumns(cast_exprs)


def apply_sql_rules(
    df: DataFrame, filters: Sequence[str], derived_cols: Mapping[str, str]
) -> DataFrame:
    """Apply all Spark SQL filter conditions, then add derived columns from SQL expressions in order."""
    for condition in filters:
        df = df.filter(condition)
    for name, expression in derived_cols.items():
        df = df.withColumn(name, F.expr(expression))
    return df
