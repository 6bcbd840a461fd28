"""Adding results to a caller's rows, whatever their other columns are called."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.tasks import text_slices


def text_or_empty(text: Column | str) -> Column:
    """A text as every operator sees it: null is empty, and bytes that are not UTF-8 are U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_key(text: Column | str) -> Column:
    """Tells apart the rows that share an id but not a text."""
    return F.xxhash64(text)


def is_finite_vector(vector: Column | str) -> Column:
    """Whether a vector is there and has no null, NaN or infinite component."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns. They replace columns of the same names."""
    name = temp_column_name()
    boxed = rows.withColumn(name, result)
    return boxed.withColumns(
        {field: F.col(name)[field] for field in boxed.schema[name].dataType.names}
    ).drop(name)


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *more: Column,
) -> Column:
    """Apply a function of Arrow columns to a few megabytes of whole, non-null texts at a time.

    The call is marked as not deterministic only so that a filter on its result does not repeat it.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in text_slices(batch.field(0)):
                yield function(*batch[part].flatten())

    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.struct(text_or_empty(text), *more)
    )
