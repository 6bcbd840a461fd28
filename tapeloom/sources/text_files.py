"""Read and write delimited, JSON Lines, fixed-width and LIBSVM files. Writers fail if the path already exists."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapeloom.functions.numeric import all_of
from tapeloom.operators.cleaning import cast_columns

# CSV options that round-trip strings unchanged: quotes are doubled, and nothing else is escaped or trimmed.
LOSSLESS_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", compression: str = "none"
) -> None:
    """Write delimited text losslessly, with a header. Nulls become empty fields and empty strings are quoted."""
    df.write.options(
        **LOSSLESS_CSV_OPTIONS,
        header=True,
        sep=separator,
        compression=compression,
        lineSep="\n",
    ).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    separator: str = ",",
    null_tokens: Sequence[str] = (),
    **options: str | bool,
) -> DataFrame:
    """Read delimited text whose header must match the declared schema.

    Empty fields and ``null_tokens`` are read as null; any other value that can't be cast fails the job. ``options``
    such as ``comment``, ``encoding`` or ``multiLine`` are passed to Spark's CSV reader.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Spark's default nullValue also reads quoted empty strings as null, so use a sentinel that no file contains.
    dialect = {
        "header": True,
        "sep": separator,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
    }
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        spark.read.schema(string_schema)
        .options(**(LOSSLESS_CSV_OPTIONS | dialect | options))
        .csv(path)
    )
    if null_tokens:
        raw_df = raw_df.replace(list(null_tokens), None)
    target_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.dataType != StringType()
    }
    return cast_columns(raw_df, target_types)


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write one JSON object per row, with explicit nulls."""
    df.write.options(ignoreNullFields=False, compression=compression).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read one JSON object per line with a declared schema. A malformed line fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


@dataclass(frozen=True)
class FixedField:
    """One column of a fixed-width line, padded with spaces."""

    name: str
    width: int
    right_aligned: bool = False


def fits_layout(layout: Sequence[FixedField]) -> Column:
    """Return a predicate matching rows in which every string field fits its declared width."""
    return all_of(
        F.coalesce(F.length(field.name), F.lit(0)) <= field.width for field in layout
    )


def write_fixed_width(df: DataFrame, path: str, layout: Sequence[FixedField]) -> None:
    """Write string columns as fixed-width lines, with nulls as blanks. A field that is too wide fails the job."""
    padded_cols = [
        (F.lpad if field.right_aligned else F.rpad)(
            F.coalesce(field.name, F.lit("")), field.width, " "
        )
        for field in layout
    ]
    line = F.when(fits_layout(layout), F.concat(*padded_cols)).otherwise(
        F.raise_error("a field exceeds its fixed width")
    )
    df.select(line).write.text(path)


def read_fixed_width(
    spark: SparkSession, path: str, layout: Sequence[FixedField]
) -> DataFrame:
    """Parse fixed-width lines into trimmed string columns. Blank fields are read as null."""
    start_positions = accumulate((field.width for field in layout[:-1]), initial=1)
    fields = [
        F.nullif(F.trim(F.substring("value", start, field.width)), F.lit("")).alias(
            field.name
        )
        for field, start in zip(layout, start_positions, strict=True)
    ]
    return spark.read.text(path).select(*fields)


def write_sparse_rows(
    df: DataFrame, path: str, label_col: str, features_col: str
) -> None:
    """Write non-zero features in LIBSVM format (``label index:value ...``), with 1-based indices."""
    pairs = F.transform(
        features_col,
        lambda value, index: F.when(value != 0, F.concat_ws(":", index + 1, value)),
    )
    df.select(F.concat_ws(" ", F.col(label_col).cast("string"), pairs)).write.text(path)


def read_sparse_rows(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Read LIBSVM files as ``label`` and a dense ``features`` array of length ``n_features``."""
    df = spark.read.format("libsvm").option("numFeatures", n_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))
