"""Read and write end-of-day price files (UTF-8 CSV with a header) as the raw lines parsed by ``operators.prices``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapeloom.operators.prices import LINE_KEY, RAW_FIELDS
from tapeloom.sources.store import escape_glob_path
from tapeloom.sources.tables import SCHEMAS
from tapeloom.sources.text_files import LOSSLESS_CSV_OPTIONS
from tapeloom.workspace import (
    materialize,
    pin_partitions,
    session_setting,
    get_shuffle_partitions,
    spread,
)

# Required price file columns, in their default order.
HEADER = ["Symbol", "Date", "Open", "High", "Low", "Close", "Volume"]

_BLOCK_KEY = ["_part", "_block", "_whole"]
_MAX_BROADCAST_BLOCKS = 200_000

# By default, Spark's file listing launches one task per delivery directory.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Matches zero or more complete fields followed by an unterminated quoted field.
_ENDS_INSIDE_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def read_price_lines(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read raw price lines from a ``.parquet`` table, or from a CSV file or directory.

    If the feed's dates aren't formatted like ``2019-Jun-01``, pass their Spark ``date_format`` to normalize them.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = spread(spark.read.schema(SCHEMAS["price_lines"]).parquet(path))
    else:
        lines = read_price_files(spark, path)
    if date_format is None:
        return lines
    normalized_date = F.date_format(
        F.try_to_timestamp(F.trim("date_text"), F.lit(date_format)), "yyyy-MMM-dd"
    )
    return lines.withColumn("date_text", F.coalesce(normalized_date, "date_text"))


def read_price_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read price files as numbered raw lines, including headers and skipping blank lines.

    Columns are resolved by name from each file's header, so any order and extra columns are allowed. A delivery is one
    file, or a ``file_name=<name>`` directory of part files whose lines are numbered consecutively in file name order.

    A first pass records each block's row count and first line. Files are split across tasks, unless that pass finds
    a line break inside a quoted field.
    """
    line = F.col("value")
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, str(get_shuffle_partitions(spark))
    ):
        text_df = (
            spark.read.option("recursiveFileLookup", True)
            .text(paths)
            .filter(line.rlike(r"[^\x00-\x20]"))
        )
    lines = _with_source_metadata(text_df, line)
    has_odd_quotes = line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)
    quote_aggs = {
        "_odd": F.count_if(has_odd_quotes),
        "_open": F.bool_or(has_odd_quotes & line.rlike(_ENDS_INSIDE_QUOTES)),
    }
    blocks, file_window = _aggregate_blocks(
        lines, "value", quote_aggs
    ), Window.partitionBy("_part")
    is_multiline = F.bool_or("_open").over(file_window) & (
        F.sum("_odd").over(file_window) > 1
    )
    blocks = materialize(blocks.withColumn("_whole", is_multiline).drop(*quote_aggs))

    is_header = F.col("_block") == F.min("_block").over(file_window)
    headers = blocks.withColumn("_width", F.when(is_header, _max_field_count(line)))
    multiline_paths_agg = F.collect_set(F.when(F.col("_whole"), _url_decode("_part")))
    n_fields, multiline_paths, n_blocks = headers.agg(
        F.max("_width"), multiline_paths_agg, F.count("*")
    ).first()
    fields = _split_line(line, n_fields or 1)
    rows, blocks = (
        df.withColumn("_fields", fields).drop("value")
        for df in (lines, blocks.filter("not _whole"))
    )
    rows = rows.withColumn("_whole", F.lit(False))
    if multiline_paths:
        multiline_df = _read_multiline_files(spark, multiline_paths)
        rows = rows.unionByName(multiline_df.withColumn("_whole", F.lit(True)))
        blocks = blocks.unionByName(
            materialize(_aggregate_blocks(multiline_df, "_fields", {})).withColumn(
                "_whole", F.lit(True)
            )
        )

    blocks = _build_block_metadata(blocks)
    _require_columns(blocks)
    joined_df = rows.join(
        F.broadcast(blocks) if n_blocks <= _MAX_BROADCAST_BLOCKS else blocks, _BLOCK_KEY
    )
    columns = [
        F.get("_fields", F.col("_places")[index]) for index in range(len(RAW_FIELDS))
    ]
    raw_cols = [
        F.nullif(column, F.lit("")).alias(name)
        for column, name in zip(columns, RAW_FIELDS, strict=True)
    ]
    return joined_df.select(
        "file_name", (F.col("_serial") + F.col("_shift")).alias("line_no"), *raw_cols
    )


def _with_source_metadata(df: DataFrame, content_col: Column) -> DataFrame:
    metadata_cols = [
        F.col("_metadata.file_path").alias("_part"),
        F.col("_metadata.file_block_start").alias("_block"),
    ]
    return pin_partitions(
        df.select(
            *metadata_cols,
            F.monotonically_increasing_id().alias("_serial"),
            content_col,
        )
    )


def _aggregate_blocks(
    df: DataFrame, content_col: str, extra_aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute the first row ID, first row content, row count and ``extra_aggs`` for each file block."""
    aggs = {
        "_serial": F.min("_serial"),
        content_col: F.min_by(content_col, "_serial"),
        "_rows": F.count("*"),
        **extra_aggs,
    }
    return df.groupBy("_part", "_block").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def _max_field_count(line: Column) -> Column:
    return F.regexp_count(line, F.lit(",")) + 1


def _build_string_schema(n_fields: int) -> StructType:
    return StructType(
        [StructField(f"field_{index}", StringType()) for index in range(n_fields)]
    )


def _split_line(line: Column, n_fields: int) -> Column:
    """Split a line into fields. Only lines containing quotes need the CSV parser."""
    schema = _build_string_schema(n_fields)
    record = F.from_csv(
        line,
        schema.toDDL(),
        {name: str(value) for name, value in LOSSLESS_CSV_OPTIONS.items()},
    )
    parsed = F.transform(
        F.array(record),
        lambda fields: F.array(*[fields[name] for name in schema.names]),
    )[0]
    return F.when(line.contains('"'), parsed).otherwise(F.split(line, ","))


def _read_multiline_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files with line breaks inside quoted fields. Each file is read by a single task."""
    escaped_paths = [escape_glob_path(path) for path in paths]
    n_fields = (
        spark.read.text(escaped_paths)
        .agg(F.max(_max_field_count(F.col("value"))))
        .first()[0]
    )
    records = (
        spark.read.schema(_build_string_schema(n_fields))
        .options(**LOSSLESS_CSV_OPTIONS, multiLine=True)
        .csv(escaped_paths)
    )
    return _with_source_metadata(records, F.array(*records.columns).alias("_fields"))


def _url_decode(text: Column | str) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _build_block_metadata(blocks: DataFrame) -> DataFrame:
    """Return each block's delivery name, offset from row IDs to line numbers, and column indices."""
    path = _url_decode("_part")
    partition_value = _url_decode(
        F.nullif(F.regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1), F.lit(""))
    )
    blocks = blocks.withColumn(
        "file_name", F.coalesce(partition_value, F.substring_index(path, "/", -1))
    )
    delivery_window = Window.partitionBy("file_name").orderBy("_part", "_block")
    header = F.first("_fields").over(
        Window.partitionBy("file_name", "_part").orderBy("_block")
    )
    line_offset = (
        F.sum("_rows").over(delivery_window) - F.col("_rows") - F.col("_serial") + 1
    )

    def get_column_index(name: str) -> Column:
        return (
            F.array_position(F.transform("_header", lambda field: F.trim(field)), name)
            - 1
        ).cast("int")

    metadata_df = blocks.select(
        "file_name", *_BLOCK_KEY, line_offset.alias("_shift"), header.alias("_header")
    )
    return metadata_df.withColumn(
        "_places", F.array(*map(get_column_index, HEADER))
    ).drop("_header")


def _require_columns(blocks: DataFrame) -> None:
    invalid_block = blocks.filter(F.array_contains("_places", -1)).first()
    if invalid_block:
        missing_cols = [
            name
            for name, index in zip(HEADER, invalid_block["_places"], strict=True)
            if index < 0
        ]
        raise ValueError(
            f"price file {invalid_block.file_name} has no column {', '.join(missing_cols)}"
        )


def write_price_files(lines: DataFrame, path: str, one_file_each: bool = False) -> None:
    """Write raw lines as one directory of CSV part files per delivery.

    Large deliveries are split across tasks. Set ``one_file_each`` when each delivery must be a single file.
    """
    columns = [
        F.col(field).alias(name) for field, name in zip(RAW_FIELDS, HEADER, strict=True)
    ]
    repartitioned_df = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession),
        *(LINE_KEY[:1] if one_file_each else LINE_KEY),
    )
    sorted_df = repartitioned_df.sortWithinPartitions(*LINE_KEY).select(
        "file_name", *columns
    )
    sorted_df.write.options(**LOSSLESS_CSV_OPTIONS, header=True).partitionBy(
        "file_name"
    ).csv(path)
