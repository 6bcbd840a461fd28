"""Flatten a column of nested JSON documents."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps dot-separated JSON paths to Spark data types.
Fields = Mapping[str, str]


def _parse_json(json_col: str) -> Column:
    """Parse JSON into a variant under the key ``document``, or null unless the text is exactly one JSON value.

    Spark ignores trailing text after a complete value, but not inside an object, so the input is wrapped in one. The
    sentinel key that must follow it is a hash of the input, so the input cannot close the object early and forge it.
    """
    sentinel_key = F.md5(json_col)
    wrapped = F.concat(
        F.lit('{"document":'), F.col(json_col), F.lit(',"'), sentinel_key, F.lit('":0}')
    )
    is_single_value = F.json_object_keys(wrapped) == F.array(
        F.lit("document"), sentinel_key
    )
    # Spark variants reject duplicate keys. Only these rare documents fall back to Python, which keeps the last value.
    fallback_json = F.when(
        is_single_value & F.try_parse_json(wrapped).isNull(), wrapped
    )
    return F.when(
        is_single_value,
        F.try_parse_json(
            F.coalesce(
                F.arrow_udf(_rewrite_documents, "string")(fallback_json), wrapped
            )
        ),
    )


def _rewrite_documents(documents: pa.Array) -> pa.Array:
    def deduplicate_keys(document: str) -> str | None:
        try:
            return json.dumps(json.loads(document))
        except (ValueError, RecursionError):
            return None

    return pa.array(
        [document and deduplicate_keys(document) for document in documents.to_pylist()],
        pa.string(),
    )


def find_malformed_rows(df: DataFrame, json_col: str) -> DataFrame:
    """Return the rows where ``json_col`` is neither null nor a single valid JSON value."""
    return df.filter(F.col(json_col).isNotNull() & _parse_json(json_col).isNull())


def _extract_field(variant_col: str, root: str, path: str, data_type: str) -> Column:
    value = F.try_variant_get(variant_col, f"{root}.{path}", data_type)
    if data_type in ("int", "bigint"):
        source_type = F.schema_of_variant(
            F.try_variant_get(variant_col, f"{root}.{path}", "variant")
        )
        value = F.when(source_type == "BIGINT", value)
    return value.alias(path.replace(".", "_"))


def flatten_records(
    df: DataFrame,
    key_cols: Sequence[str],
    json_col: str,
    record_path: str,
    fields: Fields,
    meta: Fields,
    number: str = "record_no",
) -> DataFrame:
    """Explode the array at ``record_path`` into one row per element, numbered from 1.

    ``fields`` are read from the element and ``meta`` from the document; dots in their paths become underscores.
    Missing values are null, as are integer fields whose value isn't a JSON integer. Malformed documents and
    those without the array produce no rows.
    """
    documents = df.select(*key_cols, _parse_json(json_col).alias("_parsed"))
    records = F.try_variant_get(
        "_parsed", f"$.document.{record_path}", "array<variant>"
    )
    records_with_meta = documents.select(
        *key_cols,
        records.alias("_records"),
        F.struct(
            *[
                _extract_field("_parsed", "$.document", path, data_type)
                for path, data_type in meta.items()
            ]
        ).alias("_meta"),
    )
    # posexplode_outer keeps Spark from adding a filter on the array size, which would parse each document again.
    exploded_df = records_with_meta.select(
        *key_cols, "_meta", F.posexplode_outer("_records").alias("_place", "_record")
    )
    record_cols = [
        _extract_field("_record", "$", path, data_type)
        for path, data_type in fields.items()
    ]
    return exploded_df.filter(F.isnotnull("_place")).select(
        *key_cols, (F.col("_place") + 1).alias(number), *record_cols, "_meta.*"
    )
