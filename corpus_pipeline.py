"""Build training sequences from raw documents: filter toxic text, deduplicate, redact secrets, and pack tokens.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema and drop extra columns.
Rows with null or empty text pass through every stage, and empty input produces empty output.

Run as a job with ``spark-submit corpus_pipeline.py DATA OUTPUT``; see :func:`write_sequences`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.jaccard_join import JaccardJoin
from tapeloom.llm.packing import assemble_sequences, pack_pieces
from tapeloom.llm.queries import document_pieces, toxicity_model
from tapeloom.llm.scratch import (
    materialize_session_table,
    published_as,
    eager_shuffle_cleanup,
)
from tapeloom.llm.secret_scan import redact_secrets
from tapeloom.llm.substring_dedup import SubstringDedup
from tapeloom.llm.tables import DOCUMENT_COLUMNS, load
from tapeloom.session import build_session
from tapeloom.sources.store import exists, escape_glob_path
from tapeloom.workspace import spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return toxicity_model(docs, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group."""
    return JaccardJoin(n=5, threshold=0.8).deduplicate(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that appear in an earlier document. Drop documents that lose every word."""
    deduped_df = SubstringDedup(min_words=13).transform(docs.select(*DOCUMENT_COLUMNS))
    deduped_df = deduped_df.filter("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the text without dropping any documents."""
    masked_df = spread(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "masked", redact_secrets("text")
    )
    n_chars = F.when(F.col("masked") != F.col("text"), F.length("masked")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumns({"text": F.col("masked"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its packed token ``ids`` and its position in a 4,096-token sequence."""
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_session_table(stage(spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Like :func:`run`, but write each stage's result to ``output/<stage>``, followed by the assembled ``sequences``.

    Stages whose output already exists are skipped, so an interrupted job can resume; new input requires a new output
    directory. Existing tables are never overwritten. Returns the row counts of the input and of each output table.
    """
    df = load(spark, sf_dir, "documents")
    row_counts = {"documents": df.count()}
    for name, stage in [*STAGES, ("sequences", _assemble_sequences)]:
        if not exists(spark, f"{output}/{name}"):
            with eager_shuffle_cleanup(spark), published_as(
                spark, output, name
            ) as staging_path:
                stage(spark, df, sf_dir).write.parquet(staging_path)
        df = spark.read.parquet(escape_glob_path(f"{output}/{name}"))
        row_counts[name] = df.count()
    return row_counts


def _assemble_sequences(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(pieces)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables; give it again to resume"
    )
    args = parser.parse_args()
    for name, n_rows in write_sequences(
        build_session(), args.data, args.output
    ).items():
        print(f"{name}: {n_rows:,} rows")


if __name__ == "__main__":
    main()
