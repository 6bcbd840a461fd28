"""Read and write a text corpus stored as ``<topic>/<post_id>.txt``, one UTF-8 file per post."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.operators.ordering import with_codes
from tapeloom.sources.store import exists
from tapeloom.workspace import resolve_hadoop_path


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Create the directory and return its PyArrow filesystem and path.

    The path is resolved as Spark would resolve it, since a path without a scheme is not necessarily local.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    uri = file_system.resolvePath(hadoop_path).toUri().toASCIIString()
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_corpus(posts: DataFrame, path: str) -> int:
    """Write each post's ``body`` to its own file in a new directory and return the number of files written.

    Posts without a body, or whose topic isn't a safe directory name (a-z only), are skipped. Files are written on the
    executors, and a retried task overwrites the same files.
    """
    if exists(posts.sparkSession, path):
        raise FileExistsError(path)
    file_system, root = _resolve_filesystem(posts.sparkSession, path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for topic in batch["topic"].unique().to_pylist():
                file_system.create_dir(f"{root}/{topic}")
            for post in batch.to_pylist():
                with file_system.open_output_stream(
                    f"{root}/{post['topic']}/{post['post_id']}.txt"
                ) as file:
                    file.write(post["body"].encode())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    valid_df = posts.filter(
        (F.col("body") != "") & F.col("topic").rlike(r"\A[a-z]+\z")
    ).select("post_id", "topic", "body")
    return (
        valid_df.mapInArrow(write_batches, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file with ``post_id``, ``topic``, ``label`` and ``body``.

    ``label`` is the topic's 0-based index in sorted order.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.txt")
        .load(path)
    )
    path_pattern = r"([^/]+)/([^/]+)\.txt\z"
    posts = files.select(
        F.regexp_extract("path", path_pattern, 2).cast("long").alias("post_id"),
        F.regexp_extract("path", path_pattern, 1).alias("topic"),
        F.col("content").cast("string").alias("body"),
    )
    return with_codes(posts, ["topic"], "label").select(
        "post_id", "topic", F.col("label").cast("int"), "body"
    )
