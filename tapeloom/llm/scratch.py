"""Intermediate tables on shared storage. They survive executor loss and are deleted when no longer needed."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeloom.workspace import (
    resolve_hadoop_path,
    materialize_in_loop,
    new_scratch_path,
    session_setting,
)

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single value can be several megabytes, so the Parquet writer must check its buffer size from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each action instead of at the next garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as Parquet in a scratch directory that is deleted on exit.

    Use :func:`materialize_session_table` for results that are read after the context exits.
    """
    scratch_dir = new_scratch_path(spark, "corpus")

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.options(**_WRITE_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with eager_shuffle_cleanup(spark):
            yield materialize
    finally:
        file_system, scratch_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(scratch_path, True)


def materialize_session_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that remains available until the session ends."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize_in_loop(df)


@contextmanager
def published_as(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` and, on success, rename it to ``name``, which must not already exist.

    On file systems with atomic renames, the target directory is either complete or absent.
    """
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    file_system, staging_path = resolve_hadoop_path(spark, staging_dir)
    _, target_path = resolve_hadoop_path(spark, f"{parent}/{name}")
    try:
        yield staging_dir
        if file_system.exists(target_path) or not file_system.rename(
            staging_path, target_path
        ):
            raise OSError(f"could not publish {parent}/{name}")
    finally:
        file_system.delete(staging_path, True)
