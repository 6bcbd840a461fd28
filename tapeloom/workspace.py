"""Utilities for checkpointing, caching, partitioning, concurrent jobs and size-limited collects and broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MIN_ROWS_PER_TASK = 10_000
MAX_SORTED_ROWS = 250_000
FIT_ROWS_PER_CORE = 250_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tapeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage, so that later reads survive executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_in_loop(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` for iterative self-joins, as a Parquet table that lasts until the session ends.

    A checkpoint from :func:`materialize` keeps its plan's size estimate. Every self-join squares that estimate, and
    after a dozen iterations it has millions of digits and stalls the planner. A written table reports its actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(path)


def pin_partitions(scan: DataFrame) -> DataFrame:
    """Freeze a scan's partitioning without persisting it, so every pass sees the same partitions and row numbers."""
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting within a ``with`` block. Use only for settings that don't affect results."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def spread(scan: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Repartition a small scan before expensive per-row work: one partition per core, or fewer if ``n_rows`` is small.

    A scan that already has more partitions than cores is returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(_choose_partition_count(cores, n_rows))
        if scan.rdd.getNumPartitions() <= cores
        else scan
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    frame: DataFrame, *keys: Column | str, n_rows: int | None = None
) -> DataFrame:
    """Hash-partition before a CPU-bound stage whose partitions AQE must not coalesce by byte size."""
    return frame.repartition(
        _choose_partition_count(get_shuffle_partitions(frame.sparkSession), n_rows),
        *keys,
    )


def repartition_for_sorts(
    frame: DataFrame, *keys: Column | str, n_rows: int
) -> DataFrame:
    """Hash-partition before a chain of sorts, each of which buffers its partition. More rows get more partitions."""
    return frame.repartition(
        max(get_shuffle_partitions(frame.sparkSession), -(-n_rows // MAX_SORTED_ROWS)),
        *keys,
    )


def repartition_round_robin_by_key(frame: DataFrame, number: str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but distribute zero-based ``int`` keys evenly, in round-robin order.

    Hashing about as many keys as there are tasks leaves a third of the tasks idle and gives others several keys.
    """
    return frame.repartitionById(
        get_shuffle_partitions(frame.sparkSession), F.col(number)
    )


def _choose_partition_count(max_partitions: int, n_rows: int | None) -> int:
    return (
        max_partitions
        if n_rows is None
        else min(max_partitions, 1 + n_rows // MIN_ROWS_PER_TASK)
    )


def broadcast_if_small(table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Add a broadcast hint to a materialized table if it has at most ``max_rows`` rows. Larger tables are shuffled."""
    return F.broadcast(table) if table.count() <= max_rows else table


def with_columns_no_pushdown(
    frame: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for filters on them.

    Spark pushes a filter below a projection by duplicating the projected expressions in it. A generator prevents this.
    """
    struct_column = F.struct(*[value.alias(name) for name, value in columns.items()])
    return frame.select(
        *[name for name in frame.columns if name not in columns],
        F.inline(F.array(struct_column)),
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from fitted parameters or other local rows without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_small_table(table: DataFrame, path: str) -> None:
    """Write a small table to a new path as a single Parquet file."""
    table.coalesce(1).write.parquet(path)


def get_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return how many models to fit concurrently, each on up to ``n_rows`` rows.

    Each fit caches its own copy of its rows. A large fit saturates all cores, and others would only cause disk spill.
    """
    row_budget = FIT_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(row_budget // max(n_rows, 1), 1), MAX_CONCURRENT_JOBS)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that one job's stragglers don't leave the cluster idle."""
    get_checkpoint_root(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
