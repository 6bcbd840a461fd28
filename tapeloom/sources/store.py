"""Partitioned tables with idempotent writes, so interrupted jobs can be retried without losing or duplicating rows.

Tables are plain directories of files that any Spark job can read. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeloom.functions.numeric import any_of
from tapeloom.workspace import (
    resolve_hadoop_path,
    repartition_by_keys,
    create_local_dataframe,
)

# (first day of the month, symbol bucket)
PartitionKey = tuple[date, int]


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a file path so that Spark's readers treat it literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Works with any file system that Spark can access."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with its columns in schema order. Return an empty DataFrame if the path does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).format(file_format).load(path).select(*schema.names)
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    one_file_each: bool = False,
) -> None:
    """Overwrite the partitions present in ``df`` and leave all others unchanged.

    Large partitions are split across tasks. For partitions known to be small, ``one_file_each`` instead writes
    one file per partition and parallelizes the file I/O across all cores.
    """
    repartitioned_df = (
        repartition_by_keys(df, *partition_by)
        if one_file_each
        else df.hint("rebalance", *partition_by)
    )
    writer = repartitioned_df.write.format(file_format).options(
        partitionOverwriteMode="dynamic", compression="snappy"
    )
    writer.mode("overwrite").partitionBy(*partition_by).save(path)


def replace_partition(
    df: DataFrame, path: str, partition_col: str, value: date | int
) -> str:
    """Overwrite a single partition with ``df``, even if ``df`` is empty, and return the partition path."""
    partition_path = f"{path}/{partition_col}={value}"
    df.write.mode("overwrite").parquet(partition_path)
    return partition_path


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a streaming micro-batch to a table. A replayed batch overwrites its own partition."""
    replace_partition(df, path, "batch_id", batch_id)


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by the month of ``trade_date`` and updated a few partitions at a time.

    When ``n_buckets`` is above 1, each month is subpartitioned by a hash of ``symbol``, so rewriting one symbol's
    full history leaves most of the table untouched. A partition is identified by its month and bucket.

    Replacing directories isn't atomic, so each update is first staged in full under ``_pending``. After an
    interruption, readers see a fully staged update without writing anything, and the next writer publishes it.
    Partially staged updates are ignored.
    """

    spark: SparkSession
    path: str
    schema: str
    n_buckets: int = 1

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        df = self._stored()
        for staging_dir in self._unfinished_changes():
            df = df.filter(
                ~_build_partition_filter(self._parts_at_risk(staging_dir))
            ).union(self._with_parts(self._pending_rows(staging_dir)))
        return (
            df if partitions is None else df.filter(_build_partition_filter(partitions))
        ).drop("month", "bucket")

    def rewrite(
        self,
        partitions: Collection[PartitionKey],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``partitions`` with ``transform`` applied to their rows. The result must stay within them."""
        for staging_dir in self._unfinished_changes():
            self._publish(staging_dir)
        if not partitions:
            return
        df = transform(self.read(partitions))
        if set(partitions).isdisjoint(self.parts()):
            self.write(df)
            return
        staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
        df.write.parquet(staging_dir)
        self._mark(
            f"{staging_dir}/_PARTS",
            " ".join(f"{month}/{bucket}" for month, bucket in partitions),
        )
        self._mark(f"{staging_dir}/_READY")
        self._publish(staging_dir)
        file_system, hadoop_path = resolve_hadoop_path(self.spark, staging_dir)
        file_system.delete(
            resolve_hadoop_path(self.spark, f"{staging_dir}/_READY")[1], False
        )
        file_system.delete(hadoop_path, True)

    def write(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not depend on this table."""
        partition_cols = ["month", "bucket"] if self.n_buckets > 1 else ["month"]
        replace_partitions(
            self._with_parts(df).select(*df.columns, *partition_cols),
            self.path,
            partition_cols,
        )

    def parts(self) -> list[PartitionKey]:
        """List the stored partitions."""
        return [
            (month, int(bucket))
            for month in map(
                date.fromisoformat, self._folder_values(self.path, "month")
            )
            for bucket in (
                self._folder_values(f"{self.path}/month={month}", "bucket")
                if self.n_buckets > 1
                else [0]
            )
        ]

    def parts_of(self, df: DataFrame) -> list[PartitionKey]:
        """Collect the sorted partition keys in ``df``. The result is bounded by the number of months and buckets."""
        return sorted(
            map(
                tuple,
                self._with_parts(df).select("month", "bucket").distinct().collect(),
            )
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        bucket = (
            F.pmod(F.hash("symbol"), F.lit(self.n_buckets))
            if self.n_buckets > 1
            else F.lit(0)
        )
        return df.withColumns(
            {"month": F.trunc("trade_date", "month"), "bucket": bucket}
        )

    def _stored(self) -> DataFrame:
        if self.n_buckets > 1:
            return read_table(
                self.spark, self.path, f"{self.schema}, month date, bucket int"
            )
        return read_table(
            self.spark, self.path, f"{self.schema}, month date"
        ).withColumn("bucket", F.lit(0))

    def _folder_values(self, path: str, partition_col: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in list_folder(self.spark, path)
            if name.startswith(f"{partition_col}=")
        ]

    def _unfinished_changes(self) -> list[str]:
        staging_dirs = [
            f"{self.path}/_pending/{update_id}"
            for update_id in list_folder(self.spark, f"{self.path}/_pending")
        ]
        ready_dirs = [
            staging_dir
            for staging_dir in staging_dirs
            if exists(self.spark, f"{staging_dir}/_READY")
        ]
        return [
            staging_dir
            for staging_dir in ready_dirs
            if not exists(self.spark, f"{staging_dir}/_PUBLISHED")
        ]

    def _pending_rows(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir)

    def _parts_at_risk(self, staging_dir: str) -> set[PartitionKey]:
        file_system, hadoop_path = resolve_hadoop_path(
            self.spark, f"{staging_dir}/_PARTS"
        )
        with closing(file_system.open(hadoop_path)) as file:
            partition_values = [
                entry.split("/") for entry in file.readAllBytes().decode().split()
            ]
        return {
            (date.fromisoformat(month), int(bucket))
            for month, bucket in partition_values
        }

    def _publish(self, staging_dir: str) -> None:
        staged_df = self._pending_rows(staging_dir)
        self.write(staged_df)
        for month, bucket in (
            self._parts_at_risk(staging_dir)
            .intersection(self.parts())
            .difference(self.parts_of(staged_df))
        ):
            if self.n_buckets > 1:
                replace_partition(
                    staged_df.limit(0), f"{self.path}/month={month}", "bucket", bucket
                )
            else:
                replace_partition(staged_df.limit(0), self.path, "month", month)
        self._mark(f"{staging_dir}/_PUBLISHED")

    def _mark(self, path: str, content: str = "") -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        with closing(file_system.create(hadoop_path)) as file:
            file.write(content.encode())


def _build_partition_filter(partitions: Collection[PartitionKey]) -> Column:
    months_by_bucket = defaultdict(list)
    for month, bucket in partitions:
        months_by_bucket[bucket].append(month)
    return any_of(
        (F.col("bucket") == bucket) & F.col("month").isin(months_by_bucket[bucket])
        for bucket in months_by_bucket
    )
