"""Streaming file sources and helpers for running streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tapeloom.sources.text_files import LOSSLESS_CSV_OPTIONS


@dataclass(frozen=True)
class Inbox:
    """A landing directory of ``parquet`` or ``csv`` files, read in arrival order, ``files_per_batch`` at a time.

    A query processes the available files and stops, unless ``poll_every`` sets a trigger interval such as
    ``"1 minute"``. When restarted with the same output directory, it resumes from its checkpoint.
    """

    path: str
    files_per_batch: int = 1_000
    poll_every: str | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given schema.

        CSV headers must match the schema's column names and order, and array columns must be encoded as JSON.
        """
        if self.file_format != "csv":
            return self._reader(spark, self.file_format, schema).load(self.path)
        fields = StructType.fromDDL(schema)
        array_types = {
            field.name: field.dataType
            for field in fields
            if isinstance(field.dataType, ArrayType)
        }
        csv_schema = StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field.name in array_types
                    else field
                )
                for field in fields
            ]
        )
        reader = self._reader(spark, "csv", csv_schema).options(
            **LOSSLESS_CSV_OPTIONS, header=True, multiLine=True
        )
        df = reader.load(self.path, enforceSchema=False, mode="FAILFAST")
        return df.withColumns(
            {
                name: F.from_json(name, data_type)
                for name, data_type in array_types.items()
            }
        )

    def file_paths(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each incoming file, for jobs that use a custom reader."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        return self._reader(spark, "binaryFile", schema).load(self.path).select("path")

    def _reader(
        self, spark: SparkSession, file_format: str, schema: str | StructType
    ) -> DataStreamReader:
        reader = spark.readStream.format(file_format).schema(schema)
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )

    def start(
        self, writer: DataStreamWriter, output_dir: str, name: str
    ) -> StreamingQuery:
        """Start an append-mode query with its checkpoint under ``output_dir``."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
            .trigger(**trigger)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for the queries to finish. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
