"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so each batch of inserts, deletes and updates is aggregated independently and added to them.
Unchanged documents are never rescanned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.batches import to_arrow
from tapeloom.functions.numeric import any_of
from tapeloom.llm.columns import map_texts, text_or_empty
from tapeloom.llm.scratch import published_as
from tapeloom.llm.token_ids import Encoder
from tapeloom.llm.words import flat_words
from tapeloom.workspace import resolve_hadoop_path, create_local_dataframe, spread

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
_VERSION_NAME = re.compile(r"(\d{10})-([\w.-]+)", re.ASCII)

# Maps non-null texts to their token counts. Runs on executors.
TokenCounter = Callable[[pa.Array], np.ndarray]


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    return np.diff(flat_words(texts)[1])


def make_token_counter(encoder: Encoder) -> TokenCounter:
    """Return a function that counts the token ids the encoder produces for each text."""
    return lambda texts: np.diff(encoder(texts)[1])


def count_tokens(
    docs: DataFrame, counters: Mapping[str, TokenCounter], text_column: str = "text"
) -> DataFrame:
    """Return the insert delta for ``docs``, with one row of keys and measures per document and tokenizer.

    ``counters`` is keyed by tokenizer version. Null text is treated as empty, and a null source or language is a valid
    key. Duplicate rows are counted separately, and other columns are ignored.
    """
    counter_fns = list(counters.values())

    def count_batch(texts: pa.Array) -> pa.Array:
        return to_arrow(
            np.column_stack([counter_fn(texts) for counter_fn in counter_fns])
        )

    df = spread(docs.select("source", "lang", text_or_empty(text_column).alias("text")))
    df = df.withColumns(
        {
            "counts": map_texts(count_batch, "array<long>", "text"),
            "n_bytes": F.octet_length("text"),
        }
    )
    by_tokenizer = F.explode(F.map_from_arrays(F.lit(list(counters)), "counts")).alias(
        "tokenizer", "n_tokens"
    )
    return _conform_to_schema(
        df.select("source", "lang", by_tokenizer, F.lit(1).alias("n_docs"), "n_bytes")
    )


def deletion_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that subtracts ``counts`` from the totals."""
    return _conform_to_schema(counts).withColumns(
        {name: -F.col(name) for name in MEASURES}
    )


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a delta that replaces the ``before`` counts with the ``after`` counts. Their keys may differ."""
    return deletion_delta(before).union(_conform_to_schema(after))


def _conform_to_schema(deltas: DataFrame) -> DataFrame:
    measures = [
        F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name) for name in MEASURES
    ]
    return deltas.select(*[F.col(name).cast("string") for name in KEYS], *measures)


class TokenLedger:
    """Versioned token totals for a single writer and concurrent readers. Requires a file system with atomic renames.

    Each commit adds a version directory named by sequence number and batch id. A single rename therefore both
    publishes the totals and records the batch, so a job that fails at any point can be safely rerun from the start.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of signed deltas idempotently. Return True if applied, or False if already committed.

        The signature is compatible with ``foreachBatch``. Null measures count as 0, and empty batches are still
        recorded. A batch that would make a total negative is rejected and leaves the ledger unchanged.
        """
        versions = self._versions()
        version_name = f"{len(versions):010}-{batch_id}"
        if not _VERSION_NAME.fullmatch(version_name):
            raise ValueError(
                "a batch id consists of ASCII letters, digits, '_', '.' and '-'"
            )
        if str(batch_id) in versions:
            return False

        new_totals = (
            self.totals()
            .union(_conform_to_schema(deltas))
            .groupBy(*KEYS)
            .agg(*[F.sum(m).alias(m) for m in MEASURES])
        )
        with published_as(self._spark, self._path, version_name) as staging_path:
            new_totals.filter(
                any_of(F.col(measure) != 0 for measure in MEASURES)
            ).write.parquet(staging_path)
            if (
                negative_row := self._read(staging_path)
                .filter(F.least(*MEASURES) < 0)
                .first()
            ):
                raise ValueError(
                    f"batch {batch_id} takes back more than was counted: {negative_row}"
                )
            if self._versions() != versions:
                raise RuntimeError(f"another writer has committed to {self._path}")
        return True

    def batches(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return list(self._versions())

    def totals(self, as_of: int | str | None = None) -> DataFrame:
        """Return the latest totals, or the snapshot after batch ``as_of``. Keys with all-zero measures are omitted."""
        versions = self._versions()
        if as_of is None and not versions:
            return create_local_dataframe(self._spark, [], _SCHEMA)
        return self._read(
            f"{self._path}/{max(versions.values()) if as_of is None else versions[str(as_of)]}"
        )

    def report(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals, flagged by ``all_sources`` and ``all_langs``."""
        grouping_sets = [
            ["tokenizer", *keys]
            for keys in (["source", "lang"], ["source"], ["lang"], [])
        ]
        flags = [
            (F.grouping(key) == 1).alias(f"all_{key}s") for key in ("source", "lang")
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(*flags, *[F.sum(m).alias(m) for m in MEASURES])
        )

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(path)

    def _versions(self) -> dict[str, str]:
        """Map each committed batch id to its version directory name, in commit order."""
        file_system, directory = resolve_hadoop_path(self._spark, self._path)
        entries = (
            file_system.listStatus(directory) if file_system.exists(directory) else []
        )
        matches = map(
            _VERSION_NAME.fullmatch,
            sorted(entry.getPath().getName() for entry in entries),
        )
        return {match[2]: match[0] for match in matches if match}
