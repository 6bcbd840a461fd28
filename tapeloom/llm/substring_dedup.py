"""Substring deduplication: remove long word sequences that occur in an earlier document, using sharded suffix automata.

The corpus is matched against itself, so querying every shard with every document would be quadratic. Instead, texts
are split into overlapping *passages*, and a routing pass over window fingerprints maps each *query* passage to earlier
*source* passages that share a window with it. Only sources are indexed, and each query runs only against the shards
that contain its sources. Routing does not locate matches: the spans come from the automata's matching statistics.

The most frequently queried shards are broadcast, up to a size limit, so their queries need no shuffle by shard. Each
remaining shard is built in the task that its queries are shuffled to.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import expand_ranges
from tapeloom.llm import tasks
from tapeloom.llm.columns import (
    map_texts,
    temp_column_name,
    text_key,
    text_or_empty,
    expand_struct,
)
from tapeloom.llm.scratch import Store, materialize_session_table, scratch_tables
from tapeloom.llm.suffix_automaton import SuffixAutomaton
from tapeloom.llm.words import extend_hashes, ngram_hashes, split_words, word_bounds
from tapeloom.operators.joins import join_summary
from tapeloom.workspace import (
    repartition_round_robin_by_key,
    repartition_by_keys,
    spread,
)

_SOURCE_COLUMNS = ["source_id", "source_passage"]
_WINDOW_DTYPES = {"key": np.uint64, "id": np.int64, "passage": np.int32}
_ROUTE_DTYPES = {
    "id": np.int64,
    "passage": np.int32,
    "source_id": np.int64,
    "source_passage": np.int32,
}
_SPAN_SCHEMA = "id long, text_key long, start long, stop long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every sequence of at least ``min_words`` words that also occurs in a document with a smaller id.

    Matches are computed on the original input, so the first document containing a sequence keeps all its occurrences.
    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization.

    The other settings bound memory usage and never affect the result. A passage spans ``passage_windows`` windows of
    ``min_words`` words, and a shard indexes about ``shard_passages`` passages. At most ``broadcast_passages`` passages
    are broadcast, at under 100 bytes per word. A shard with more than ``visits_per_task`` queries is replicated across
    several tasks.
    """

    min_words: int = 13
    id_column: str = "doc_id"
    text_column: str = "text"
    passage_windows: int = 256
    shard_passages: int = 256
    broadcast_passages: int = 2048
    visits_per_task: int = 10_000
    text_bytes_per_bucket: int = 8 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1:
            raise ValueError("min_words must be positive")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return every row with its deduplicated text, ``n_words``, ``n_removed`` and the ``removed`` word ranges.

        Existing columns with these names are overwritten. Words are removed along with their trailing whitespace, and
        the rest of the text is unchanged. A null text has no words and stays null. Rows with a null id are excluded
        from matching, and rows that share an id are not deduplicated against each other.
        """
        row_id = F.col(self.id_column).cast("long")
        text = F.col(self.text_column)
        texts = docs.select(
            row_id.alias("id"),
            text_key(text).alias("text_key"),
            text_or_empty(text).alias("text"),
        )
        temp_name = temp_column_name()
        spans = self._spans(texts.filter("id is not null")).select(
            F.struct("*").alias(temp_name)
        )
        temp_col = F.col(temp_name)
        result = spread(docs).join(
            spans,
            (row_id == temp_col["id"]) & (text_key(text) == temp_col["text_key"]),
            "left",
        )
        result = result.withColumn(
            temp_name, map_texts(_remove_spans, _RESULT_SCHEMA, text, temp_col["spans"])
        )
        result = result.withColumn(self.text_column, F.coalesce(temp_col["text"], text))
        return expand_struct(result, temp_col.dropFields("text")).drop(temp_name)

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Return the duplicate word ranges for each text with at least one match. Ranges may overlap."""
        with scratch_tables(texts.sparkSession) as materialize:
            passages = materialize(
                self._cut_passages(
                    texts,
                    self._assign_shards(materialize(self._route(texts)), materialize),
                )
            )
            is_broadcast, is_source = F.col("shard") < 0, F.col("is_source")
            # Duplicate ids produce more passages than routing counted. Fall back to a shuffle if they exceed the limit.
            is_broadcast &= F.lit(
                passages.filter(is_broadcast & is_source).count()
                <= self.broadcast_passages
            )
            automata = _broadcast_automata(passages.filter(is_broadcast & is_source))
            try:
                spans = self._match_broadcast(
                    passages.filter(is_broadcast & ~is_source), automata
                )
                spans = spans.union(
                    self._match_shuffled(passages.filter(~is_broadcast))
                )
                spans_by_text = spans.groupBy("id", "text_key").agg(
                    F.collect_set(F.struct("start", "stop")).alias("spans")
                )
                return materialize_session_table(spans_by_text)
            finally:
                automata.destroy()

    def _route(self, texts: DataFrame) -> DataFrame:
        """Pair the passage of each duplicate window with one passage of an earlier document that contains it."""
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_buckets = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            n_bytes // self.text_bytes_per_bucket,
        )

        def fingerprint_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tasks.iter_text_batches(batches):
                words = split_words(batch["text"])
                starts = words.offsets[:-1]
                row_indices, positions = expand_ranges(
                    starts, np.maximum(starts, words.offsets[1:] - self.min_words + 1)
                )
                keys = ngram_hashes(words.hashes(), self.min_words)[positions]
                passages = (
                    (positions - starts[row_indices]) // self.passage_windows
                ).astype(np.int32)
                entries = _combine_locally(
                    keys, batch["id"].to_numpy()[row_indices], passages
                )
                yield _pack_buckets(
                    tasks.hash_buckets(entries[0], n_buckets),
                    dict(zip(_WINDOW_DTYPES, entries, strict=True)),
                )

        def find_routes(bucket: pa.Table) -> pa.Table:
            _, routes = _route_to_first_occurrences(
                *_unpack_bucket(bucket, _WINDOW_DTYPES)
            )
            columns = {name: routes[name].to_numpy() for name in _ROUTE_DTYPES}
            return pa.table(
                _pack_buckets(
                    tasks.hash_buckets(_route_keys(routes), n_buckets), columns
                )
            )

        def deduplicate_routes(bucket: pa.Table) -> pa.Table:
            return _drop_duplicates(
                pa.table(_unpack_bucket(bucket, _ROUTE_DTYPES), list(_ROUTE_DTYPES))
            )

        # Windows are combined per batch, so sort to ensure that a retried task sees the same batches.
        sorted_texts = spread(texts).sortWithinPartitions("id", "text_key")
        windows = repartition_round_robin_by_key(
            sorted_texts.mapInArrow(
                fingerprint_windows, _packed_schema(_WINDOW_DTYPES)
            ),
            "bucket",
        )
        # A route is emitted by every bucket that contains one of its windows, so pack routes for the shuffle too.
        routes = repartition_round_robin_by_key(
            windows.groupBy("bucket").applyInArrow(
                find_routes, _packed_schema(_ROUTE_DTYPES)
            ),
            "bucket",
        )
        schema = "id long, passage int, source_id long, source_passage int"
        return routes.groupBy("bucket").applyInArrow(deduplicate_routes, schema)

    def _assign_shards(self, routes: DataFrame, materialize: Store) -> DataFrame:
        """Assign source and query passages to shards. Broadcast shards have negative ids."""
        query_counts = materialize(routes.groupBy(*_SOURCE_COLUMNS).count())
        hot_sources = query_counts.orderBy(F.desc("count"), *_SOURCE_COLUMNS).limit(
            self.broadcast_passages
        )
        n_sources = query_counts.count()
        n_broadcast = min(n_sources, self.broadcast_passages)
        # Co-locate adjacent passages in a shard, since a query that matches one often matches the next.
        shard_hash = F.xxhash64("source_id", F.shiftright("source_passage", 3))
        broadcast_shard, shuffled_shard = (
            F.pmod(shard_hash, max(1, math.ceil(count / self.shard_passages)))
            for count in (n_broadcast, n_sources - n_broadcast)
        )
        shard = F.when(F.col("count").isNull(), shuffled_shard).otherwise(
            -1 - broadcast_shard
        )
        routes = materialize(
            routes.join(F.broadcast(hot_sources), _SOURCE_COLUMNS, "left").withColumn(
                "shard", shard
            )
        )

        n_copies = F.when(F.col("shard") < 0, 1).otherwise(
            F.ceil(F.count("*") / self.visits_per_task)
        )
        routes = join_summary(
            routes, routes.groupBy("shard").agg(n_copies.alias("n_copies")), ["shard"]
        )
        query_struct = F.struct("id", "passage", F.lit(False).alias("is_source"))
        source_struct = F.struct(*_SOURCE_COLUMNS, F.lit(True)).cast(
            "struct<id: long, passage: int, is_source: boolean>"
        )
        salt = F.pmod(F.xxhash64("id", "passage"), "n_copies").alias("copy")
        return routes.select(
            "shard", salt, F.array(query_struct, source_struct).alias("both")
        ).select("shard", "copy", F.inline("both"))

    def _cut_passages(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return one row per assignment with the passage's word hashes (``symbols``) and word offset (``start``)."""

        def extract_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tasks.iter_text_batches(batches):
                words = split_words(batch["text"])
                hashes = words.hashes()
                assignment_batch = pa.RecordBatch.from_struct_array(
                    batch["roles"].flatten()
                )
                row_indices = np.arange(len(batch)).repeat(
                    batch["roles"].value_lengths()
                )
                word_offsets = (
                    assignment_batch["passage"].to_numpy().astype(np.int64)
                    * self.passage_windows
                )
                text_ends = words.offsets[row_indices + 1]
                starts = np.minimum(
                    words.offsets[row_indices] + word_offsets, text_ends
                )
                stops = np.minimum(
                    starts + self.passage_windows + self.min_words - 1, text_ends
                )
                rows = assignment_batch.drop_columns("passage").append_column(
                    "start", pa.array(word_offsets)
                )
                for name in ("id", "text_key"):
                    rows = rows.append_column(name, batch[name].take(row_indices))
                for chunk in tasks.bounded_slices(
                    (stops - starts) * hashes.itemsize, tasks.TEXT_BYTES_PER_BATCH
                ):
                    symbols = hashes[expand_ranges(starts[chunk], stops[chunk])[1]]
                    packed_symbols = tasks.pack(
                        symbols, tasks.lengths_to_offsets(stops[chunk] - starts[chunk])
                    )
                    yield rows[chunk].append_column("symbols", packed_symbols)

        assignment = F.struct("shard", "copy", "is_source", "passage")
        assignments_by_id = assignments.groupBy("id").agg(
            F.collect_set(assignment).alias("roles")
        )
        schema = "shard long, copy long, is_source boolean, start long, id long, text_key long, symbols binary"
        return texts.join(assignments_by_id, "id").mapInArrow(extract_passages, schema)

    def _match_broadcast(self, queries: DataFrame, automata: Broadcast) -> DataFrame:
        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (shard,), slices in groupby(
                tasks.iter_group_slices(batches, ["shard"]), key=lambda item: item[0]
            ):
                automaton = SuffixAutomaton(*pickle.loads(automata.value[shard]))
                yield from (
                    _find_matching_spans(automaton, batch, self.min_words)
                    for _, batch in slices
                )

        return (
            spread(queries)
            .sortWithinPartitions("shard")
            .mapInArrow(match_partition, _SPAN_SCHEMA)
        )

    def _match_shuffled(self, passages: DataFrame) -> DataFrame:
        keys = ["shard", "copy", "is_source"]

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (*_, is_source), slices in groupby(
                tasks.iter_group_slices(batches, keys), key=lambda item: item[0]
            ):
                if is_source:
                    automaton = _build_automaton(batch for _, batch in slices)
                else:
                    yield from (
                        _find_matching_spans(automaton, batch, self.min_words)
                        for _, batch in slices
                    )

        sort_keys = ["shard", "copy", F.desc("is_source"), "id", "text_key", "start"]
        return (
            repartition_by_keys(passages, "shard", "copy")
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(match_partition, _SPAN_SCHEMA)
        )


def _route_to_first_occurrences(
    keys: np.ndarray, ids: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Find the entries whose key occurs in an earlier document.

    Return their indices and the distinct routes from them to the earliest passage containing each key.
    """
    order = tasks.argsort_hashes(keys)
    key_counts = np.diff(tasks.run_bounds(keys[order]))
    order = order[(key_counts > 1).repeat(key_counts)]
    bounds = tasks.lengths_to_offsets(key_counts[key_counts > 1])
    ids, passages = ids[order], passages[order]
    source_ids = tasks.reduce_over_runs(np.minimum, ids, bounds)
    is_duplicate = ids > source_ids
    source_passages = tasks.reduce_over_runs(
        np.minimum, np.where(is_duplicate, np.iinfo(np.int32).max, passages), bounds
    )
    routes = pa.table(
        [ids, passages, source_ids, source_passages], list(_ROUTE_DTYPES)
    ).filter(is_duplicate)
    return order[is_duplicate], _drop_duplicates(routes)


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _route_keys(routes: pa.Table) -> np.ndarray:
    keys = np.zeros(len(routes), dtype=np.uint64)
    for column in routes.columns * 2:
        keys = extend_hashes(keys, column.to_numpy().astype(np.uint64) + 1)
    return keys


def _combine_locally(
    keys: np.ndarray, ids: np.ndarray, passages: np.ndarray
) -> list[np.ndarray]:
    """Combine windows map-side so that boilerplate does not cause bucket skew.

    Within a batch, only the earliest document containing a window emits its key. Later documents need just one source
    passage, so each is paired with that document's passage under a synthetic key derived from the route.
    """
    duplicate_indices, routes = _route_to_first_occurrences(keys, ids, passages)
    columns = [column.to_numpy() for column in routes.columns]
    route_keys = _route_keys(routes)
    first_occurrences = [
        np.delete(values, duplicate_indices) for values in (keys, ids, passages)
    ]
    entries = zip(
        first_occurrences,
        [route_keys, *columns[:2]],
        [route_keys, *columns[2:]],
        strict=True,
    )
    return [np.concatenate(values) for values in entries]


def _pack_buckets(
    buckets: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, preserving their order so that the id and passage columns compress well."""
    order = np.argsort(buckets, kind="stable")
    bounds = tasks.run_bounds(buckets[order])
    packed_columns = {
        name: tasks.pack(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]].astype(np.int32), **packed_columns}
    )


def _packed_schema(columns: Iterable[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in columns)])


def _unpack_bucket(bucket: pa.Table, dtypes: Mapping[str, type]) -> list[np.ndarray]:
    return [tasks.unpack(bucket[name], dtype)[0] for name, dtype in dtypes.items()]


def _iter_passages(batch: pa.RecordBatch) -> Iterator[tuple[int, list[int]]]:
    symbols, offsets = tasks.unpack(batch["symbols"], np.int64)
    for doc_id, (start, stop) in zip(
        batch["id"].to_pylist(), pairwise(offsets.tolist()), strict=True
    ):
        yield doc_id, symbols[start:stop].tolist()


def _build_automaton(sources: Iterable[pa.RecordBatch]) -> SuffixAutomaton:
    """Build a suffix automaton from passages sorted by id. Consecutive duplicate passages are indexed once."""
    passages = (passage for batch in sources for passage in _iter_passages(batch))
    return SuffixAutomaton.build(passage for passage, _ in groupby(passages))


def _broadcast_automata(sources: DataFrame) -> Broadcast:
    """Build automata for a bounded number of passages on the executors and broadcast them, keyed by shard."""

    def build_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard.sort_by("id").to_batches())
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [pickle.dumps(tuple(automaton))]}
        )

    shards = repartition_by_keys(sources, "shard").groupBy("shard")
    automaton_rows = shards.applyInArrow(
        build_shard, "shard long, automaton binary"
    ).collect()
    return sources.sparkSession.sparkContext.broadcast(
        {row.shard: bytes(row.automaton) for row in automaton_rows}
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, queries: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    matches = [
        automaton.maximal_spans(symbols, doc_id, min_words)
        for doc_id, symbols in _iter_passages(queries)
    ]
    row_indices = np.arange(len(matches)).repeat([len(starts) for starts, _ in matches])
    starts, stops = (
        np.concatenate(bounds) + queries["start"].to_numpy()[row_indices]
        for bounds in zip(*matches, strict=True)
    )
    columns = [
        queries["id"].take(row_indices),
        queries["text_key"].take(row_indices),
        starts,
        stops,
    ]
    return pa.record_batch(columns, ["id", "text_key", "start", "stop"])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the word spans from each text and return result structs. ``text`` is null if nothing was removed."""
    data, offsets = tasks.unpack(texts, np.uint8)
    results = []
    for (begin, end), matched_spans in zip(
        pairwise(offsets.tolist()), spans.to_pylist(), strict=True
    ):
        text, removed = data[begin:end], _merge_spans(matched_spans or [])
        word_starts = np.append(word_bounds(text)[0], len(text))
        bounds = [
            0,
            *(word_starts[word] for span in removed for word in span),
            len(text),
        ]
        deduped_text = (
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
            if removed
            else None
        )
        results.append(
            (
                deduped_text,
                len(word_starts) - 1,
                sum(stop - start for start, stop in removed),
                removed,
            )
        )
    return pa.array(results, _RESULT_TYPE)


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
