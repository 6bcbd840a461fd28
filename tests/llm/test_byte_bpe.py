import base64
import hashlib
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, split_at_safe_boundaries
from tapeloom.llm.token_ids import ids_as_array, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, column, read


@pytest.fixture(scope="module")
def rank_file():
    return vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("st'l19 \n\t\xa0\x1c.,+日。é́🙂", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, chunk_size):
    chunks = list(split_at_safe_boundaries(text, chunk_size))
    assert [
        match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
    ] == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [2, 16_384])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, table, rank_file, library, chunk_chars
):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1],
        "long  text,\n it's " * 9000,
        "x" * 70_000,
        "文" * 40_000,
    ]
    codec = BytePairCodec(spark, rank_file, chunk_chars)
    encoded = with_conflicting_columns(
        table(list(enumerate(texts)), TEXT_SCHEMA), "ids"
    ).withColumn("ids", codec.encode("text"))
    actual = encoded.select(
        "doc_id", ids_as_array("ids").alias("ids"), codec.decode("ids").alias("raw")
    ).orderBy("doc_id")
    assert [(row.ids, bytes(row.raw)) for row in actual.collect()] == [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]


def test_round_trip_preserves_long_whitespace_run(spark, table, rank_file):
    codec = BytePairCodec(spark, rank_file)
    docs = table([(1, "a" + " " * 2_000_000 + "b")], TEXT_SCHEMA)
    assert docs.select(
        codec.decode(codec.encode("text")) == F.col("text").cast("binary")
    ).first()[0]


def test_decodes_partial_character_to_raw_bytes_and_handles_null(
    spark, table, rank_file, library
):
    lead_byte_id = library.encode_single_token(b"\xf0")
    ids_df = table(
        [(1, np.array([lead_byte_id], "<u4").tobytes()), (2, None)],
        "id long, ids binary",
    )
    assert column(
        ids_df.withColumn("raw", BytePairCodec(spark, rank_file).decode("ids")), "raw"
    ) == [b"\xf0", b""]
    assert column(ids_df.withColumn("ids", ids_as_array("ids")), "ids") == [
        [lead_byte_id],
        None,
    ]


def test_report_returns_token_count_and_hashes_per_document(spark, tiny, library):
    expected = []
    for doc in read(tiny, "documents").itertuples():
        ids = np.array(library.encode_ordinary(doc.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        ]
        expected.append((doc.doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, tiny), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not queries.byte_bpe_round_trip(spark, write_corpus(tmp_path)).collect()
