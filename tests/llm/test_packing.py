import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapeloom.llm import queries
from tapeloom.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tapeloom.llm.token_ids import vocabulary_path
from tapeloom.llm.word_bpe import word_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_pandas, read


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def assert_contiguous(placements, capacity):
    placements = placements.sort_values(["sequence_id", "offset"])
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (
        placements.offset == end_offsets - placements.length
    ).all() and end_offsets.max() <= capacity


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(
            n**2 for level, n in Counter(fill_levels.values()).items() if level < 12
        )

    rng = random.Random(11)
    packer = SumOfSquaresPacker(12)
    fill_levels = {}
    for length in (rng.randint(1, 12) for _ in range(400)):
        candidates = [
            {**fill_levels, candidate_id: level + length}
            for candidate_id, level in [*fill_levels.items(), (-1, 0)]
            if level + length <= 12
        ]
        sequence_id, offset = packer.place(length)
        assert offset == fill_levels.get(sequence_id, 0)
        fill_levels[sequence_id] = offset + length
        assert sum_of_squares(fill_levels) == min(map(sum_of_squares, candidates))


def test_cached_word_encoder_matches_reference_tokenizer(spark, ids_of):
    rng = random.Random(12)
    encode = word_encoder(
        spark, vocabulary_path(queries.WORD_VOCABULARY), remembered_words=50
    )
    for _ in range(6):
        random_chars = "".join(rng.choices("aAsS'.,!1 \néΣ̸́<=|", k=400))
        texts = [
            generate_text(rng, 80, vocabulary=200),
            random_chars,
            *EDGE_CASE_TEXTS[1:],
            "<|ENDOFTEXT|> a<|endoftext|>.",
        ]
        ids, offsets = encode(pa.array(texts))
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
            ids_of(text) for text in texts
        ]
    assert encode(pa.array(["", " "]))[1].tolist() == [0, 0, 0]


def test_word_encoder_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        word_encoder(spark, vocabulary_path("byte_bpe_50k.json"))


def test_sequences_contain_each_token_exactly_once(spark, table, ids_of):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 30_000),
        *(generate_text(rng, n % 25) for n in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    encoder = word_encoder(spark, vocabulary_path(queries.WORD_VOCABULARY))
    pieces_df = split_into_pieces(
        with_conflicting_columns(table(rows, TEXT_SCHEMA), "piece", "length"),
        encoder,
        end_id=1,
        capacity=64,
    )
    conflicting_df = with_conflicting_columns(pieces_df, "offset", "row").withColumn(
        "start", pieces_df["piece"] * 64
    )
    packed_df = pack_pieces(conflicting_df, 64, shard_pieces=300)
    assert_same_rows(pieces_df, list(reference_chunks(rows, ids_of, 64)))
    assert_same_rows(packed_df.select(pieces_df.columns), pieces_df)
    assert_contiguous(to_sorted_pandas(packed_df), 64)
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            bytes(sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    ]
    assert_same_rows(pieces_df.select("doc_id", "piece", "ids"), unpacked)


def test_packed_pieces_includes_all_pieces_with_near_optimal_sequence_count(
    spark, small, ids_of
):
    placements = queries.packed_pieces(spark, small)
    expected_pieces = reference_chunks(
        read(small, "documents")[["doc_id", "text"]].itertuples(index=False),
        ids_of,
        4096,
    )
    assert_same_rows(
        placements.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces],
    )
    placements = to_sorted_pandas(placements)
    assert_contiguous(placements, 4096)
    assert placements.sequence_id.nunique() <= placements.length.sum() / 4096 + 4


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(table, length):
    with pytest.raises(Exception, match="can't go in a sequence of 8"):
        pack_pieces(table([(length,)], "length long"), 8).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not queries.packed_pieces(spark, write_corpus(tmp_path)).collect()
