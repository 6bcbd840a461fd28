import numpy as np
import pyarrow as pa

from tapeloom.llm import tasks
from tapeloom.llm.words import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of


def test_argsort_hashes_matches_stable_sort_when_only_low_bits_differ():
    hashes = np.random.default_rng(20).choice(
        np.array([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1], np.uint64), 500
    )
    assert (
        tasks.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )


def test_unpack_handles_sliced_array():
    values, offsets = tasks.unpack(
        tasks.pack(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_rebatch_by_group_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in tasks.rebatch_by_group(batches, ["key"])
    ] == [[1], [2, 2, 2, 3], [4]]


def test_words_are_split_on_ascii_whitespace_only():
    words = split_words(pa.array(EDGE_CASE_TEXTS)[1:])
    actual = np.split(np.asarray(words.vocabulary)[words.codes], words.offsets[1:-1])
    assert [doc_words.tolist() for doc_words in actual] == [
        words_of(text) for text in EDGE_CASE_TEXTS[1:]
    ]
