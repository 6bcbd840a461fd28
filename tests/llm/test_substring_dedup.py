import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm import queries
from tapeloom.llm.substring_dedup import SubstringDedup
from tapeloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    run_reference_sql,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows

SYMBOL_STRATEGY = st.text("ab", max_size=14)


def brute_force_dedup(rows, n):
    """Yield (doc_id, remaining words, removed word count) for each row by comparing all n-word windows."""
    doc_words = [words_of(text) for _, text in rows]
    doc_windows = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in doc_words
    ]
    min_doc_ids = {}
    for (doc_id, _), windows in zip(rows, doc_windows):
        for window in windows if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for (doc_id, text), windows in zip(rows, doc_windows):
        duplicate_starts = [
            i
            for i, window in enumerate(windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(n)
        }
        yield doc_id, [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ], len(removed_positions)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SYMBOL_STRATEGY, max_size=4), SYMBOL_STRATEGY, st.integers(0, 4))
def test_matching_statistics_consider_only_earlier_documents(passages, text, doc_id):
    expected = [
        max(
            stop - start
            for start in range(stop + 1)
            if text[start:stop] in "|".join(passages[:doc_id])
        )
        for stop in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton.build(enumerate(passages)).matching_statistics(text, doc_id)
        == expected
    )


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(6),
        SubstringDedup(
            6,
            passage_windows=7,
            shard_passages=5,
            broadcast_passages=9,
            visits_per_task=4,
        ),
        SubstringDedup(
            1, passage_windows=50, broadcast_passages=0, text_bytes_per_bucket=2000
        ),
    ],
    ids=["all broadcast", "some broadcast", "none broadcast"],
)
def test_removed_words_match_brute_force(table, dedup):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 30)
    duplicate_text = generate_text(rng, 90)
    texts = (
        [generate_text(rng, rng.randrange(60), vocabulary=3) for _ in range(40)]
        + [duplicate_text] * 40
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{generate_text(rng, 9)} {boilerplate}\n{generate_text(rng, 9)}"
        for _ in range(20)
    ]
    texts += [apply_random_edits(rng, duplicate_text, 9) for _ in range(10)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, duplicate_text),
        (None, boilerplate),
        rows[45],
        (rows[0][0], boilerplate),
    ]
    actual = dedup.transform(table(rows, TEXT_SCHEMA)).collect()
    assert sorted(
        ((row.doc_id, words_of(row.text), row.n_removed) for row in actual), key=repr
    ) == sorted(brute_force_dedup(rows, dedup.min_words), key=repr)


def test_preserves_remaining_text_and_other_columns(table):
    rows = [
        (1, "a b c x a b c"),
        (2, " keep\ta  b\nc\n\nthis  b c"),
        (3, None),
        (4, "a b c"),
    ]
    docs_df = with_conflicting_columns(table(rows, TEXT_SCHEMA), "n_words", "spans")
    actual = SubstringDedup(3).transform(docs_df).orderBy("doc_id").collect()
    assert [(row.text, row.n_words, row.n_removed, row.removed) for row in actual] == [
        ("a b c x a b c", 7, 0, []),
        (" keep\tthis  b c", 7, 3, [(1, 4)]),
        (None, 0, 0, []),
        ("", 3, 3, [(0, 3)]),
    ]
    assert {(row.id, row.spans, row["a.b"]) for row in actual} == {("clutter",) * 3}


def test_detects_duplicate_at_end_of_long_text(table):
    rng = random.Random(4)
    passage = generate_text(rng, 13)
    rows = [
        (doc_id, f"{generate_text(rng, 200_000 + doc_id)} {passage}")
        for doc_id in (1, 2)
    ]
    rows += [(3, "spam " * 100_000), (4, "spam " * 13)]
    result_df = (
        SubstringDedup()
        .transform(table(rows, TEXT_SCHEMA))
        .select("doc_id", "n_words", "n_removed")
    )
    assert_same_rows(
        result_df, [(1, 200_014, 0), (2, 200_015, 13), (3, 100_000, 0), (4, 13, 13)]
    )


def test_repeated_substrings_matches_reference_sql(spark, small, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        documents=list(
            enumerate([*EDGE_CASE_TEXTS, *[" ".join(EDGE_CASE_TEXTS[1:])] * 2])
        ),
    )
    for data_dir in (small, edge_case_dir):
        assert_same_rows(
            queries.repeated_substrings(spark, data_dir),
            run_reference_sql(data_dir, "repeated_substrings"),
        )


def test_empty_input_returns_no_rows(table):
    assert not SubstringDedup().transform(table([], TEXT_SCHEMA)).collect()
