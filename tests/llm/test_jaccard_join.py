import random

import numpy as np
import pytest

from tapeloom.llm import queries
from tapeloom.llm.jaccard_join import JaccardJoin
from tapeloom.llm.minhash import MinHashScheme, min_required_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, read


def brute_force_clusters(rows, n=5, threshold=0.8):
    doc_words = [words_of(text) if doc_id is not None else [] for doc_id, text in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in doc_words
    ]

    def is_similar(left, right):
        return (
            left
            and not left.isdisjoint(right)
            and len(left & right) / len(left | right) >= threshold
        )

    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    labels, previous = [doc_id for doc_id, _ in rows], None
    while labels != previous:
        previous = labels
        labels = [
            min([label, *(previous[j] for j in neighbours)])
            for label, neighbours in zip(previous, adjacency)
        ]
    return [
        (doc_id, label, len(neighbours), doc_id == label)
        for (doc_id, _), label, neighbours in zip(rows, labels, adjacency)
    ]


def generate_signature_pairs(scheme, n_pairs, n_shared, n_unique):
    """Return MinHash signatures for pairs of random sets, with pair i in rows 2i and 2i + 1."""
    values = np.random.default_rng(17).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    sets = np.stack([values[:, :-n_unique], values[:, n_unique:]], axis=1)
    return np.ascontiguousarray(
        scheme.signatures(
            sets.ravel(), np.arange(2 * n_pairs + 1) * (n_shared + n_unique)
        )
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_rows=6, block_shingles=400),
        JaccardJoin(n=2, threshold=0.5),
    ],
)
def test_clusters_and_link_counts_match_brute_force(table, join):
    rng = random.Random(18)
    base_text = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    boilerplate = generate_text(rng, 50)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [base_text] * 70
        + [apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(60)]
        + chain
        + EDGE_CASE_TEXTS * 2
    )
    texts += [f"{boilerplate} {generate_text(rng, n)}" for n in range(1, 30)] + [
        base_text.replace(" ", "\n "),
        base_text.upper(),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [(None, base_text), rows[80], (rows[0][0], boilerplate)]
    result_df = join.classes(
        with_conflicting_columns(table(rows, TEXT_SCHEMA), "class_id", "digest")
    )
    assert_same_rows(result_df, brute_force_clusters(rows, join.n, join.threshold))


def test_threshold_is_inclusive_and_exact_for_long_texts(table):
    words = [f"w{i}" for i in range(100_004)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:80_004])),
        (3, " ".join(words[-80_003:])),
    ]
    assert_same_rows(
        JaccardJoin().classes(table(rows, TEXT_SCHEMA)),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 3, 0, True)],
    )


def test_min_required_matches_follows_beta_posterior():
    grid = np.linspace(0, 1, 200_001)

    def posterior_tail_probability(matches):
        density = grid**matches * (1 - grid) ** (50 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(50, 0.8, 1e-4)
    assert (
        posterior_tail_probability(min_matches - 1)
        < 1e-4
        <= posterior_tail_probability(min_matches)
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    scheme = MinHashScheme(0.8, 1e-6)
    left = np.arange(0, 6000, 2)
    similar = generate_signature_pairs(scheme, 3000, 80, 10)
    dissimilar = generate_signature_pairs(scheme, 3000, 50, 25)
    assert len(scheme.prune(similar, left, left + 1)[0]) == 3000
    assert len(scheme.prune(dissimilar, left, left + 1)[0]) < 3
    first_match_counts = sum(
        scheme.first_agree_in(similar, left, left + 1, np.full(3000, band))
        for band in range(scheme.n_bands)
    )
    assert (first_match_counts == 1).all()


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(table):
    rows = [
        (5, "a b c"),
        (2, "a  b c"),
        (2, "a  b c"),
        (5, "other"),
        (7, None),
        (8, None),
        (None, "a b c"),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        with_conflicting_columns(table(rows, TEXT_SCHEMA))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(table(rows[2:], TEXT_SCHEMA))
    )


def test_near_duplicate_documents_matches_brute_force(spark, small):
    rows = list(read(small, "documents")[["doc_id", "text"]].itertuples(index=False))
    assert_same_rows(
        queries.near_duplicate_documents(spark, small), brute_force_clusters(rows)
    )


def test_empty_input_returns_no_rows(table):
    assert not JaccardJoin().classes(table([], TEXT_SCHEMA)).collect()
