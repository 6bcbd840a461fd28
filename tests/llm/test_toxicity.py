import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm import queries
from tapeloom.llm.segments import ExtremeValueDistribution, find_maximal_segments
from tapeloom.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import area_under_roc, assert_same_rows, to_sorted_pandas, read

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used as test data.
INSULTS = ["grumbat", "snörk", "blightfool", "blightworm", "blighthead"]


def generate_toxic_text(rng, n_words):
    return " ".join(
        rng.choice(INSULTS) if i % 15 == 3 else generate_text(rng, 1, 600)
        for i in range(n_words)
    )


def reference_maximal_segments(scores, start, stop):
    """Find maximal segments by brute force: take the highest-scoring span (shortest on ties), then recurse on each side."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, a),
            (a, b, total),
            *reference_maximal_segments(scores, b, stop),
        ]
        if total > 0
        else []
    )


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(14)
    toxic_text = f"{generate_toxic_text(rng, 200)} harmless"
    texts = [generate_text(rng, 80, 600) for _ in range(500)] + [
        generate_toxic_text(rng, 80) for _ in range(60)
    ]
    texts += [toxic_text] * 100 + [
        apply_random_edits(rng, toxic_text, 1) for _ in range(100)
    ]
    docs = [
        *enumerate(texts),
        (None, "w1"),
        (900, None),
        (901, "w1"),
        (902, "w1"),
        (1, texts[1]),
    ]
    labels = [(doc_id, int(doc_id >= 500)) for doc_id in range(len(texts))] + [
        (None, 1),
        (900, 0),
        (901, None),
        (902, 7),
        (999, 1),
    ]
    docs = with_conflicting_columns(table(docs, TEXT_SCHEMA), "toxic", "fold")
    labels = with_conflicting_columns(table(labels, LABEL_SCHEMA), "text")
    return ToxicityModel.fit(docs, labels)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=16))
def test_find_maximal_segments_matches_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, dtype=float)
    ) == reference_maximal_segments(scores, 0, len(scores))


def test_extreme_value_distribution_is_calibrated_across_lengths():
    rng = np.random.default_rng(15)
    lengths = np.repeat([300, 3000], 600)
    max_scores = np.array(
        [
            max(
                segment.score
                for segment in find_maximal_segments(rng.normal(-1, 1, size=n))
            )
            for n in lengths
        ]
    )
    distribution = ExtremeValueDistribution.fit(max_scores, lengths)
    assert distribution.decay == pytest.approx(2, rel=0.15)
    for length in (300, 3000):
        assert (
            0.06
            < (
                np.exp(-distribution.surprise(max_scores[lengths == length], length))
                < 0.1
            ).mean()
            < 0.14
        )


def test_locates_all_toxic_passages_in_long_text(model, table):
    rng = random.Random(16)
    first = "Grumbat, w1 «SNÖRK» grumbat,blightfool snörk grumbat"
    second = "snörk w2 " * 7 + "blightworm"
    text = f"é🙂 {generate_text(rng, 150_000, 600)} {first}! {generate_text(rng, 150_000, 600)} {second}"
    result = model.transform(table([(1, text)], TEXT_SCHEMA)).first()
    assert result.predicted == 1
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]


def test_edge_case_and_clean_texts_score_lowest_and_columns_are_preserved(model, table):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "harmless " * 50]),
        *[(None, "grumbat snörk grumbat")] * 2,
    ]
    docs_df = with_conflicting_columns(table(rows, TEXT_SCHEMA), "predicted")
    scored = to_sorted_pandas(model.transform(docs_df))
    assert scored.predicted.tolist() == [0] * (len(rows) - 2) + [1, 1]
    assert (
        scored.score.nunique() == 2
        and scored.score.between(0, 1).all()
        and set(scored["a.b"]) == {"clutter"}
    )
    assert_same_rows(model.keep_clean(docs_df), docs_df.where("doc_id is not null"))


def test_held_out_metrics_meet_thresholds(spark, medium):
    scored = (
        to_sorted_pandas(queries.toxicity_scores(spark, medium))
        .merge(read(medium, "labels"))
        .query("held_out")
    )
    assert area_under_roc(scored.score, scored.toxic) > 0.95
    assert (
        scored.predicted[scored.toxic == 1].mean() > 0.9
        and scored.predicted[scored.toxic == 0].mean() < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    labels = read(small, "labels").itertuples(index=False)
    flipped_labels = [
        (doc_id, quality, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, quality, toxic in labels
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=list(read(small, "documents").itertuples(index=False)),
        labels=flipped_labels,
    )
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, data_dir).drop("passages")
            for data_dir in (small, flipped_dir)
        )
    )


def test_model_without_training_data_predicts_non_toxic(table):
    docs_df = table([(1, "grumbat")], TEXT_SCHEMA)
    untrained_model = ToxicityModel.fit(docs_df, table([], LABEL_SCHEMA))
    assert untrained_model.transform(docs_df).first().predicted == 0
    assert not untrained_model.transform(table([], TEXT_SCHEMA)).collect()
