"""Test post cleaning, metadata parsing and text features. The inline posts are synthetic test data."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tapeloom.ml.text import TopicModel, token_counts
from tapeloom.plans import posts
from tapeloom.sources.nested_json import flatten_records, find_malformed_rows
from tests.support import assert_same_rows, column, to_sorted_pandas, read, write_tables


def test_strips_headers_signatures_and_quotes(spark, tmp_path):
    cases = {
        "From: a\n\nbuy\n> sell\nAl writes: no\n| old\nhold\n-- \nAl\n": "buy\nhold",
        "no blank line": "",
        "h\n\n  kept as it is \n": "  kept as it is \n",
        "h\n\n\n--\nonly a first divider": "\n--\nonly a first divider",
        "h\n\n one\n\ntwo\n\t\nthree": "one\n\ntwo",
        "h\n\nIn article 5\n In article 5\nWrote: x\n- -": " In article 5\nWrote: x\n- -",
        None: None,
    }
    data = write_tables(
        tmp_path,
        board_posts=[{"post_id": i, "body": body} for i, body in enumerate(cases)],
    )
    expected = [
        (i, clean, body and len(body) - len(clean))
        for i, (body, clean) in enumerate(cases.items())
    ]
    assert_same_rows(posts.stripped_post_bodies(spark, data), expected)


def test_stripping_matches_regex_reference(spark, data):
    def strip_body(body):
        text = "".join(body.split("\n\n", 1)[1:])
        match = re.fullmatch(r"(?s)(.*)\n[^\S\n]*-*[^\S\n]*(\n.*)?", text.strip())
        quote_regex = (
            r"^(In article|Quoted from|[|>])|writes in|(writes|wrote|says|said):"
        )
        return "\n".join(
            line
            for line in (match[1] if match else text).split("\n")
            if not re.search(quote_regex, line)
        )

    rows = read(data, "board_posts")
    expected = rows[["post_id"]].assign(
        clean_body=rows.body.map(strip_body, na_action="ignore")
    )
    assert_same_rows(
        posts.stripped_post_bodies(spark, data).drop("n_removed"), expected
    )


def test_mentions_parse_integers_strictly_and_quarantine_malformed_json(
    spark, tmp_path
):
    documents = [
        '{"author": {"karma": "7"}, "mentions": [{"symbol": "\\u00c4", "view": {"days": 2.0}}, '
        'null, {"view": {"days": -3}}]}',
        '{"mentions": [{"symbol": "A"}]} trailing',
        '{"mentions": [{"symbol": "A"}]}}',
        "{'mentions': [{'symbol': 'A'}]}",
        '{"mentions": {"symbol": "A"}}',
        "[1]",
        None,
    ]
    data = write_tables(
        tmp_path,
        board_posts=[
            {"post_id": i, "meta_json": text} for i, text in enumerate(documents)
        ],
    )
    expected = [
        (0, 1, "Ä", None, None, None, None),
        (0, 2, *[None] * 5),
        (0, 3, None, None, -3, None, None),
    ]
    assert_same_rows(posts.post_mentions(spark, data, str(tmp_path)), expected)
    assert sorted(pd.read_parquet(tmp_path / "quarantine").post_id) == [1, 2, 3]


def test_hashed_features_preserve_token_counts(spark, data):
    bodies = read(data, "board_posts").sort_values("post_id").body.fillna("")
    term_counts = [Counter(re.findall(r"\w\w+", body.lower())) for body in bodies]
    actual = to_sorted_pandas(posts.hashed_post_features(spark, data))
    assert list(actual.n_tokens) == [counts.total() for counts in term_counts]
    assert list(actual.n_distinct) == list(map(len, term_counts))
    assert actual.buckets.map(len).sum() >= 0.98 * actual.n_distinct.sum()
    for counts, buckets, weights in zip(term_counts, actual.buckets, actual.weights):
        assert (np.diff(buckets) > 0).all()
        assert len(buckets) < len(counts) or sorted(abs(weights)) == sorted(
            counts.values()
        )


def test_bigram_counts(table):
    counts = token_counts(
        table([(1, "Up up UP x go"), (2, "alone")], "id int, text string"), ngram=2
    )
    assert_same_rows(counts, [(1, "up up", 2), (1, "up go", 1), (2, None, 0)])


def test_topic_classifier_returns_null_without_labels_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    unlabelled = [{"post_id": 1, "body": "unseen words"}]
    unlabelled_dir = write_tables(tmp_path / "alone", board_posts=unlabelled)
    assert_same_rows(
        posts.post_topic_classifier(spark, unlabelled_dir), [(1, None, None)]
    )
    labelled = [
        {"post_id": 2, "topic": "b", "body": "aa"},
        {"post_id": 3, "topic": "a"},
    ]
    tied_dir = write_tables(tmp_path / "tied", board_posts=unlabelled + labelled)
    assert_same_rows(posts.post_topic_classifier(spark, tied_dir), [(1, "a", 0.5)])


def test_topic_model_recovers_moderator_labels(spark, medium, tmp_path):
    actual = to_sorted_pandas(posts.post_topics(spark, medium, str(tmp_path))).merge(
        read(medium, "board_posts")
    )
    np.testing.assert_allclose(np.stack(actual.theme_shares).sum(axis=1), 1)
    assert (np.stack(actual.theme_shares).argmax(axis=1) == actual.main_theme).all()
    contingency = pd.crosstab(actual.main_theme, actual.topic)
    assert contingency.max(axis=1).sum() >= 0.5 * contingency.sum().sum()
    assert len(pd.read_parquet(tmp_path / "themes")) == 100


def test_topic_model_uses_exact_vocabulary_and_no_subsampling(table):
    texts = table(
        [(i, f"w{i // 2} w{i // 2} everywhere once{i}") for i in range(40)],
        "id int, text string",
    )
    topic_model = TopicModel.fit(texts, n_themes=2, steps=2)
    assert (topic_model.model.vocabSize(), topic_model.model.getSubsamplingRate()) == (
        20,
        1.0,
    )
    assert column(topic_model.shares(), "n_tokens") == [2] * 40
    with pytest.raises(ValueError, match="the vocabulary has 20 tokens"):
        TopicModel.fit(texts, n_themes=2, max_words=19)


def test_json_allows_duplicate_keys_and_rejects_trailing_content(table):
    texts = [
        '{"mentions":[{"symbol":"A"}]},"x":1',
        '{"mentions":[{"symbol":"A"}]},"complete":true}',
        "",
        "{'t':1}",
    ]
    texts += [
        '{"mentions":[{"symbol":"B"}],"t":1,"t":2}',
        '{"mentions":[{"symbol":"X","symbol":"C"}]}',
        "null",
        None,
    ]
    df = table(list(enumerate(texts)), "id int, meta string")
    actual = flatten_records(
        df, ["id"], "meta", "mentions", {"symbol": "string"}, {"t": "bigint"}
    )
    assert_same_rows(actual, [(4, 1, "B", 2), (5, 1, "C", None)])
    assert column(find_malformed_rows(df, "meta"), "id") == [0, 1, 2, 3]
