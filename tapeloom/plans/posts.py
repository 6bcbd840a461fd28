"""Metadata extraction, text processing and topic modelling for message-board posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.temporal import (
    calendar_fields,
    floor_time,
    round_time,
    parse_time,
)
from tapeloom.functions.text import strip_header, strip_quotations, strip_signature
from tapeloom.ml.empty import empty_if_unfittable
from tapeloom.ml.text import TopicModel, classify_unlabelled, hashed_features, tf_idf
from tapeloom.sources.nested_json import flatten_records, find_malformed_rows
from tapeloom.sources.tables import load
from tapeloom.workspace import new_scratch_path, spread


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        load(spark, data_dir, "board_posts")
        .select("post_id", "body", *columns)
        .toDF("id", "text", *columns)
    )


def post_mentions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per security mentioned in a post. Write posts with malformed JSON to ``<output>/quarantine``."""
    posts = load(spark, data_dir, "board_posts").select("post_id", "meta_json")
    find_malformed_rows(posts, "meta_json").write.parquet(
        f"{output or new_scratch_path(spark, 'mentions')}/quarantine"
    )
    return flatten_records(
        posts,
        ["post_id"],
        "meta_json",
        record_path="mentions",
        fields={"symbol": "string", "view.stance": "string", "view.days": "bigint"},
        meta={"author.handle": "string", "author.karma": "bigint"},
        number="mention_no",
    )


def stripped_post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the header, signature and quoted text from each post body."""
    posts = spread(load(spark, data_dir, "board_posts")).withColumn(
        "clean_body", F.col("body")
    )
    for strip_fn in (strip_header, strip_signature, strip_quotations):
        posts = posts.withColumn("clean_body", strip_fn("clean_body"))
    return posts.select(
        "post_id",
        "clean_body",
        (F.length("body") - F.length("clean_body")).alias("n_removed"),
    )


def post_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's timestamp to UTC from any of four formats and add calendar fields."""
    posts = load(spark, data_dir, "board_posts").select(
        "post_id", parse_time(F.trim("posted_text")).alias("posted_at")
    )
    hour = timedelta(hours=1)
    hour_cols = {
        "hour_floor": floor_time("posted_at", hour),
        "nearest_hour": round_time("posted_at", hour),
    }
    return posts.withColumns(calendar_fields("posted_at") | hour_cols)


def hashed_post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode posts as fixed-size sparse vectors of signed counts using feature hashing."""
    return hashed_features(_load_documents(spark, data_dir)).withColumnRenamed(
        "id", "post_id"
    )


def post_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each post."""
    return tf_idf(_load_documents(spark, data_dir)).withColumnsRenamed(
        {"id": "post_id", "n_documents": "n_posts"}
    )


def post_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for each unmoderated post with a classifier trained on the word counts of moderated posts."""
    predictions = classify_unlabelled(
        _load_documents(spark, data_dir, "topic"), "topic"
    )
    return predictions.toDF("post_id", "predicted_topic", "probability")


@empty_if_unfittable(
    "post_id bigint, n_tokens int, theme_shares array<double>, main_theme int"
)
def post_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each post's distribution over ten fitted topics. Write each topic's top terms to ``<output>/themes``."""
    model = TopicModel.fit(_load_documents(spark, data_dir), n_themes=10)
    model.leading_words(10).write.parquet(
        f"{output or new_scratch_path(spark, 'topics')}/themes"
    )
    return model.shares().withColumnRenamed("id", "post_id")
