"""Text features and document models for DataFrames with ``id`` and ``text`` columns. Vocabularies stay distributed."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import sum_or_zero
from tapeloom.functions.numeric import square
from tapeloom.functions.text import tokens
from tapeloom.functions.vectors import arg_max, softmax
from tapeloom.ml.empty import count_training_rows
from tapeloom.ml.lda import fit_lda
from tapeloom.ml.passes import MAX_GROUPS
from tapeloom.operators.joins import join_summary, with_group_aggregates
from tapeloom.operators.ordering import with_positions
from tapeloom.workspace import collect_bounded, materialize, repartition_by_keys


def token_counts(documents: DataFrame, ngram: int = 1) -> DataFrame:
    """Count each ``token`` per document as ``n_uses``. A document without tokens yields one row with a null token.

    If ``ngram`` is above 1, tokens are word n-grams of that length. The result stays partitioned by document, so
    further per-document operations need no shuffle.
    """
    passthrough_cols = [name for name in documents.columns if name != "text"]
    tokenised = repartition_by_keys(documents, "id").withColumn("words", tokens("text"))
    if ngram > 1:
        start_words = F.slice(
            "words", 1, F.greatest(F.size("words") - ngram + 1, F.lit(0))
        )
        ngrams = F.transform(
            start_words, lambda _, i: F.array_join(F.slice("words", i + 1, ngram), " ")
        )
        tokenised = tokenised.withColumn("words", ngrams)
    exploded = tokenised.select(
        *passthrough_cols, F.explode_outer("words").alias("token")
    )
    return exploded.groupBy(*passthrough_cols, "token").agg(
        F.count("token").alias("n_uses")
    )


def tf_idf(documents: DataFrame, ngram: int = 1) -> DataFrame:
    """Return token counts with document frequency ``n_documents`` and a smoothed, L2-normalised TF-IDF ``weight``."""
    counts = materialize(token_counts(documents, ngram).dropna(subset="token"))
    idf = F.log((1 + documents.count()) / (1 + F.col("n_documents"))) + 1
    df = with_group_aggregates(counts, ["token"], {"n_documents": F.count("*")})
    df = df.withColumn("weight", F.col("n_uses") * idf)
    return df.withColumn(
        "weight",
        F.col("weight")
        / F.sqrt(F.sum(square("weight")).over(Window.partitionBy("id"))),
    )


def hashed_features(documents: DataFrame, n_buckets: int = 2**20) -> DataFrame:
    """Return a sparse vector of signed token counts per document, as ascending ``buckets`` and non-zero ``weights``.

    A token's hash gives its bucket and its sign, so colliding tokens cancel on average and no vocabulary is needed.
    """
    token_hash = F.xxhash64("token")
    buckets = token_counts(documents).groupBy(
        "id", F.pmod(token_hash, F.lit(n_buckets)).cast("int").alias("bucket")
    )
    buckets = buckets.agg(
        F.sum("n_uses").alias("n_tokens"),
        F.count("token").alias("n_distinct"),
        F.sum(F.when(token_hash < 0, -F.col("n_uses")).otherwise(F.col("n_uses")))
        .cast("int")
        .alias("weight"),
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.col("weight") != 0, F.struct("bucket", "weight")))
    )
    vectors = buckets.groupBy("id").agg(
        *[F.sum(name).cast("int").alias(name) for name in ("n_tokens", "n_distinct")],
        entries.alias("entries"),
    )
    return vectors.withColumns(
        {"buckets": F.col("entries.bucket"), "weights": F.col("entries.weight")}
    ).drop("entries")


def classify_unlabelled(documents: DataFrame, label: str) -> DataFrame:
    """Return the ``predicted`` class and its ``probability`` for each document with a null label.

    Uses multinomial naive Bayes with add-one smoothing. The model is a DataFrame with one row per token that is joined
    to the documents, so the vocabulary has no size limit.
    """
    is_labelled = F.col(label).isNotNull()
    class_sizes = dict(
        sorted(
            collect_bounded(
                documents.filter(is_labelled).groupBy(label).count(),
                MAX_GROUPS,
                "classes",
            )
        )
    )
    if not class_sizes:
        null_predictions = {
            "predicted": F.col(label),
            "probability": F.lit(None).cast("double"),
        }
        return documents.withColumns(null_predictions).select("id", *null_predictions)
    counts = materialize(token_counts(documents))
    count_cols = [f"uses{i}" for i in range(len(class_sizes))]
    class_counts = [
        sum_or_zero(F.when(F.col(label) == class_value, F.col("n_uses")))
        for class_value in class_sizes
    ]
    model = (
        counts.filter(is_labelled)
        .dropna(subset="token")
        .groupBy("token")
        .agg(*class_counts)
        .toDF("token", *count_cols)
    )
    vocab_size, *class_totals = model.agg(
        F.count("*"), *map(sum_or_zero, count_cols)
    ).first()

    log_scores = [
        math.log(size)
        + sum_or_zero(
            F.col("n_uses") * (F.log1p(name) - math.log(max(total + vocab_size, 1)))
        )
        for size, name, total in zip(
            class_sizes.values(), count_cols, class_totals, strict=True
        )
    ]
    unlabelled_tokens = join_summary(
        counts.filter(~is_labelled), model, ["token"], "left"
    )
    scored = unlabelled_tokens.groupBy("id").agg(F.array(*log_scores).alias("logs"))
    # Compare with a tolerance so that floating-point error from summation order cannot decide a tie.
    is_best = F.transform(
        "logs", lambda score: score >= F.col("best") - 1e-12 * F.abs("best")
    )
    return scored.withColumn("best", F.array_max("logs")).select(
        "id",
        F.get(F.lit(list(class_sizes)), arg_max(is_best)).alias("predicted"),
        F.array_max(softmax("logs")).alias("probability"),
    )


@dataclass(frozen=True)
class TopicModel:
    """Latent Dirichlet allocation over the tokens that occur in at least two documents and at most half of them."""

    model: LDAModel
    vocabulary: DataFrame
    vectors: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_themes: int,
        max_words: int = 2_000_000,
        steps: int = 20,
        seed: int = 0,
    ) -> TopicModel:
        """Fit by variational Bayes for ``steps`` iterations, each with a batch as large as the whole corpus.

        Each task holds the full topic-term matrix in memory, so a vocabulary larger than ``max_words`` raises
        ``ValueError``.
        """
        counts = materialize(token_counts(documents).dropna(subset="token"))
        n_documents = documents.count()
        eligible_tokens = (
            counts.groupBy("token")
            .count()
            .filter(F.col("count").between(2, n_documents / 2))
        )
        vocabulary = with_positions(eligible_tokens, [F.desc("count"), "token"]).select(
            "token", "position"
        )
        vocab_size = count_training_rows(vocabulary)
        if vocab_size > max_words:
            raise ValueError(
                f"the vocabulary has {vocab_size:,} tokens; raise max_words if such a model fits in memory"
            )
        token_ids = F.flatten(
            F.collect_list(
                F.array_repeat(
                    F.col("position").cast("string"), F.col("n_uses").cast("int")
                )
            )
        )
        corpus = (
            repartition_by_keys(join_summary(counts, vocabulary, ["token"]), "id")
            .groupBy("id")
            .agg(token_ids.alias("slots"))
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            np.arange(vocab_size).astype(str).tolist(), "slots", "features"
        )
        vectors = vectorizer.transform(corpus).select(
            "id", F.size("slots").alias("n_tokens"), "features"
        )
        vectors = materialize(vectors.sortWithinPartitions("id"))
        lda = LDA(
            k=n_themes,
            maxIter=steps,
            subsamplingRate=1.0,
            learningOffset=1.0,
            seed=seed,
        )
        return cls(fit_lda(lda, vectors), vocabulary, vectors)

    def shares(self) -> DataFrame:
        """Return each training document's topic distribution (``theme_shares``) and dominant topic (``main_theme``)."""
        topic_distribution = vector_to_array(F.col("topicDistribution"))
        document_topics = self.model.transform(self.vectors).withColumn(
            "theme_shares", topic_distribution
        )
        return document_topics.select(
            "id",
            "n_tokens",
            "theme_shares",
            arg_max("theme_shares").alias("main_theme"),
        )

    def leading_words(self, n_terms: int) -> DataFrame:
        """Return the ``n_terms`` highest-weighted tokens for each topic."""
        terms = F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias(
            "place", "term"
        )
        top_terms = self.model.describeTopics(n_terms).select("topic", terms)
        top_terms = top_terms.select("topic", F.col("place") + 1, "term.*").toDF(
            "theme", "word_rank", "position", "weight"
        )
        return self.vocabulary.join(F.broadcast(top_terms), "position").select(
            "theme", "word_rank", "token", "weight"
        )
