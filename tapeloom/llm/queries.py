"""Queries that run the corpus operators with production settings on full tables in a data directory.

When an operator's output is as large as the corpus, the query returns digests instead so runs can be compared.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.byte_bpe import BytePairCodec
from tapeloom.llm.columns import text_or_empty, expand_struct
from tapeloom.llm.embedding_dedup import find_near_duplicate_vectors
from tapeloom.llm.jaccard_join import JaccardJoin
from tapeloom.llm.language_model import score_documents
from tapeloom.llm.packing import split_into_pieces, pack_pieces
from tapeloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from tapeloom.llm.substring_dedup import SubstringDedup
from tapeloom.llm.tables import in_fold, load
from tapeloom.llm.token_ids import ID_TYPE, vocabulary_path
from tapeloom.llm.token_ledger import TokenCounter, make_token_counter, count_words
from tapeloom.llm.top_k_search import to_integers, top_inner_products
from tapeloom.llm.toxicity import ToxicityModel
from tapeloom.llm.word_bpe import word_encoder
from tapeloom.workspace import spread

SQL_FOLDER = Path(__file__).with_name("sql")

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and component within its label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), threshold=0.93
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and SHA-256 digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))
    docs = spread(load(spark, data_dir, "documents").select("doc_id", "text"))
    return expand_struct(docs, codec.round_trip("text")).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a SHA-256 of the single-spaced result."""
    docs = SubstringDedup(min_words=13).transform(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = F.regexp_replace(
        text_or_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, with vectors quantised to 1/256."""
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", to_integers("embedding", 256)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven folds."""
    return score_documents(
        load(spark, data_dir, "documents"), held_out=in_fold(2, 7), order=3
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 4,096 word-level tokens and add the CRC-32 of each piece's ``ids``."""
    encoder = word_encoder(docs.sparkSession, vocabulary_path(WORD_VOCABULARY))
    return split_into_pieces(docs, encoder, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's sequence ID and offset."""
    return pack_pieces(document_pieces(load(spark, data_dir, "documents")).drop("ids"))


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return ToxicityModel.fit(
        docs, load(docs.sparkSession, data_dir, "labels").filter(~in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(docs, data_dir).transform(docs)
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted", "passages"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(n=5, threshold=0.8).classes(load(spark, data_dir, "documents"))


def token_counters(spark: SparkSession) -> dict[str, TokenCounter]:
    """Return the token counters used for the corpus, keyed by tokenizer version."""
    encoder = word_encoder(spark, vocabulary_path(WORD_VOCABULARY))
    return {
        "whitespace": count_words,
        Path(WORD_VOCABULARY).stem: make_token_counter(encoder),
    }


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, plus counts and a SHA-256 for the three pattern kinds."""

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    docs = spread(load(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", find_secrets("text", with_names=True).alias("findings")
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_findings(filter_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings("findings").alias("spans"),
    )
