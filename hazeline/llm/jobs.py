"""Corpus jobs that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.bpe import Tokenizer
from hazeline.llm.chat import format_conversations
from hazeline.llm.examples import MAX_EXAMPLES, in_fold, sample_labelled_examples
from hazeline.llm.language_model import fit_language_model
from hazeline.llm.mixing import Recipe, plan_mix
from hazeline.llm.near_dedup import SimilarityConfig, find_near_duplicates
from hazeline.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    file_metadata,
    fit_quality,
)
from hazeline.llm.search import quantize, top_k
from hazeline.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from hazeline.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from hazeline.llm.vector_dedup import find_near_vectors

__all__ = [
    "language_model_scores",
    "toxicity_scores",
    "quality_scores",
    "near_duplicate_classes",
    "near_duplicate_vectors",
    "nearest_vectors",
    "source_mix",
    "url_verdicts",
    "token_digests",
    "chat_transcripts",
]

RECIPE = Recipe(weights=(1, 2, 3), budget=1.0, max_epochs=3)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a hidden Markov language model. One of seven folds is held out from training."""
    docs_df = read(spark, source, "documents").select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    return fit_language_model(docs_df.filter(~F.col("held_out"))).score(
        docs_df, keep=["doc_id", "held_out"]
    )


def toxicity_scores(
    spark: SparkSession, source: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score every document for toxicity and list its toxic passages. A fifth of the labels is held out."""
    assessment = toxicity_model(spark, source, max_examples).assess("text")
    docs_df = read(spark, source, "documents").select(
        "doc_id", assessment.alias("assessment")
    )
    return docs_df.select(
        *_prediction_columns(F.col("assessment.score"), TOXICITY_THRESHOLD),
        "assessment.passages",
    )


def quality_scores(
    spark: SparkSession, source: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score every document for quality. A fifth of the labels is held out."""
    score = quality_model(spark, source, max_examples).score("text")
    docs_df = read(spark, source, "documents").select("doc_id", score.alias("score"))
    return docs_df.select(*_prediction_columns(F.col("score"), QUALITY_THRESHOLD))


def near_duplicate_classes(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, using five-word shingles."""
    return find_near_duplicates(
        read(spark, source, "documents"), SimilarityConfig(threshold)
    )


def near_duplicate_vectors(
    spark: SparkSession, source: str, threshold: float = 0.93
) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= ``threshold`` and mark one per connected component as kept."""
    return find_near_vectors(
        read(spark, source, "embeddings"), threshold, within="label"
    )


def nearest_vectors(
    spark: SparkSession,
    source: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top-k matches by quantized inner product for each ``vec_id`` divisible by ``query_every``."""
    vectors_df = read(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", scale).alias("embedding")
    )
    return top_k(vectors_df.filter(F.col("vec_id") % query_every == 0), vectors_df, k)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many times each document is sampled into a mix whose source weights cycle through 1, 2, 3."""
    return plan_mix(read(spark, source, "documents"), RECIPE)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page by its URL. URLs that match no rule are allowed."""
    return apply_url_rules(
        read(spark, source, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning token counts and checksums for auditing a tokenized corpus."""
    return tokenize_documents(read(spark, source, "documents"), tokenizer_dir).drop(
        "ids"
    )


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Format every conversation as a transcript whose loss mask selects the assistant's turns."""
    return format_conversations(read(spark, source, "conversations"))


def read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def quality_model(
    spark: SparkSession, source: str, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a classifier on ``labels.quality``. Metadata is derived from the text to avoid source or language bias."""
    return fit_quality(
        _training_examples(spark, source, "quality", max_examples), file_metadata()
    )


def toxicity_model(
    spark: SparkSession, source: str, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a classifier on ``labels.toxic``."""
    return fit_toxicity(_training_examples(spark, source, "toxic", max_examples))


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, SHA-256 digests of its token ids and decoded text, and packed ``ids``.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return docs_df.select(
        "doc_id", tokenizer.round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        "tokens.ids",
    )


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _training_examples(
    spark: SparkSession, source: str, label: str, max_examples: int
) -> DataFrame:
    train_labels_df = read(spark, source, "labels").filter(~_is_held_out())
    return sample_labelled_examples(
        read(spark, source, "documents"), train_labels_df, label, max_examples
    )


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        F.col("doc_id"),
        _is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]
