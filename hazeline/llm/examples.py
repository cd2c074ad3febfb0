"""Document fold assignment and labelled training examples for classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.order_minhash import OrderMinHash
from hazeline.llm.texts import text_or_empty
from hazeline.operators.joins import join_lookup
from hazeline.operators.sampling import exact_sample
from hazeline.sources.scratch import materialize

MAX_EXAMPLES = 50_000

# Texts that share half their shingles collide in at least one bucket about 90% of the time.
_COARSE_MINHASH = OrderMinHash(sample=2, n_buckets=8)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return distinct ``text`` and ``label`` rows for a deterministic uniform sample of labelled ids.

    At most ``max_examples`` ids are sampled. Null ids and labels other than 0 or 1 are ignored, and
    conflicting labels resolve to 1. ``keep`` lists extra ``docs_df`` columns to retain, such as metadata.
    """
    valid_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_df = valid_df.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    valid_df = materialize(
        valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_df = materialize(exact_sample(valid_df, max_examples, key=["doc_id"]))
    texts_df = docs_df.select("doc_id", text_or_empty("text").alias("text"), *keep)
    return (
        join_lookup(texts_df, sampled_df, "doc_id")
        .select("text", "label", *keep)
        .distinct()
    )


def deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Drop examples that share a label and MinHash bucket with a lower-hash example. Expects materialized input.

    This prevents a text with hundreds of near duplicates from being overweighted in training.
    """
    examples_df = examples_df.withColumn("lot", F.xxhash64("text", "label"))
    buckets_df = examples_df.select(
        "lot",
        "label",
        F.explode_outer(_COARSE_MINHASH.of("text")["buckets"]).alias("bucket"),
    )
    lowest_hash = F.min("lot").over(
        Window.partitionBy("label", F.coalesce("bucket", "lot"))
    )
    duplicates_df = (
        buckets_df.withColumn("first", lowest_hash)
        .filter("lot > first")
        .select("lot")
        .distinct()
    )
    return join_lookup(examples_df, materialize(duplicates_df), "lot", "anti").drop(
        "lot"
    )
