"""Pipeline that turns raw documents into a tokenized training mix.

``sf_dir`` is a directory containing the Parquet tables ``documents`` and ``labels``. The classifiers
are trained on those tables, and each stage processes all of its input rows. Every stage except the
last preserves all input columns, regardless of name. Null text is treated as empty, and empty input
produces empty output; see each operator's docstring for other edge cases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.cli import main
from hazeline.llm import jobs
from hazeline.llm.mixing import mix_documents
from hazeline.llm.near_dedup import drop_near_duplicates
from hazeline.llm.quality import drop_low_quality
from hazeline.llm.toxicity import drop_toxic
from hazeline.sources.scratch import IterationState


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality. Nothing is dropped if there are no labels."""
    return drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Nothing is dropped if there are no labels."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each document appears zero to three times."""
    return mix_documents(docs, jobs.RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix, including duplicates, and decode it to compute a checksum."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_dedup", keep_originals),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back. The previous
    checkpoint and the stage's intermediate tables are then deleted, so disk usage does not accumulate.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance_by(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run}, program="corpus_pipeline.py")
