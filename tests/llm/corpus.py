"""Small test corpora. All words, toxic terms and low-quality texts are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sources.small import create_local_df
from tests.helpers import to_arrow_table, save_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORDS = [
    "".join(syllables)
    for syllables in itertools.product("ba de ki lo mu ré sa tü".split(), repeat=3)
]
TOXIC_WORDS = ["grolk", "snarvel", "zibbot"]

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = "id row score label size entry weight target position key node kept vector count part rank serial".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return rng.choices(WORDS, k=n_words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def save(data_dir: Path | str, name: str, rows: Iterable[Sequence]) -> str:
    return save_table(data_dir, name, to_arrow_table(rows, SCHEMAS[name]))


def query_duckdb(data_dir: Path | str, sql: str):
    """Run a DuckDB query over the corpus tables in a directory and return an Arrow table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            conn.read_parquet(str(path)).create_view(name)
    return conn.sql(sql).to_arrow_table()


def generate_labelled_texts(n_texts: int, seed: int = 0) -> list[tuple[str, int, int]]:
    """Generate (text, quality, toxic) rows. Low-quality texts uppercase or repeat words; toxic ones add toxic terms."""
    rng, rows = random.Random(seed), []
    for _ in range(n_texts):
        words = random_words(rng, rng.randint(20, 200))
        is_high_quality = rng.random() < 0.8
        is_toxic = rng.random() < 0.2
        for _ in range(3 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        if not is_high_quality:
            corrupt_word = rng.choice(
                [lambda word: f"{word.upper()}!!", lambda word: f"{word} " * 6]
            )
            words = map(corrupt_word, words)
        rows.append((" ".join(words) + ".", int(is_high_quality), int(is_toxic)))
    return rows
