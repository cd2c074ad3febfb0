"""Text quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import lengths_to_offsets, pack
from hazeline.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from hazeline.llm.texts import (
    LETTER,
    NUMBER,
    SYMBOL,
    Texts,
    Words,
    make_text_udf,
    text_or_empty,
)
from hazeline.sources.scratch import temporary
from hazeline.standards import SEED

QUALITY_THRESHOLD = 0.3

# Feature layout: bias term, the knots of each statistic, hashed metadata, hashed words.
_N_STATISTICS = 14
_KNOTS = 7
_METADATA_BUCKETS = 1 << 12
_WORD_BUCKETS = 1 << 16
_METADATA_OFFSET = 1 + _N_STATISTICS * _KNOTS
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
N_FEATURES = _WORD_OFFSET + _WORD_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses alongside the text."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Long texts are not truncated.

        Null text is treated as empty, and null metadata is a category of its own. The score depends
        only on the text and metadata, so identical rows get identical scores.
        """
        machine = self.machine
        score_udf = make_text_udf(
            lambda *columns: pa.array(
                machine.probabilities(extract_features(*columns))
            ),
            "double",
        )
        return score_udf(*_input_columns(text, self.metadata))


def fit_quality(
    examples: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = 8,
    rounds: int = 3,
    seed: int = SEED,
) -> QualityModel:
    """Fit a model on the bounded ``text`` and ``label`` sample from :func:`~.examples.sample_labelled_examples`.

    ``metadata`` lists categorical columns or expressions, which must also be available when scoring.
    With no training examples, every text scores 0.5.
    """

    def pack_features(*columns: pa.Array) -> dict:
        rows = extract_features(*columns)
        return {
            "features": pack(rows.features, rows.offsets),
            "values": pack(rows.values, rows.offsets),
        }

    inputs = _input_columns("text", metadata)
    features = make_text_udf(pack_features, "features binary, values binary")(*inputs)
    train_df = examples.select(
        F.xxhash64(F.lit(seed), "label", *inputs).alias("lot"),
        "label",
        features.alias("row"),
    )
    with temporary(train_df.select("lot", "label", "row.*")) as train_df:
        return QualityModel(
            fit_factorisation_machine(train_df, N_FEATURES, rank, rounds, seed),
            metadata,
        )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") >= threshold)


def file_metadata(text: Column | str = "text") -> list[Column]:
    """Return file-level metadata for a text: its log2 byte-size bucket and whether it is pure ASCII."""
    n_bytes = F.octet_length(text_or_empty(text))
    return [F.floor(F.log2(n_bytes + 1)), n_bytes == F.length(text_or_empty(text))]


def _input_columns(
    text: Column | str, metadata: Sequence[Column | str]
) -> list[Column]:
    hashes = (F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    return [
        text_or_empty(text),
        *(F.pmod(value, F.lit(_METADATA_BUCKETS)) for value in hashes),
    ]


def extract_features(batch: pa.Array, *metadata_buckets: pa.Array) -> SparseRows:
    """Build sparse feature vectors for a batch of texts.

    Each text's word features form a unit-length vector. Each statistic is linearly interpolated
    between its two adjacent knots, so the model can learn a piecewise-linear response to it.
    """
    texts = Texts.of(batch)
    all_rows = np.arange(len(batch))
    words = texts.words()
    hashed = replace(words, codes=_case_insensitive_hashes(words)[words.codes])
    text_indices, hashes, counts = hashed.bags()

    position = np.sqrt(
        np.clip(
            compute_text_statistics(texts, words, hashed, text_indices, counts), 0, 1
        )
    ) * (_KNOTS - 1)
    knot = np.minimum(position.astype(int), _KNOTS - 2)
    lower_knot_features = 1 + _KNOTS * np.arange(_N_STATISTICS)[:, None] + knot
    indicators = np.array(
        [
            np.zeros_like(all_rows),
            *(_METADATA_OFFSET + column.to_numpy() for column in metadata_buckets),
        ]
    )
    fixed_features = np.vstack(
        [indicators, lower_knot_features, lower_knot_features + 1]
    )
    weights = np.vstack(
        [np.ones(indicators.shape), knot + 1 - position, position - knot]
    )

    features = np.append(
        fixed_features.T, _WORD_OFFSET + hashes % _WORD_BUCKETS
    ).astype(np.int32)
    values = np.append(weights.T, np.sqrt(counts / words.lengths[text_indices])).astype(
        np.float32
    )
    text_indices = np.append(np.repeat(all_rows, len(fixed_features)), text_indices)
    order = np.argsort(text_indices, kind="stable")
    return SparseRows(
        features[order], values[order], lengths_to_offsets(np.bincount(text_indices))
    )


def _case_insensitive_hashes(words: Words) -> np.ndarray:
    """Return a case-insensitive 32-bit hash of each vocabulary entry."""
    return (
        replace(words, vocabulary=pc.utf8_lower(words.vocabulary)).hashes() >> 32
    ).astype(np.int64)


def compute_text_statistics(
    texts: Texts,
    words: Words,
    hashed: Words,
    bag_text_indices: np.ndarray,
    bag_counts: np.ndarray,
) -> np.ndarray:
    """Return one row per statistic and one column per text. Each value is a ratio or a log-scaled size up to 1."""
    n_texts = len(words.lengths)
    text_indices = words.owners()
    n_words = np.maximum(words.lengths, 1)
    char_classes = texts.kinds()
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    line_starts, line_ends = texts.runs(texts.data != ord("\n"))
    lines = texts.words_at(line_starts, line_ends)
    n_lines = np.maximum(lines.lengths, 1)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def word_ratio(vocabulary_mask: pa.Array) -> np.ndarray:
        return (
            count_per_text(
                vocabulary_mask.to_numpy(zero_copy_only=False)[words.codes],
                words.offsets,
            )
            / n_words
        )

    same_text = text_indices[1:] == text_indices[:-1]
    bigrams = replace(
        words,
        codes=(hashed.codes * 31 + np.append(0, hashed.codes[:-1] * same_text)) % 2**32,
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, bag_text_indices, bag_counts)
    statistics = {
        "words": np.log2(n_words) / 16,
        "bytes per word": np.log2(n_bytes / n_words) / 6,
        "words per line": np.log2(1 + n_words / n_lines) / 10,
        "letters": count_per_text(char_classes == LETTER, texts.offsets) / n_bytes,
        "numbers": count_per_text(char_classes == NUMBER, texts.offsets) / n_bytes,
        "symbols": count_per_text(char_classes == SYMBOL, texts.offsets) / n_bytes,
        "words that are not all letters": word_ratio(
            pc.invert(pc.utf8_is_alpha(words.vocabulary))
        ),
        "words in capitals": word_ratio(pc.utf8_is_upper(words.vocabulary)),
        "repeated words": (
            words.lengths - np.bincount(bag_text_indices, minlength=n_texts)
        )
        / n_words,
        "repeats of the commonest word": np.maximum(top_word_counts - 1, 0) / n_words,
        "immediate repeats": count_per_text(
            same_text & (hashed.codes[1:] == hashed.codes[:-1]), words.offsets
        )
        / n_words,
        "repeated pairs of words": (
            words.lengths - np.bincount(bigrams.bags()[0], minlength=n_texts)
        )
        / n_words,
        "repeated lines": (
            lines.lengths - np.bincount(lines.bags()[0], minlength=n_texts)
        )
        / n_lines,
        "unfinished lines": count_per_text(
            ~np.isin(texts.data[line_ends - 1], list(b".!?")), lines.offsets
        )
        / n_lines,
    }
    return np.stack(list(statistics.values()))
