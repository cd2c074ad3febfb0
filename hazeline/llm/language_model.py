"""Score texts with a hidden Markov language model.

Each text is ASCII-lowercased, split into words and terminated with an end token. Hidden states emit
symbols: frequent tokens get a dedicated symbol, and the rest share one symbol per suffix bucket.
Within a bucket, token probabilities use add-one smoothing, with one pseudo-count reserved for unseen
tokens. Every training token therefore keeps its own probability, while the part of the model shipped
to each task stays bounded in size. Rare token counts stay in a DataFrame and are joined when scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import pack, splitmix64
from hazeline.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel, baum_welch
from hazeline.llm.texts import (
    Texts,
    Words,
    group_by_text,
    slice_by_bytes,
    make_text_udf,
    text_or_empty,
)
from hazeline.operators.joins import skew_join
from hazeline.sources.scratch import materialize, temporary, materialize_with_row_id
from hazeline.standards import SEED

# Words never contain spaces, so this token cannot collide with one.
END_TOKEN = " "

N_SUFFIX_BUCKETS = 1 << 10
MAX_SYMBOLS = 1 << 15

# Size limit for the vocabulary of most frequent training tokens, which is shipped to every task.
MAX_VOCABULARY_BYTES = 12 << 20

# Below this count, per-token emission probabilities would be mostly noise.
_MIN_SYMBOL_COUNT = 16

_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_listed long, listed double, context double, unlisted array<struct<token: string, n: int>>"


def tokenize(texts: pa.Array) -> Words:
    words = Texts.of(pc.ascii_lower(texts)).words()
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    return Words(vocabulary, codes, words.offsets + np.arange(len(texts) + 1))


def hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each token to a suffix bucket symbol."""
    texts = Texts.of(tokens)
    last_byte_idx = texts.offsets[1:] - 1
    suffixes = (
        texts.data[np.maximum(last_byte_idx - 1, texts.offsets[:-1])].astype(np.uint64)
        << 8
        | texts.data[last_byte_idx]
    )
    return (splitmix64(suffixes) % N_SUFFIX_BUCKETS).astype(np.int32)


@dataclass(frozen=True)
class Alphabet:
    """Vocabulary sorted by descending count. The first ``n_own`` tokens get dedicated symbols after the suffix buckets.

    ``ending_counts`` and ``ending_tokens`` hold the total and distinct token counts of each suffix bucket.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    ending_counts: np.ndarray
    ending_tokens: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens.cast(pa.binary()).to_numpy(zero_copy_only=False))

    @property
    def pseudo_counts(self) -> np.ndarray:
        """Pseudo-count per symbol: one per distinct token, plus one for unseen tokens in each suffix bucket."""
        return np.concatenate([self.ending_tokens + 1, np.ones(self.n_own)])

    @property
    def masses(self) -> np.ndarray:
        """Total add-one smoothed count of the tokens mapped to each symbol."""
        return (
            np.concatenate([self.ending_counts, self.counts[: self.n_own]])
            + self.pseudo_counts
        )

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for out-of-vocabulary tokens."""
        ranks = self._index.get_indexer(
            tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        symbols = np.where(
            (ranks >= 0) & (ranks < self.n_own),
            N_SUFFIX_BUCKETS + ranks,
            hash_suffixes(tokens),
        )
        return symbols.astype(SYMBOL_TYPE), np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``unlisted`` holds the ``token`` and ``count`` of training tokens outside the vocabulary."""

    alphabet: Alphabet
    states: HiddenMarkovModel
    unlisted: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs_df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score the full ``text`` of each row in ``docs_df``, passing through the ``keep`` columns.

        ``score`` is the model's log10 probability of the text and ``base_score`` is an add-one smoothed
        unigram baseline. ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in
        training, and ``train_tokens`` is the token count of the training corpus.

        Null or blank text is scored as just the end token. Rows are scored independently of their id,
        so duplicates are preserved. Other columns are ignored, and empty input returns no rows.
        """
        alphabet, hmm = self.alphabet, self.states
        partial_score_udf = make_text_udf(
            lambda texts: _compute_partial_scores(alphabet, hmm, texts),
            _PARTIAL_SCORE_SCHEMA,
        )
        scores_df = docs_df.select(
            F.struct(*keep).alias("kept"),
            partial_score_udf(text_or_empty("text")).alias("text"),
        )
        scores_df = materialize_with_row_id(scores_df.select("kept", "text.*"))

        # The join key can be skewed: a token that was rare in training may appear in most of these texts.
        occurrences_df = scores_df.select("serial", F.inline("unlisted"))
        rare_scores = skew_join(
            occurrences_df, self.unlisted, "token", spread_by="serial"
        ).groupBy("serial")
        rare_scores = rare_scores.agg(
            F.sum("n").alias("n_rare"),
            F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare"),
        )
        log_count_sum = F.col("listed") + F.zeroifnull("rare")
        log_smoothed_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return scores_df.join(rare_scores, "serial", "left").select(
            "kept.*",
            "n_tokens",
            (F.col("n_listed") + F.zeroifnull("n_rare")).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (log_count_sum - F.col("n_tokens") * log_smoothed_total).alias(
                "base_score"
            ),
            (log_count_sum + F.col("context")).alias("score"),
        )


def fit_language_model(
    docs_df: DataFrame,
    n_states: int = 8,
    iterations: int = 5,
    listed_bytes: int = MAX_VOCABULARY_BYTES,
    seed: int = SEED,
) -> LanguageModel:
    """Count the tokens in the ``text`` column and train the HMM on the full corpus.

    Rows are not deduplicated. Empty input produces a uniform model over unseen tokens.
    """
    texts_df = docs_df.select(text_or_empty("text").alias("text"))
    counts_df = texts_df.mapInArrow(
        _count_tokens, "token string, ending int, count long"
    )
    counts_df = materialize(
        counts_df.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    suffix_stats = (
        counts_df.groupBy("ending")
        .agg(F.sum("count").alias("count"), F.count("*").alias("tokens"))
        .toArrow()
    )
    vocabulary, rare_counts_df = _split_by_frequency(counts_df, listed_bytes)
    alphabet = _build_alphabet(vocabulary, suffix_stats)

    def encode_symbols(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        return pack(
            alphabet.look_up(tokens.vocabulary)[0][tokens.codes], tokens.offsets
        )

    with temporary(
        texts_df.select(
            make_text_udf(encode_symbols, "binary")("text").alias("symbols")
        )
    ) as sequences_df:
        initial_hmm = HiddenMarkovModel.around(alphabet.masses, n_states, seed)
        hmm = baum_welch(sequences_df, initial_hmm, alphabet.pseudo_counts, iterations)
    totals = (
        pc.sum(suffix_stats[name], min_count=0).as_py() for name in ("count", "tokens")
    )
    return LanguageModel(alphabet, hmm, rare_counts_df, *totals)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            tokens = tokenize(batch["text"][row_slice])
            distinct_tokens = tokens.vocabulary
            yield pa.record_batch(
                {
                    "token": distinct_tokens,
                    "ending": hash_suffixes(distinct_tokens),
                    "count": np.bincount(tokens.codes),
                }
            )


def _split_by_frequency(
    counts_df: DataFrame, listed_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Collect the most frequent tokens that fit in ``listed_bytes`` and return the rest as a DataFrame.

    The cutoff comes from a log-frequency histogram of at most a thousand bins, which avoids a global sort.
    """
    frequency_bin = F.floor(16 * F.log2("count"))
    bin_sizes = sorted(
        counts_df.groupBy(frequency_bin)
        .agg(F.sum(F.octet_length("token") + 16))
        .collect(),
        reverse=True,
    )
    cumulative_bytes = np.cumsum([size for _, size in bin_sizes])
    cutoff = next(
        (
            bin_id
            for (bin_id, _), size in zip(bin_sizes, cumulative_bytes)
            if size > listed_bytes
        ),
        -1,
    )
    vocabulary = (
        counts_df.where(frequency_bin > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    return vocabulary, counts_df.where(frequency_bin <= cutoff).select("token", "count")


def _build_alphabet(vocabulary: pa.Table, suffix_stats: pa.Table) -> Alphabet:
    counts = vocabulary["count"].to_numpy()
    n_dedicated = min(
        int(np.count_nonzero(counts >= _MIN_SYMBOL_COUNT)),
        MAX_SYMBOLS - N_SUFFIX_BUCKETS,
    )

    def subtract_dedicated(total_col: str, dedicated_counts: np.ndarray) -> np.ndarray:
        bucket_totals = np.bincount(
            suffix_stats["ending"].to_numpy(),
            suffix_stats[total_col].to_numpy(),
            N_SUFFIX_BUCKETS,
        )
        return bucket_totals - np.bincount(
            vocabulary["ending"].to_numpy()[:n_dedicated],
            dedicated_counts,
            N_SUFFIX_BUCKETS,
        )

    bucket_counts = subtract_dedicated(
        "count", counts[:n_dedicated]
    ), subtract_dedicated("tokens", np.ones(n_dedicated))
    return Alphabet(
        vocabulary["token"].combine_chunks(), counts, n_dedicated, *bucket_counts
    )


def _compute_partial_scores(
    alphabet: Alphabet, hmm: HiddenMarkovModel, texts: pa.Array
) -> dict:
    """Compute each text's score terms, except those that need the counts of out-of-vocabulary tokens.

    A token's probability given its symbol is (count + 1) / mass in every state, so it factors out
    of the forward recursion. ``listed`` sums the log numerators of in-vocabulary tokens, and
    ``context`` is the HMM log likelihood minus the log denominators.
    """
    tokens = tokenize(texts)
    symbols, counts = alphabet.look_up(tokens.vocabulary)
    oov_positions = np.flatnonzero((counts == 0)[tokens.codes])
    oov_tokens = Words(
        tokens.vocabulary,
        tokens.codes[oov_positions],
        np.searchsorted(oov_positions, tokens.offsets),
    )
    text_ids, codes, term_counts = oov_tokens.bags()
    oov_entries = pa.StructArray.from_arrays(
        [tokens.vocabulary.take(codes), term_counts.astype(np.int32)], ["token", "n"]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[tokens.codes], tokens.offsets[:-1])

    log_likelihoods = hmm.log10_likelihoods(symbols[tokens.codes], tokens.offsets)
    return {
        "n_tokens": tokens.lengths,
        "n_listed": tokens.lengths - oov_tokens.lengths,
        "listed": sum_per_text(np.log10(counts + 1)),
        "context": log_likelihoods - sum_per_text(np.log10(alphabet.masses[symbols])),
        "unlisted": group_by_text(oov_entries, text_ids, len(texts)),
    }
