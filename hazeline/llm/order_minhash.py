"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each shingle is labelled with its occurrence index within the text, so repeats become distinct
elements. A hash function selects the few lowest-ranked labelled shingles, which form a bucket key in
their original text order. Two texts share a bucket only if these agree in both content and order.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hazeline.llm.arrays import splitmix64
from hazeline.llm.texts import Texts, make_text_udf

_HASH_INCREMENT = 0x9E3779B97F4A7C15
_RANKS_PER_BATCH = 1 << 21


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 32-bit hash of every word, and each text's offset into the hashes."""
    words = Texts.of(texts).words().lower()
    return words.hashes().astype(np.uint32)[words.codes], words.offsets


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make a text's shingles distinct. The n-th occurrence of a shingle maps to the same value in every text."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_indices = np.arange(len(sorted_shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    labelled = shingles.copy()
    labelled[np.argsort(shingles, kind="stable")] ^= splitmix64(
        occurrence_indices.astype(np.uint64)
    )
    return labelled


@dataclass(frozen=True)
class OrderMinHash:
    """Builds ``n_buckets`` sketches per text, each from ``sample`` shingles of ``shingle_words`` words.

    Texts with similarity ``s`` share a given bucket with probability about ``s ** sample``. With the
    defaults, the false negative rate is 1 in 38,000 at similarity 0.8 and 1 in two billion at 0.9.
    """

    shingle_words: int = 5
    sample: int = 4
    n_buckets: int = 20

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            splitmix64(np.arange(1, self.n_buckets + 1, dtype=np.uint64))[:, None] | 1
        )

    @cached_property
    def _places(self) -> np.ndarray:
        """Positional weights for each sketch, so a bucket key depends on both shingle order and sketch index."""
        seeds = (
            np.arange(1, self.n_buckets * self.sample + 1, dtype=np.uint64)
            * _HASH_INCREMENT
        )
        return splitmix64(seeds).reshape(self.n_buckets, self.sample) | 1

    def of(self, text: Column | str) -> Column:
        """Return a struct with a ``digest`` of the text's words and its ``buckets``. The text must not be null."""

        def sketch_batch(texts: pa.Array) -> dict:
            words, offsets = hash_words(texts)
            return {
                "digest": [
                    hashlib.blake2b(text_words, digest_size=16).digest()
                    for text_words in np.split(words, offsets[1:-1])
                ],
                "buckets": pa.array(
                    map(self.buckets, self.shingles_of_each(words, offsets)),
                    pa.list_(pa.int64()),
                ),
            }

        return make_text_udf(sketch_batch, "digest binary, buckets array<long>")(text)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each sliding window of ``shingle_words`` word hashes. Shorter texts return an empty array."""
        n_shingles = max(len(words) - self.shingle_words + 1, 0)
        result = np.zeros(n_shingles, np.uint64)
        for offset in range(self.shingle_words):
            result += words[offset : offset + n_shingles]
            result *= _HASH_INCREMENT
        return splitmix64(result)

    def shingles_of_each(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return each text's shingles, hashing the whole batch at once and dropping those that cross text boundaries."""
        shingles = self.shingles(words)
        spans = pairwise(offsets.tolist())
        return [
            shingles[start : max(start, end - self.shingle_words + 1)]
            for start, end in spans
        ]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a text's LSH bucket keys, or an empty array if it has no shingles."""
        if not len(shingles):
            return np.empty(0, np.int64)
        labelled = label_occurrences(shingles)
        sample_size = min(self.sample, len(shingles))
        step = math.ceil(_RANKS_PER_BATCH / len(labelled))
        min_indices = np.empty((self.n_buckets, sample_size), np.intp)
        for start in range(0, self.n_buckets, step):
            ranks = self._multipliers[start : start + step] * labelled
            min_indices[start : start + step] = ranks.argpartition(
                sample_size - 1, axis=1
            )[:, :sample_size]
        min_indices.sort(axis=1)
        return (
            (labelled[min_indices] * self._places[:, :sample_size])
            .sum(axis=1)
            .view(np.int64)
        )
