"""Executor-side text processing: size-bounded batching and vectorized tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import split_by_budget, lengths_to_offsets, pack, unpack

# Approximate bytes of text a task processes at a time. A larger text gets its own slice and is never split.
SLICE_BYTES = 2 << 20

# Character classes. The first three are word characters.
LETTER, NUMBER, MARK, SPACE, SYMBOL = range(5)


def text_or_empty(text: Column | str) -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return split_by_budget(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def make_text_udf(
    kernel: Callable[..., pa.Array | Mapping], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-bounded slices of a text column and any other columns.

    The first column must not contain nulls. For a struct result, the kernel returns a mapping of its fields.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in slice_by_bytes(columns[0]):
                result = kernel(*(column[rows] for column in columns))
                yield (
                    pa.record_batch(result).to_struct_array()
                    if isinstance(result, Mapping)
                    else result
                )
            # Arrow's pool would otherwise retain freed memory, even while the worker runs other tasks.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_kernel, return_type)


def _classify_characters(characters: list[str]) -> np.ndarray:
    characters = pa.array(characters, pa.string())
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, r"\p{M}"),
        pc.match_substring_regex(characters, r"[\p{Z}\t-\r\x85]"),
    )
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in masks]
    return np.select(conditions, [LETTER, NUMBER, MARK, SPACE], SYMBOL).astype(np.uint8)


_LATIN_CHAR_CLASSES = _classify_characters(
    [chr(code_point) for code_point in range(256)]
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text ``i`` spans ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def lower(self) -> Words:
        lowercased = pc.utf8_lower(self.vocabulary).dictionary_encode()
        return replace(
            self,
            vocabulary=lowercased.dictionary,
            codes=lowercased.indices.to_numpy()[self.codes],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across processes."""
        return pd.util.hash_array(
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            categorize=False,
        )

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as arrays of text index, word code and count, ordered by text."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 bytes for a batch of texts. Text ``i`` spans ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        return cls(*unpack(texts, np.uint8))

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = _LATIN_CHAR_CLASSES.take(self.data)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        codes, distinct = pd.factorize(code_points)
        char_classes[non_ascii] = np.repeat(
            _classify_characters(list(map(chr, distinct)))[codes],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def borders(self) -> np.ndarray:
        """Return a mask of text boundaries over all byte offsets, including both ends of the buffer."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of contiguous byte runs selected by ``mask``, split at text boundaries."""
        is_boundary = self.borders()
        starts = np.flatnonzero(mask & (is_boundary[:-1] | ~np.roll(mask, 1)))
        return starts, np.flatnonzero(mask & (is_boundary[1:] | ~np.roll(mask, -1))) + 1

    def words_at(self, starts: np.ndarray, ends: np.ndarray) -> Words:
        words_and_gaps = pack(
            self.data, np.append(np.stack([starts, ends], axis=1), len(self.data))
        )
        return Words.of(
            words_and_gaps.take(2 * np.arange(len(starts))),
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return self.words_at(
            *self.runs((self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D)))
        )


def group_by_text(values: pa.Array, text_indices: np.ndarray, n_texts: int) -> pa.Array:
    """Group values into one list per text. The values must already be sorted by text index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)).astype(
            np.int32
        ),
        values,
    )
