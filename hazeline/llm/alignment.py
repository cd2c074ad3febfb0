"""Near-duplicate verification using banded alignment of shingle sequences.

The similarity of two sequences is the fraction of matching columns in their optimal alignment using
insertions and deletions: ``matches / (n + m - matches)``. When edits preserve order, this equals
the multiset Jaccard similarity of the shingles; reordered passages lower it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from hazeline.llm.order_minhash import label_occurrences

# Lets a similarity equal to the threshold pass despite floating-point rounding.
SIMILARITY_TOLERANCE = 1e-9

_INITIAL_BAND_WIDTH = 16
_CELLS_PER_BATCH = 1 << 22
_BITS_PER_SHINGLE = 8


def count_banded_matches(
    a: np.ndarray, b: np.ndarray, max_lag: int, max_lead: int
) -> int:
    """Return the banded LCS length, matching ``a[i]`` only against ``b[i - max_lag]`` to ``b[i + max_lead]``.

    Both sequences must contain non-negative codes. Each dynamic programming row is an integer with a
    zero bit wherever the match count increases (Hyyrö, "Bit-Parallel LCS-length Computation Revisited",
    2004). Only the bits inside the band are stored, and the band shifts by one column per row.
    """
    width = max_lag + max_lead + 1
    padded = np.concatenate(
        [np.full(max_lag, -1, b.dtype), b, np.full(len(a) + max_lead + 1, -1, b.dtype)]
    )
    windows = sliding_window_view(padded, width)[: len(a)]
    batch_size = math.ceil(_CELLS_PER_BATCH / width)
    band_mask = (1 << width) - 1
    high_bit = 1 << (width - 1)
    row, prefix_matches = band_mask, 0
    for start in range(0, len(a), batch_size):
        is_match = (
            windows[start : start + batch_size] == a[start : start + batch_size, None]
        )
        for mask in np.packbits(is_match, axis=1, bitorder="little"):
            match_bits = row & int.from_bytes(mask.tobytes(), "little")
            row = ((row + match_bits) | (row - match_bits)) & band_mask
            prefix_matches += 1 - (row & 1)
            row = row >> 1 | high_bit
    return prefix_matches + width - row.bit_count()


def are_near(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the exact similarity of two shingle sequences is at least ``threshold``."""
    min_matches = math.ceil(
        (len(a) + len(b)) * threshold / (1 + threshold) - SIMILARITY_TOLERANCE
    )
    codes, uniques = pd.factorize(np.concatenate([a, b]))
    a, b = np.split(codes.astype(np.int32), [len(a)])
    counts_a = np.bincount(a, minlength=len(uniques))
    counts_b = np.bincount(b, minlength=len(uniques))
    if np.minimum(counts_a, counts_b).sum() < min_matches:
        return False

    # Drop unshared shingles, which never match, then trim the common prefix and suffix, which always do.
    a, b = a[counts_b[a] > 0], b[counts_a[b] > 0]
    for _ in range(2):
        min_length = min(len(a), len(b))
        prefix_length = int(np.append(a[:min_length] != b[:min_length], True).argmax())
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
        min_matches = min_matches - prefix_length

    # The required match count limits how many shingles can be skipped, bounding the band. Try narrow bands first.
    max_lag = len(a) - max(min_matches, 0)
    max_lead = len(b) - max(min_matches, 0)
    band_width = _INITIAL_BAND_WIDTH
    while (
        count_banded_matches(a, b, min(max_lag, band_width), min(max_lead, band_width))
        < min_matches
    ):
        if band_width >= max(max_lag, max_lead):
            return False
        band_width *= 4
    return True


def merge_similar_classes(
    sequences: Sequence[np.ndarray],
    classes: np.ndarray,
    probes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Merge equivalence ``classes`` wherever a sequence indexed by ``probes`` is a near duplicate of another.

    A pair is aligned only if it spans two classes and passes a parity bitmap prefilter. Each shingle
    flips one bit, so the bitmaps' Hamming distance is a lower bound on the number of differing shingles.
    """
    classes = classes.copy()
    lengths = np.array([len(sequence) for sequence in sequences])
    n_words = math.ceil(lengths.mean() * _BITS_PER_SHINGLE / 64)
    hashes = np.concatenate([label_occurrences(sequence) for sequence in sequences])
    bitmaps = np.zeros((len(sequences), n_words), np.uint64)
    word_indices = np.repeat(np.arange(len(sequences)) * n_words, lengths) + (
        (hashes >> 6) % n_words
    ).astype(np.intp)
    np.bitwise_xor.at(bitmaps.reshape(-1), word_indices, np.uint64(1) << (hashes & 63))

    unvisited = np.ones(len(sequences), bool)
    for probe in probes:
        unvisited[probe] = False
        others = np.flatnonzero(unvisited & (classes != classes[probe]))
        distances = np.bitwise_count(bitmaps[others] ^ bitmaps[probe]).sum(axis=1)
        is_candidate = (
            distances
            <= (lengths[others] + lengths[probe]) * (1 - threshold) / (1 + threshold)
            + 2 * SIMILARITY_TOLERANCE
        )
        for candidate in others[is_candidate]:
            if classes[candidate] != classes[probe] and are_near(
                sequences[probe], sequences[candidate], threshold
            ):
                classes[classes == classes[candidate]] = classes[probe]
    return classes
