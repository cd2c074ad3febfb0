"""Maximal-scoring segments of a sequence and the statistical significance of their scores."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Threshold for fitting the exponential tail of segment scores. Lower scores are never significant.
TAIL_START = 1.0


class Segment(NamedTuple):
    """An inclusive range of positions, ``first`` to ``last``, and its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A segment with its start and end prefix sums, and the index of the nearest earlier one with a smaller ``low``."""

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(peaks: Iterable[tuple[int, float, float]]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``peaks`` holds each position with a positive score, along with the prefix sums before and after it.
    Only these positions can start or end a segment, so the rest can be skipped.
    """
    candidates: list[_Candidate] = []
    for position, low, high in peaks:
        first, lower = position, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].low >= low:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].high >= high:
                break
            predecessor = candidates[lower]
            del candidates[lower:]
            first = predecessor.first
            low = predecessor.low
            lower = predecessor.lower
        candidates.append(_Candidate(first, position, low, high, lower))
    return [
        Segment(segment.first, segment.last, segment.high - segment.low)
        for segment in candidates
    ]


def find_dense_segments(
    peaks: Sequence[tuple[int, float, float]], max_drop: float
) -> list[Segment]:
    """Find maximal segments, splitting wherever the prefix sum drops by more than ``max_drop`` between adjacent peaks."""
    split_points = [
        i for i in range(1, len(peaks)) if peaks[i - 1][2] - peaks[i][1] > max_drop
    ]
    chunks = (
        peaks[start:stop] for start, stop in pairwise([0, *split_points, len(peaks)])
    )
    return [segment for chunk in chunks for segment in find_maximal_segments(chunk)]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model in which ``n`` positions contain about ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.

    The maximum segment score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_positions: int) -> ExtremeValueLaw:
        """Estimate the parameters from all segment scores in a sample of background text.

        One pseudo-observation keeps the estimate defined. It corresponds to a decay of 1, as for true log-odds.
        """
        excess = np.append(scores[scores >= TAIL_START] - TAIL_START, 1.0)
        decay = 1 / excess.mean()
        return cls(
            len(excess) / (n_positions + 1) * math.exp(min(decay * TAIL_START, 500)),
            decay,
        )

    def surprise(self, score: float, n_positions: int) -> float:
        """Return the negative log of the E-value, the number of segments expected to reach ``score`` by chance."""
        return self.decay * score - math.log(self.rate * n_positions)


def combined_surprisal(surprisals: Sequence[float]) -> float:
    """Return the negative log of the segments' joint p-value, using the sum statistic of the top segments.

    The top ``r`` sum to ``x`` with probability about ``exp(-x) x^(r-1) / (r! (r-1)!)`` (Karlin
    and Altschul, 1993). All ``surprisals`` must be positive; empty input returns 0.
    """
    totals = enumerate(np.cumsum(sorted(surprisals, reverse=True)).tolist(), start=1)
    return max(
        (
            x - (r - 1) * math.log(x) + math.lgamma(r + 1) + math.lgamma(r)
            for r, x in totals
        ),
        default=0.0,
    )


def frequency_surprisal(surprisals: Iterable[float]) -> float:
    """Return the negative log p-value of the segment count. No individual segment has to be significant.

    The number of segments scoring at least as high as the ``r``-th best is Poisson distributed, with that
    segment's E-value as its mean ``e``. It reaches ``r`` with probability at most
    ``exp(-e) e^r / r! / (1 - e / (r + 1))``. Return 0 for fewer than two segments.
    """
    max_surprisal = 0.0
    for r, surprisal in enumerate(sorted(surprisals, reverse=True)[1:], start=2):
        if surprisal > -math.log(r):
            e = math.exp(-surprisal)
            max_surprisal = max(
                max_surprisal,
                e + r * surprisal + math.lgamma(r + 1) + math.log1p(-e / (r + 1)),
            )
    return max_surprisal
