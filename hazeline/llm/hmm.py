"""Discrete hidden Markov model with distributed Baum-Welch training.

Uses the scaled forward-backward recursions from Rabiner, "A Tutorial on Hidden Markov Models" (1989),
to avoid underflow on long sequences. Each task vectorises every time step across its sequences.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.llm.arrays import (
    PARTIAL_SUM_SCHEMA,
    split_by_budget,
    lengths_to_offsets,
    partial_sum,
    sum_partials,
    unpack,
)

log = logging.getLogger("hazeline")

SYMBOL_TYPE = np.uint16

# Approximate number of positions per batch, which bounds the memory used for state probabilities.
_POSITIONS_AT_ONCE = 1 << 19

# Start with a high self-transition probability so early iterations pool evidence across whole passages.
_INITIAL_SELF_TRANSITION = 0.95


@dataclass(frozen=True)
class _TimeMajorBatch:
    """Sequences in time-major order, longest first. ``steps[t]`` is the range of ``symbols`` at time step ``t``."""

    sequences: np.ndarray
    lanes: np.ndarray
    symbols: np.ndarray
    steps: list[tuple[int, int]]


def _batch_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_TimeMajorBatch]:
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    for batch_slice in split_by_budget(lengths[longest_first], _POSITIONS_AT_ONCE):
        sequence_ids = longest_first[batch_slice]
        time_steps = np.arange(lengths[sequence_ids[0]])
        n_active = np.searchsorted(-lengths[sequence_ids], -time_steps)
        step_offsets = lengths_to_offsets(n_active)
        batch_indices = np.arange(step_offsets[-1]) - np.repeat(
            step_offsets[:-1], n_active
        )
        time_major_symbols = symbols[
            offsets[sequence_ids][batch_indices] + np.repeat(time_steps, n_active)
        ]
        yield _TimeMajorBatch(
            sequence_ids,
            batch_indices,
            time_major_symbols,
            list(pairwise(step_offsets.tolist())),
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters, indexed as ``initial[state]``, ``transition[state, next_state]`` and ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def around(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model whose emissions are random perturbations of the overall symbol frequencies."""
        emission = frequencies[:, None] * np.random.default_rng(seed).gamma(
            2.0, size=(len(frequencies), n_states)
        )
        transition = (
            _INITIAL_SELF_TRANSITION * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        result = np.zeros(len(offsets) - 1)
        for batch in _batch_sequences(symbols, offsets):
            scales = self._forward(
                self.emission.take(batch.symbols, axis=0), batch.steps
            )
            result[batch.sequences] = np.bincount(batch.lanes, np.log10(scales[:, 0]))
        return result

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked vertically with one column per state."""
        n_symbols, n_states = self.emission.shape
        initial_counts = np.zeros(n_states)
        transition_counts = np.zeros_like(self.transition)
        emission_counts = np.zeros_like(self.emission)
        emission = self.emission.astype(np.float32)
        transposed_transition = self.transition.T.astype(np.float32, order="C")
        for batch in _batch_sequences(symbols, offsets):
            emission_probs = emission.take(batch.symbols, axis=0)
            posterior = emission_probs.copy()
            emission_probs /= self._forward(posterior, batch.steps)
            next_weighted_beta = emission_probs[:0]
            for start, stop in reversed(batch.steps):
                beta = next_weighted_beta @ transposed_transition
                alpha = posterior[start : start + len(beta)]
                transition_counts += alpha.T @ next_weighted_beta
                alpha *= beta
                next_weighted_beta = emission_probs[start:stop]
                next_weighted_beta[: len(beta)] *= beta
            initial_counts += posterior[: len(batch.sequences)].sum(axis=0)
            observed_symbols = batch.symbols.astype(np.intp)
            for state in range(n_states):
                emission_counts[:, state] += np.bincount(
                    observed_symbols, posterior[:, state], n_symbols
                )
        return np.vstack(
            [initial_counts, transition_counts * self.transition, emission_counts]
        )

    def _forward(self, alpha: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
        """Convert emission probabilities to scaled forward probabilities in place and return the scaling factors."""
        transition = self.transition.astype(alpha.dtype)
        ones = np.ones((len(self.initial), 1), alpha.dtype)
        scales = np.empty((len(alpha), 1), alpha.dtype)
        predicted = self.initial[None]
        for start, stop in steps:
            alpha_t = alpha[start:stop]
            alpha_t *= predicted[: stop - start]
            alpha_t /= np.dot(alpha_t, ones, scales[start:stop])
            predicted = np.dot(alpha_t, transition)
        return scales


def maximisation_step(
    counts: np.ndarray, pseudo_counts: np.ndarray
) -> HiddenMarkovModel:
    """Re-estimate the model from expected counts, splitting each symbol's pseudo-count across states by occupancy."""
    initial_counts, transition_counts, emission_counts = np.split(
        counts, [1, 1 + counts.shape[1]]
    )
    occupancy = emission_counts.sum(axis=0) + 1
    emission_counts = emission_counts + np.outer(
        pseudo_counts, occupancy / occupancy.sum()
    )
    initial, transition = (
        (rows + 1) / (rows + 1).sum(axis=1, keepdims=True)
        for rows in (initial_counts, transition_counts)
    )
    return HiddenMarkovModel(
        initial[0], transition, emission_counts / emission_counts.sum(axis=0)
    )


def baum_welch(
    sequences_df: DataFrame,
    model: HiddenMarkovModel,
    pseudo_counts: np.ndarray,
    iterations: int,
) -> HiddenMarkovModel:
    """Train a model on a materialised DataFrame of packed ``symbols``. Each iteration scans every sequence in full."""
    n_partitions, (n_symbols, n_states) = (
        sequences_df.rdd.getNumPartitions(),
        model.emission.shape,
    )
    shape = (1 + n_states + n_symbols, n_states)

    def expectation_step(current_model: HiddenMarkovModel) -> np.ndarray:
        def sum_partition_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = (
                current_model.expected_counts(*unpack(batch["symbols"], SYMBOL_TYPE))
                for batch in batches
            )
            yield partial_sum(sum(counts, np.zeros(shape)))

        return sum_partials(
            sequences_df.mapInArrow(sum_partition_counts, PARTIAL_SUM_SCHEMA),
            n_partitions,
            shape[0] * shape[1],
        ).reshape(shape)

    for iteration in range(iterations):
        model = maximisation_step(expectation_step(model), pseudo_counts)
        log.info("Baum-Welch: iteration %d of %d done", iteration + 1, iterations)
    return model
