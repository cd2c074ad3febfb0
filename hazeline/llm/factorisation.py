"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and pairwise interactions are inner products of
those vectors. The sum over all pairs is half of ``|sum of x v|^2 - sum of |x v|^2``, so the cost per
row is linear rather than quadratic in its number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    PARTIAL_SUM_SCHEMA,
    lengths_to_offsets,
    partial_sum,
    concat_ranges,
    sum_partials,
    unpack,
)
from hazeline.sources.scratch import cached

_BATCH_SIZE = 48
_STEPS_PER_ROUND = 96
_ROWS_PER_SHARD = 4096
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
_INIT_STDDEV = 0.02

# Start AdaGrad's accumulators above zero so a rare feature's first small gradient does not cause a full-size step.
_INITIAL_ACCUMULATOR = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """Non-empty CSR rows. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model with one column per feature: its linear weight, then its latent vector. A constant feature is the bias."""

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._evaluate(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the mean log loss gradient with respect to their parameters."""
        probabilities, terms, sums = self._evaluate(rows)
        lengths = np.diff(rows.offsets)
        entry_grads = np.repeat(sums, lengths, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= rows.values * np.repeat(
            (probabilities - labels) / len(labels), lengths
        )
        active_features, column_indices = np.unique(rows.features, return_inverse=True)
        return active_features, np.stack(
            [np.bincount(column_indices, grad) for grad in entry_grads]
        )

    def _evaluate(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), rows.offsets[:-1]
        )
        logits = sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        return np.exp(-np.logaddexp(0, -logits)), terms, sums


def fit_factorisation_machine(
    examples_df: DataFrame, n_features: int, rank: int, rounds: int, seed: int
) -> FactorisationMachine:
    """Train on a materialized table of ``lot``, ``label`` and packed ``features`` (int32) and ``values`` (float32).

    Rows are partitioned by ``lot`` into shards of bounded size. In each round, every shard runs AdaGrad
    from the same parameters and the results are averaged (McDonald, Hall and Mann, 2010). Each shard
    is also sorted by ``lot``, so the model does not depend on the input partitioning.
    """
    n_shards = math.ceil(examples_df.count() / _ROWS_PER_SHARD)
    if not n_shards:
        return FactorisationMachine(np.zeros((1 + rank, n_features)))

    def train_round(
        shards_df: DataFrame, start: np.ndarray, round_index: int
    ) -> np.ndarray:
        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if shard := list(batches):
                rows = pa.Table.from_batches(shard).sort_by("lot")
                yield partial_sum(
                    _train_on_shard(
                        start, rows, np.random.default_rng([seed, round_index])
                    )
                    - start
                )

        total_delta = sum_partials(
            shards_df.mapInArrow(train_partition, PARTIAL_SUM_SCHEMA),
            n_shards,
            start.size,
        )
        return start + total_delta.reshape(start.shape) / n_shards

    latent_vectors = np.random.default_rng(seed).normal(
        0, _INIT_STDDEV, (rank, n_features)
    )
    parameters = np.vstack([np.zeros(n_features), latent_vectors])
    with cached(
        examples_df.repartitionById(
            n_shards, F.pmod("lot", F.lit(n_shards)).cast("int")
        )
    ) as shards_df:
        for round_index in range(rounds):
            parameters = train_round(shards_df, parameters, round_index)
    return FactorisationMachine(parameters)


def _train_on_shard(
    start: np.ndarray, shard: pa.Table, rng: np.random.Generator
) -> np.ndarray:
    features, offsets = unpack(shard["features"], np.int32)
    rows = SparseRows(features, unpack(shard["values"], np.float32)[0], offsets)
    labels = shard["label"].to_numpy()
    model = FactorisationMachine(start.copy())
    accumulators = np.full(start.shape, _INITIAL_ACCUMULATOR)
    for batch in np.resize(
        rng.permutation(len(labels)), (_STEPS_PER_ROUND, _BATCH_SIZE)
    ):
        batch = np.unique(batch)
        active_features, gradient = model.gradient(rows.take(batch), labels[batch])
        active_params = model.parameters.take(active_features, axis=1)
        gradient += _WEIGHT_DECAY * active_params
        accumulators[:, active_features] = grad_sq_sum = accumulators.take(
            active_features, axis=1
        ) + np.square(gradient)
        model.parameters[:, active_features] = (
            active_params - _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        )
    return model.parameters
