"""Test the hidden Markov model against brute-force path enumeration, and the scores against naive token counts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm import hmm
from hazeline.llm.arrays import lengths_to_offsets
from hazeline.llm.hmm import HiddenMarkovModel, maximisation_step
from hazeline.llm.language_model import END_TOKEN, N_SUFFIX_BUCKETS, fit_language_model
from tests.helpers import assert_same_rows, sorted_tuples
from tests.llm.corpus import WORDS, make_documents_df, with_conflicting_columns

SEQUENCES = [[0, 3, 1, 1, 2], [], [2], [3, 3, 0], [1, 0, 2]]


def pack_test_sequences(sequences):
    return np.array([*itertools.chain(*sequences)], np.uint16), lengths_to_offsets(
        np.array([*map(len, sequences)])
    )


@pytest.fixture
def model():
    rng = np.random.default_rng(8)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def enumerate_state_paths(model, sequence):
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transition[step] for step in itertools.pairwise(path)
        )
        yield path, model.initial[
            list(path[:1])
        ].prod() * transition_prob * model.emission[sequence, list(path)].prod()


@pytest.mark.parametrize("positions_at_once", [4, 100])
def test_likelihoods_and_expected_counts_match_brute_force(
    model, monkeypatch, positions_at_once
):
    monkeypatch.setattr(hmm, "_POSITIONS_AT_ONCE", positions_at_once)
    likelihoods = [
        sum(prob for _, prob in enumerate_state_paths(model, sequence))
        for sequence in SEQUENCES
    ]
    np.testing.assert_allclose(
        model.log10_likelihoods(*pack_test_sequences(SEQUENCES)),
        np.log10(likelihoods),
        atol=1e-12,
    )

    counts = np.zeros((1 + 3 + 4, 3))
    for sequence, likelihood in zip(SEQUENCES, likelihoods):
        for path, prob in enumerate_state_paths(model, sequence):
            for prev_state, state, symbol in zip((-1, *path), path, sequence):
                counts[[1 + prev_state, 4 + symbol], state] += prob / likelihood
    np.testing.assert_allclose(
        model.expected_counts(*pack_test_sequences(SEQUENCES)), counts, atol=1e-5
    )


def test_em_iterations_increase_likelihood(model):
    data = pack_test_sequences([[0, 1] * 200 + [2, 3, 3] * 200] * 5)
    log_likelihoods = []
    for _ in range(12):
        log_likelihoods.append(model.log10_likelihoods(*data).sum())
        model = maximisation_step(model.expected_counts(*data), np.full(4, 1e-3))
    assert (
        log_likelihoods == sorted(log_likelihoods)
        and log_likelihoods[-1] > 0.6 * log_likelihoods[0]
    )


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [
        END_TOKEN
    ]


def generate_bilingual_corpus(rng, n_texts):
    """Generate texts that each draw from one of two synthetic vocabularies with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, 257)]
    return [
        " ".join(rng.choices(WORDS[i % 2 :: 2], weights, k=80)) for i in range(n_texts)
    ]


TRAINING_TEXTS = [
    *generate_bilingual_corpus(random.Random(9), 150),
    None,
    "",
    "Same ÉÉ\vsame",
    "Same ÉÉ\vsame",
]
SCORING_TEXTS = [
    *generate_bilingual_corpus(random.Random(10), 20),
    None,
    " \n",
    "SAME éé never\xa0seen",
    "bababa " * 60_000,
]


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_language_model(make_documents_df(spark, TRAINING_TEXTS), n_states=4)


def test_counts_and_base_scores_match_reference(spark, fitted):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    docs = with_conflicting_columns(make_documents_df(spark, SCORING_TEXTS))
    actual = sorted_tuples(fitted.score(docs.unionByName(docs.where("doc_id = 0"))))
    assert actual[0] == actual[1]
    for (_, n_tokens, n_known, train_tokens, base_score, score), text in zip(
        actual[1:], SCORING_TEXTS, strict=True
    ):
        token_freqs = np.array([counts[token] for token in tokens(text)])
        assert (n_tokens, n_known, train_tokens) == (
            len(token_freqs),
            np.count_nonzero(token_freqs),
            counts.total(),
        )
        assert base_score == pytest.approx(
            np.log10((token_freqs + 1) / (counts.total() + len(counts) + 1)).sum()
        )
        assert -math.inf < score < 0


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(spark, fitted):
    scores = fitted.score(make_documents_df(spark, SCORING_TEXTS[:20])).toPandas()
    assert ((scores.score - scores.base_score) / scores.n_tokens).min() > 0.2


def test_score_is_log_likelihood_under_normalised_token_distribution(spark, fitted):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    symbols, _ = fitted.alphabet.look_up(pa.array(counts))
    prob_per_count = fitted.states.emission / fitted.alphabet.masses[:, None]
    emission = {
        token: (count + 1) * prob_per_count[symbol]
        for (token, count), symbol in zip(counts.items(), symbols)
    }
    np.testing.assert_allclose(
        sum(emission.values()) + prob_per_count[:N_SUFFIX_BUCKETS].sum(axis=0), 1
    )

    forward_probs = fitted.states.initial
    for token in tokens(TRAINING_TEXTS[0]):
        forward_probs = (forward_probs * emission[token]) @ fitted.states.transition
    assert fitted.score(
        make_documents_df(spark, TRAINING_TEXTS[:1])
    ).first().score == pytest.approx(math.log10(forward_probs.sum()))


def test_scores_match_for_joined_and_in_memory_token_lookup(
    spark, fitted, no_broadcasts
):
    join_model = fit_language_model(
        make_documents_df(spark, TRAINING_TEXTS).repartition(11),
        n_states=4,
        listed_bytes=5000,
    )
    assert join_model.unlisted.count() > 200 and fitted.unlisted.isEmpty()
    docs = make_documents_df(spark, SCORING_TEXTS[:-1])
    assert_same_rows(join_model.score(docs), fitted.score(docs), 1e-5)


def test_scoring_handles_skew_on_rare_training_token(spark, no_broadcasts):
    model = fit_language_model(
        make_documents_df(spark, ["rare words", "words"]), iterations=1, listed_bytes=0
    )
    scores = model.score(
        spark.range(250_000).select(
            F.col("id").alias("doc_id"), F.lit("rare new").alias("text")
        )
    )
    assert sorted_tuples(scores.groupBy("n_tokens", "n_known").count()) == [
        (3, 2, 250_000)
    ]


def test_model_fitted_on_empty_corpus_can_score(spark):
    (row,) = (
        fit_language_model(make_documents_df(spark, []), iterations=1)
        .score(make_documents_df(spark, ["a b"]))
        .collect()
    )
    assert row[1:5] == (3, 0, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(N_SUFFIX_BUCKETS)
    )
