"""Test the factorisation machine against its definition, and the quality classifier on synthetic text."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import factorisation
from hazeline.llm.factorisation import FactorisationMachine, SparseRows
from hazeline.llm.quality import (
    extract_features,
    drop_low_quality,
    file_metadata,
    fit_quality,
)
from hazeline.sources.small import create_local_df
from tests.helpers import executed_plan, sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    generate_labelled_texts,
    random_words,
    with_conflicting_columns,
)

ROWS = SparseRows(
    np.array([0, 2, 3, 1, 0, 4, 4]),
    np.array([1, 0.5, -2, 3, 1, 0.2, 0.7]),
    np.array([0, 3, 4, 7]),
)
PARAMETERS = np.random.default_rng(13).normal(0, 0.5, (4, 5))


def test_sum_of_squares_identity_matches_pairwise_sum():
    logits = []
    for start, end in itertools.pairwise(ROWS.offsets):
        terms = [
            PARAMETERS[:, ROWS.features[entry]] * ROWS.values[entry]
            for entry in range(start, end)
        ]
        logits.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2))
        )
    assert FactorisationMachine(PARAMETERS).probabilities(ROWS) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_log_loss_gradient_matches_finite_differences():
    def log_loss(parameters):
        return -np.log(
            np.abs(1 - labels - FactorisationMachine(parameters).probabilities(ROWS))
        ).mean()

    labels = np.array([1, 0, 1])
    steps = 1e-6 * np.eye(20).reshape(20, 4, 5)
    numerical_gradient = [
        (log_loss(PARAMETERS + step) - log_loss(PARAMETERS - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        FactorisationMachine(PARAMETERS).gradient(ROWS, labels)[1].ravel(),
        numerical_gradient,
        atol=1e-7,
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["one one", "one Two.\nTwo.\nTwo.", "", "\n", "TWO two 2", ""]
    batch_features = extract_features(pa.array(texts))
    for i, text in enumerate(texts):
        actual = batch_features.take(np.array([i]))
        expected = extract_features(pa.array([text]))
        assert (actual.features.tolist(), actual.values.tolist()) == (
            expected.features.tolist(),
            expected.values.tolist(),
        )


@pytest.fixture(scope="module")
def examples(spark):
    return create_local_df(
        spark,
        [(text, label) for text, label, _ in generate_labelled_texts(300)],
        "text string, label int",
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(examples, file_metadata())


def scores(spark, model, texts):
    return np.array(
        [
            score
            for _, score in sorted_tuples(
                make_documents_df(spark, texts).select("doc_id", model.score("text"))
            )
        ]
    )


def test_drops_held_out_low_quality_rows_without_shuffle_and_preserves_columns(
    spark, model
):
    texts, labels, _ = zip(*generate_labelled_texts(200, seed=1))
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.collect() == list(itertools.compress(docs_df.collect(), labels))
    assert "Exchange" not in executed_plan(filtered_df)


def test_scores_long_texts_without_truncation_and_handles_empty_texts(spark, model):
    prefix = " ".join(random_words(random.Random(14), 150)) + "."
    actual = scores(spark, model, [prefix, prefix + " BUY!! NOW!!" * 250_000, None, ""])
    assert actual[0] > 0.9 > 0.1 > actual[1] and 0 <= actual[2] == actual[3] <= 1


def test_sharded_training_is_independent_of_partitioning(spark, examples, monkeypatch):
    monkeypatch.setattr(factorisation, "_ROWS_PER_SHARD", 100)
    baseline_model, repartitioned_model = (
        fit_quality(df, rounds=2) for df in (examples, examples.repartition(5))
    )
    np.testing.assert_allclose(
        baseline_model.machine.parameters,
        repartitioned_model.machine.parameters,
        atol=1e-9,
    )
    texts, labels, _ = zip(*generate_labelled_texts(100, seed=2))
    assert (scores(spark, baseline_model, texts) >= 0.3).tolist() == list(labels)


def test_learns_nonlinear_interactions_between_words_and_metadata(spark):
    rows = [
        ("code", "manual", 1),
        ("code", "novel", 0),
        ("verse", "manual", 0),
        ("verse", "novel", 1),
    ]
    train_df = create_local_df(spark, rows, "text string, genre string, label int")
    scored_df = train_df.select("label", fit_quality(train_df, ["genre"]).score("text"))
    assert all(abs(label - score) < 0.1 for label, score in scored_df.collect())


def test_empty_training_set_gives_neutral_scores(spark, examples):
    assert scores(spark, fit_quality(examples.limit(0)), ["ANY!!", None]).tolist() == [
        0.5,
        0.5,
    ]
