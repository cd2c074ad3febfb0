"""Champion/challenger retraining: replace the live classifier when a newly trained one outperforms it."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.models.ensemble import TreeModel, load_model, save_model
from hazeline.models.forest import fit_forest
from hazeline.models.scoring import predict_with_models
from hazeline.operators.metrics import count_outcomes, summarize
from hazeline.operators.sampling import TEST_SHARE, sampling_hash
from hazeline.schemas import TABLES
from hazeline.sources.small import create_local_df
from hazeline.sources.store import Store, Table, month_partition

INITIAL_MODEL = "initial"

# Minimum F1 improvement for promotion, so that noise does not cause flapping between models.
MIN_F1_GAIN = 0.002

LABEL_HISTORY = Table(
    "labelled_hours",
    f"{TABLES['labelled_hours']}, revision bigint",
    month_partition("ts"),
)
LIVE_PREDICTIONS = Table(
    "prediction_log", TABLES["prediction_log"], month_partition("ts")
)
DECISIONS = Table(
    "decisions",
    "batch_no bigint, n_rows bigint, live_model string, "
    "challenger string, n_held_out bigint, live_f1 double, challenger_f1 double, promoted boolean",
)


@dataclass(frozen=True)
class Retraining:
    """Hyperparameters and retraining thresholds for the challenger forest.

    By default every labelled batch triggers retraining. To save training time, ``min_growth`` defers it
    until the label count has grown by that fraction. Retraining is never deferred if the live model's
    weighted F1 on a batch falls more than ``max_f1_drop`` below its last holdout score.
    """

    trees: int = 24
    max_depth: int = 10
    min_growth: float = 0.0
    max_f1_drop: float = 0.05


class _ChallengerResult(NamedTuple):
    challenger: str | None = None
    n_held_out: int | None = None
    live_f1: float | None = None
    challenger_f1: float | None = None
    promoted: bool = False


def refresh_model(
    store: Store, labelled: DataFrame, initial: TreeModel, retraining: Retraining
) -> None:
    """Score a batch with the live model and, if retraining is due, train a challenger and evaluate it for promotion."""
    if not store.write(LABEL_HISTORY, labelled.select("*", store.revision())):
        return
    batch_df = store.just_written(LABEL_HISTORY)
    state = store.marks
    model_name = state.get("live_model", INITIAL_MODEL)
    live_model = (
        initial
        if model_name == INITIAL_MODEL
        else load_model(store.spark, f"{store.folder}/models", model_name)
    )
    store.write(
        LIVE_PREDICTIONS, predict_with_models(batch_df, {model_name: live_model})
    )

    batch_metrics = summarize(
        count_outcomes(store.just_written(LIVE_PREDICTIONS), ["model"]), ["model"]
    ).first()
    n_rows = batch_metrics.n
    result = _ChallengerResult()
    state["n_rows"] = state.get("n_rows", 0) + n_rows
    meets_min_growth = state["n_rows"] >= state.get("n_rows_at_challenge", 0) * (
        1 + retraining.min_growth
    )
    if (
        meets_min_growth
        or batch_metrics.f1 < state["expected_f1"] - retraining.max_f1_drop
    ):
        result = _train_and_evaluate_challenger(
            store,
            live_model,
            state.get("batch_of_challenge", -1),
            retraining.trees,
            retraining.max_depth,
        )
    if result.challenger:
        expected_f1 = result.challenger_f1 if result.promoted else result.live_f1
        state.update(
            n_rows_at_challenge=state["n_rows"],
            batch_of_challenge=store.next_batch,
            expected_f1=expected_f1,
        )
    if result.promoted:
        state["live_model"] = result.challenger
    store.write(
        DECISIONS,
        create_local_df(
            store.spark,
            [(store.next_batch, n_rows, model_name, *result)],
            DECISIONS.schema,
        ),
    )


def _train_and_evaluate_challenger(
    store: Store,
    live_model: TreeModel,
    last_retrain_batch_id: int,
    trees: int,
    max_depth: int,
) -> _ChallengerResult:
    """Train on all labels outside a fixed 20% holdout; compare models on holdout rows added since the last retrain."""
    is_holdout = (
        F.pmod(sampling_hash(), F.lit(TEST_SHARE.denominator)) < TEST_SHARE.numerator
    )
    label_history = store.read(LABEL_HISTORY)
    train_df = label_history.filter(~is_holdout)
    test_df = label_history.filter(
        is_holdout & (F.col("revision") > last_retrain_batch_id)
    )
    if train_df.isEmpty() or test_df.isEmpty():
        return _ChallengerResult()

    challenger_name = f"challenger_{store.next_batch}"
    challenger = save_model(
        fit_forest(train_df, trees, max_depth),
        f"{store.folder}/models",
        challenger_name,
    )
    outcome_counts = count_outcomes(
        predict_with_models(test_df, {"live": live_model, "new": challenger}), ["model"]
    )
    live_metrics, challenger_metrics = sorted(
        summarize(outcome_counts, ["model"]).collect()
    )
    return _ChallengerResult(
        challenger_name,
        challenger_metrics.n,
        live_metrics.f1,
        challenger_metrics.f1,
        challenger_metrics.f1 >= live_metrics.f1 + MIN_F1_GAIN,
    )
