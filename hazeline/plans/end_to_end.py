"""End-to-end pipeline from stored report pages to trained models and the station snapshot.

Each stage attempt writes to its own folder, which is committed to the journal only when the stage
completes. Downstream stages resolve their inputs through the journal, so they never read partial output.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_together
from hazeline.models import selection
from hazeline.models.boosting import BoostingSettings, fit_boosted
from hazeline.models.ensemble import TreeModel, load_model, load_models, save_model
from hazeline.models.forest import fit_forest
from hazeline.operators.aqi import index_readings
from hazeline.operators.features import (
    attach_labels,
    clean_station_hours,
    scaler_table,
    standardize,
)
from hazeline.operators.stations import station_snapshot
from hazeline.plans.evaluation import write_evaluation
from hazeline.plans.explanation import write_explanation
from hazeline.plans.ingest import read_pages
from hazeline.plans.stations import write_snapshot
from hazeline.sources.filesystem import Journal
from hazeline.sources.report_pages import (
    select_dated_readings,
    extract_entries,
    select_undated_entries,
)
from hazeline.sources.scratch import cached, new_scratch_path
from hazeline.sources.tables import resolve_input_table, log, read_table, write_table

__all__ = ["reports_to_snapshot"]


@dataclass(frozen=True)
class _PipelineContext:
    """Context passed to each stage: input locations, settings and the output folders of completed stages."""

    spark: SparkSession
    source: str
    stations: str
    trees: int
    tune: bool
    finished: dict[str, str]

    def basis(self, stage: str) -> list:
        """Return a fingerprint of a stage's settings and input files, excluding upstream stage outputs."""
        if stage == "train":
            return ["tuned" if self.tune else self.trees]
        inputs = {
            "ingest": (self.source, "report_pages"),
            "snapshot": (self.stations, "stations"),
        }
        if stage not in inputs:
            return []
        files = resolve_input_table(self.spark, *inputs[stage]).files()
        return list(
            files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        )

    def table(self, stage: str, name: str) -> DataFrame:
        return read_table(self.spark, self.finished[stage], name)


def _ingest(run: _PipelineContext, folder: str) -> None:
    with cached(extract_entries(read_pages(run.spark, run.source))) as entries:
        write_table(select_dated_readings(entries), folder, "readings")
        write_table(select_undated_entries(entries), folder, "undated_entries")


def _features(run: _PipelineContext, folder: str) -> None:
    features, scaler = standardize(clean_station_hours(run.table("ingest", "readings")))
    write_table(features, folder, "features")
    write_table(scaler_table(run.spark, scaler), folder, "stored_scaler")


def _label(run: _PipelineContext, folder: str) -> None:
    aqi = index_readings(run.table("ingest", "readings"))
    write_table(
        attach_labels(run.table("features", "features"), aqi), folder, "labelled_hours"
    )


def _train(run: _PipelineContext, folder: str) -> None:
    labelled = run.table("label", "labelled_hours")
    cv_data = selection.bin_with_folds(labelled) if run.tune else None

    def fit(family: str) -> TreeModel:
        if family == "forest":
            return (
                selection.select_forest(cv_data).model
                if cv_data
                else fit_forest(labelled, run.trees)
            )
        return (
            selection.select_boosted(cv_data).model
            if cv_data
            else fit_boosted(labelled, BoostingSettings(run.trees))
        )

    run_together(
        run.spark,
        lambda family: save_model(fit(family), folder, family),
        ("forest", "boosted"),
    )


def _evaluate(run: _PipelineContext, folder: str) -> None:
    write_evaluation(
        run.table("label", "labelled_hours"),
        load_models(run.spark, run.finished["train"]),
        folder,
    )


def _explain(run: _PipelineContext, folder: str) -> None:
    model = load_model(run.spark, run.finished["train"], "boosted")
    write_explanation(run.table("label", "labelled_hours"), model, folder)


def _snapshot(run: _PipelineContext, folder: str) -> None:
    model = load_model(run.spark, run.finished["train"], "forest")
    stations = read_table(run.spark, run.stations, "stations")
    write_snapshot(
        station_snapshot(run.table("label", "labelled_hours"), model, stations).drop(
            "label"
        ),
        folder,
    )


# Stage name -> (stage function, main output table), in execution order.
STAGES: dict[str, tuple[Callable[[_PipelineContext, str], None], str]] = {
    "ingest": (_ingest, "readings"),
    "features": (_features, "features"),
    "label": (_label, "labelled_hours"),
    "train": (_train, "tree_nodes"),
    "evaluate": (_evaluate, "model_metrics"),
    "explain": (_explain, "feature_importance"),
    "snapshot": (_snapshot, "station_snapshot"),
}


def reports_to_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stage: str | None = None,
    trees: int = 100,
    tune: bool = False,
    stations: str | None = None,
) -> DataFrame:
    """Run all pending stages from report pages to the station snapshot, or only the given ``stage``.

    With ``tune``, both models are selected by the grid search used in ``train_and_select_models``.
    Changing a stage's input files or settings invalidates it and all later stages. Running a single stage
    requires all earlier stages to be complete. Returns the main output table of the last requested stage.
    """
    output = output or new_scratch_path(spark, "reports_to_snapshot")
    run = _PipelineContext(spark, source, stations or source, trees, tune, {})
    journal = Journal(spark, f"{output}/journal")
    journal_entries = (journal.latest() or {}).items()
    completed = dict(
        itertools.takewhile(
            lambda entry: entry[1]["basis"] == run.basis(entry[0]), journal_entries
        )
    )
    required_stages = list(STAGES)
    if stage is not None:
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        *upstream_stages, _ = required_stages = required_stages[
            : required_stages.index(stage) + 1
        ]
        if missing := [name for name in upstream_stages if name not in completed]:
            raise ValueError(f"stage {stage!r} must wait for {', '.join(missing)}")
        completed = {name: completed[name] for name in upstream_stages}

    for name in required_stages:
        if name not in completed:
            attempt = {
                "folder": f"{name}-{uuid.uuid4().hex[:12]}",
                "basis": run.basis(name),
            }
            log.info("stage %s writes to %s/%s", name, output, attempt["folder"])
            folders = {
                stage_name: f"{output}/{entry['folder']}"
                for stage_name, entry in completed.items()
            }
            STAGES[name][0](
                replace(run, finished=folders), f"{output}/{attempt['folder']}"
            )
            completed[name] = attempt
            journal.append(completed)
    return spark.read.parquet(
        f"{output}/{completed[required_stages[-1]]['folder']}/{STAGES[required_stages[-1]][1]}.parquet"
    )
