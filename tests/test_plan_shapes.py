"""Tests for the physical plan properties that jobs need in order to scale to very large tables."""

from __future__ import annotations

import re

import pytest

from hazeline.plans import evaluation, exploration, features, index, quality
from tests.helpers import executed_plan


def test_pivot_prunes_scan_and_shuffles_once(spark, small_tables):
    plan = executed_plan(exploration.station_hour_pivot(spark, small_tables))
    assert "received_at" not in plan
    assert "PushedFilters: [IsNotNull" in plan
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan


def test_category_distribution_scans_once_and_reuses_exchange(spark, small_tables):
    plan = executed_plan(index.category_distribution(spark, small_tables))
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1
    assert "Python" not in plan and "Join" not in plan


def test_stratified_split_does_not_shuffle(spark, small_tables):
    assert "ShuffleQueryStage" not in executed_plan(
        features.stratified_split(spark, small_tables)
    )


def test_classification_report_scans_log_once_with_column_pruning(spark, small_tables):
    plan = executed_plan(evaluation.classification_report(spark, small_tables))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<model:string,label:int,prediction:int>"
    ]


def test_neighbour_gap_fill_join_keys_include_timestamp(spark, small_tables):
    join_keys = re.findall(
        r"Join \[(.*?)\]",
        executed_plan(quality.neighbour_gap_fill(spark, small_tables)),
    )
    assert len(join_keys) == 2 and all("ts#" in key for key in join_keys)
