"""Tests for the shuffle behaviour and results of stuck sensor detection, using synthetic readings."""

from __future__ import annotations

import math
import re

import pytest

from hazeline.plans.quality import stuck_sensor_runs
from hazeline.plans.quality_sql import STUCK_SENSOR_RUNS
from hazeline.standards import POLLUTANTS
from tests.helpers import (
    ts_at,
    connect_duckdb,
    executed_plan,
    save_table,
    sorted_tuples,
)


def _save_readings(data_dir, readings) -> str:
    return save_table(
        data_dir, "readings", [(*reading, ts_at(0)) for reading in readings]
    )


def test_shuffles_readings_once_then_only_slice_boundaries(spark, tmp_path):
    plan = executed_plan(
        stuck_sensor_runs(
            spark,
            _save_readings(
                tmp_path, [(ts_at(hour), "a", "CO", 1.0) for hour in range(9)]
            ),
        )
    )
    _, between_shuffles, before_shuffle = plan.split("Exchange")
    assert "partial_avg" in between_shuffles and "Window" in between_shuffles
    assert "Aggregate" not in before_shuffle and "array_position" in before_shuffle
    assert re.search(
        r"Filter .*NOT .*\n(.*Project.*\n)?.*Window \[sum\(_starts", between_shuffles
    )


@pytest.mark.parametrize("min_points", [1, 2, 6])
def test_runs_match_duckdb_with_duplicates_gaps_and_invalid_readings(
    spark, tmp_path, any_slice_width, many_partitions, min_points
):
    values = [1.0, 2.0, 2.0, 3.0, *7 * [0.0], 4.0, 0.0, 5.0, 5.0, 5.0, 6.0]
    hourly = [
        (ts_at(hour), "a", pollutant, value)
        for hour, value in enumerate(values)
        for pollutant in POLLUTANTS
    ]
    one_per_slice = [
        (ts_at(400 * i), "b", "NO", value) for i, value in enumerate(values)
    ]
    duplicates = [
        (ts_at(hour), "", "CO", 9.0 + sign * hour)
        for hour in range(6)
        for sign in (-1, 1, 1, -1)
    ]
    null_keys = [
        (None, "a", "CO", 8.0),
        (ts_at(5.5), None, "CO", 8.0),
        (ts_at(5.5), "a", None, 8.0),
    ]
    invalid = [
        (ts_at(5.5), "a", "co", 8.0),
        *((ts_at(5.5), "a", "CO", value) for value in (None, -1.0, math.nan, math.inf)),
    ]
    source = _save_readings(
        tmp_path, [*hourly, *one_per_slice, *duplicates, *null_keys, *invalid]
    )
    expected = (
        connect_duckdb(source)
        .sql(STUCK_SENSOR_RUNS.replace(">= 6", f">= {min_points}"))
        .to_arrow_table()
    )
    assert len(expected) >= 9
    assert sorted_tuples(stuck_sensor_runs(spark, source, min_points)) == sorted_tuples(
        expected
    )


def test_empty_input_returns_no_runs(spark, tmp_path):
    assert sorted_tuples(stuck_sensor_runs(spark, _save_readings(tmp_path, []))) == []
