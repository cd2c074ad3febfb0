"""Tests that task memory and shuffle volume stay bounded as the number of readings grows."""

from __future__ import annotations

import pytest

from hazeline.operators import partitioning
from hazeline.operators.features import label_station_hours
from hazeline.operators.pivot import pivot_station_hours
from hazeline.plans import incremental, index, quality
from hazeline.sources.tables import read_table
from hazeline.streaming import jobs
from tests.helpers import ts_at, executed_plan, save_table, sorted_tuples


@pytest.fixture
def readings(tmp_path, monkeypatch):
    """Synthetic data sized for 20 partitions: 100 hourly readings of a constant value, each resent about a year later."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    rows = [
        (ts_at(hour), "a", "PM2.5", 37.5, ts_at(hour + delay))
        for delay in (0, 9000)
        for hour in range(100)
    ]
    return save_table(tmp_path / "in", "readings", rows)


def test_stuck_sensor_runs_sizes_partitions_by_input_row_count(spark, readings):
    runs_df = quality.stuck_sensor_runs(spark, readings)
    assert ", 20), REPARTITION_BY_NUM" in executed_plan(runs_df)
    assert sorted_tuples(runs_df) == [("a", "PM2.5", ts_at(0), ts_at(99), 100, 37.5)]


def test_aqi_rule_impact_bounds_partition_size(spark, readings):
    changes_df = index.aqi_rule_impact(spark, readings)
    assert ", 20), REPARTITION_BY_NUM" in executed_plan(changes_df)
    assert sorted_tuples(changes_df) == [("a", 0, 1, 100, 1.0)]


def test_corrected_aqi_sizes_window_partitions_by_rows_per_task(
    spark, readings, monkeypatch
):
    for rows_per_task, n_partitions in (20, 10), (8, 25):
        monkeypatch.setattr(partitioning, "ROWS_PER_TASK", rows_per_task)
        hourly_df = index.corrected_aqi(spark, readings)
        assert f", {n_partitions}), REPARTITION_BY_NUM" in executed_plan(hourly_df)
        assert sorted_tuples(hourly_df) == [
            (ts_at(hour), "a", None, 37.5, None, None, 100.0, 1) for hour in range(100)
        ]


@pytest.mark.parametrize("pivot", [pivot_station_hours, label_station_hours])
def test_station_hour_aggregation_sizes_partitions_by_input_row_count(
    spark, readings, pivot
):
    hourly_df = pivot(read_table(spark, readings, "readings")).select("ts", "pm25")
    _, before_shuffle, *_ = executed_plan(hourly_df).split(", 20), REPARTITION_BY_NUM")
    assert "Aggregate" not in before_shuffle.split("FileScan")[0]
    assert sorted_tuples(hourly_df) == [(ts_at(hour), 37.5) for hour in range(100)]


def test_multi_batch_exposures_are_aggregated_after_range_partitioning(spark, readings):
    exposures_df = jobs.stream_sliding_exposures(spark, readings)
    after_shuffle, before_shuffle = executed_plan(exposures_df).split(
        "Exchange rangepartitioning(window_end"
    )
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
    assert sorted_tuples(exposures_df) == [
        ("a", "PM2.5", ts_at(end), 2 * min(end, 24, 124 - end), 37.5)
        for end in range(1, 124)
    ]


def test_corrections_are_written_with_range_partitioning_from_merge(
    spark, readings, tmp_path
):
    merged_df = incremental.merge_reading_corrections(
        spark, readings, str(tmp_path / "out")
    )
    assert sorted_tuples(merged_df) == [
        (ts_at(hour), "a", "PM2.5", 37.5, ts_at(hour + 9000), ts_at(hour))
        for hour in range(100)
    ]
    piece_dirs = tmp_path.glob("out/*/current_readings/piece=*")
    assert [len(list(piece_dir.rglob("*.parquet"))) for piece_dir in piece_dirs] == [
        10,
        10,
    ]


def test_duplicate_detection_shuffles_once_without_map_side_aggregation(
    spark, readings
):
    duplicates_df = quality.repeated_readings(spark, readings)
    _, before_shuffle = executed_plan(duplicates_df).split("Exchange")
    assert (
        ", 20), REPARTITION_BY_NUM" in before_shuffle
        and "Aggregate" not in before_shuffle
    )
    assert sorted_tuples(duplicates_df) == [
        (ts_at(h), "a", "PM2.5", 2, 1, 37.5, 37.5, 37.5, ts_at(h), ts_at(h + 9000))
        for h in range(100)
    ]
