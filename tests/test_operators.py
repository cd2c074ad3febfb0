"""Tests for distributed operators against single-task reference implementations."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazeline.operators import cleaning
from hazeline.operators.components import connected_components
from hazeline.operators.features import label_station_hours, standardize
from hazeline.operators.joins import join_lookup, fits_broadcast, skew_join
from hazeline.operators.pivot import pivot_station_hours
from hazeline.operators.quantiles import exact_quantiles
from hazeline.operators.windows import (
    find_consecutive_runs,
    with_lookback,
    with_rolling_means,
)
from hazeline.plans import exploration, quality
from hazeline.schemas import RAW_READINGS
from hazeline.sources.small import collect_small, create_local_df
from hazeline.standards import POLLUTANTS
from tests.helpers import assert_same_rows, ts_at, load_table, save_table, sorted_tuples


def load_valid_readings(data_dir):
    pdf = load_table(data_dir, "readings").to_pandas()
    return pdf[
        pdf.pollutant.isin(POLLUTANTS) & np.isfinite(pdf.value) & (pdf.value >= 0)
    ]


@pytest.fixture(scope="module")
def series(spark):
    """Time series ranging from dense to sparse relative to the slice width, with nulls and extreme outliers."""
    rng, rows = random.Random(1), []
    for station, mean_gap_hours in {
        "dense": 0.5,
        "hourly": 3,
        "sparse": 200,
        "mixed": 30,
    }.items():
        hours = -600.0
        for _ in range(900):
            hours += rng.choice([1, 8, 24, rng.expovariate(1 / mean_gap_hours) + 0.001])
            value = rng.choice([None, 1e200, *[rng.random()] * 30])
            rows.append((station, ts_at(hours), value, int(rng.random() < 0.9)))
    return create_local_df(
        spark, rows, "station string, ts timestamp_ntz, x double, state int"
    ).cache()


@pytest.mark.parametrize("lookback", [1, 23])
def test_lookback_matches_window_partitioned_by_station(
    series, any_slice_width, lookback
):
    def build_window_columns(window):
        mean = F.avg("x").over(window.rowsBetween(-lookback, 0))
        return {"mean": mean, "earlier": F.lag("ts", lookback).over(window)}

    expected = series.withColumns(
        build_window_columns(Window.partitionBy("station").orderBy("ts"))
    )
    assert_same_rows(
        with_lookback(series, ["station"], lookback, build_window_columns), expected, 0
    )


def test_rolling_means_match_self_join(series, any_slice_width):
    right_df = series.select(
        "station", F.col("ts").alias("then"), F.col("x").alias("y")
    )
    age = F.col("ts") - F.col("then")
    means = (
        F.avg(F.when(age < timedelta(hours=h), F.col("y"))).alias(f"mean_{h}")
        for h in (5, 24)
    )
    expected = (
        series.join(right_df, "station")
        .where(F.col("then") <= F.col("ts"))
        .groupBy(*series.columns)
        .agg(*means)
    )
    assert_same_rows(
        with_rolling_means(
            series, ["station"], {"mean_5": ("x", 5), "mean_24": ("x", 24)}
        ),
        expected,
        1e-12,
    )


@pytest.mark.parametrize("max_gap", [None, timedelta(hours=24)])
def test_consecutive_runs_are_merged_across_slices(series, any_slice_width, max_gap):
    runs = []
    for station, ts, _, state in sorted_tuples(series):
        if (
            runs
            and runs[-1][:2] == (station, state)
            and ts - runs[-1][3] <= (max_gap or timedelta.max)
        ):
            runs[-1] = (*runs[-1][:3], ts, runs[-1][4] + 1)
        else:
            runs.append((station, state, ts, ts, 1))
    actual = find_consecutive_runs(
        series, ["station"], "state", F.col("n") >= 4, max_gap
    )
    assert sorted_tuples(actual) == sorted(run for run in runs if run[4] >= 4)


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(3)
    distributions = {
        "one": np.array([7.0]),
        "ties": rng.integers(0, 4, 1000).astype(float),
        "signed": rng.normal(size=3001),
        "cluster": 1000 + rng.random(2000) * 1e-9,
        "tiny": 10.0 ** rng.uniform(-30, -5, 500),
        "huge": 10.0 ** rng.uniform(-5, 308, 500),
    }
    rows = [(name, value) for name, values in distributions.items() for value in values]
    df = create_local_df(spark, rows, "name string, value double")
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = exact_quantiles(df, ["name"], probabilities)
    assert actual == exact_quantiles(
        df.groupBy("name", "value").count(), ["name"], probabilities, "count"
    )
    for name, values in distributions.items():
        assert actual[name,].n == len(values)
        np.testing.assert_allclose(
            actual[name,].values, np.quantile(values, probabilities), 1e-15
        )


def test_outlier_fences_are_inclusive(spark):
    def get_inliers(values):
        readings = create_local_df(
            spark, [(None, None, "CO", value) for value in values], RAW_READINGS
        )
        return sorted(row.value for row in cleaning.remove_outliers(readings).collect())

    assert get_inliers([1, 2, 3, 4, 5, 100, -1, None, float("nan")]) == [1, 2, 3, 4, 5]
    assert get_inliers([1, 2, 3, 4, 5, 12.25]) == [1, 2, 3, 4, 5, 12.25]


def test_standardize_zero_fills_nulls_and_scales_constants_to_zero(spark):
    rows = [(ts_at(hour), "a", "CO", 0.7) for hour in range(3)] + [
        (ts_at(1), "a", "PM10", 2),
        (ts_at(2), "a", "PM10", 4),
    ]
    features, scaler = standardize(
        pivot_station_hours(create_local_df(spark, rows, RAW_READINGS))
    )
    assert scaler["PM10"] == pytest.approx((2, 1.632993))
    expected = [[-1.224745, 0, 0], [0, 0, 0], [1.224745, 0, 0]]
    np.testing.assert_allclose(
        sorted_tuples(features.select("pm10", "co", "so2")), expected, 1e-6
    )


def test_outlier_only_hour_is_dropped_but_affects_later_labels(spark):
    rows = [(ts_at(hour), "a", "PM2.5", 994 if hour == 4 else 1) for hour in range(7)]
    labelled = sorted_tuples(
        label_station_hours(create_local_df(spark, rows, RAW_READINGS)).select(
            "ts", "pm25", "category"
        )
    )
    assert labelled == [
        (ts_at(hour), 1, category)
        for hour, category in {0: 0, 1: 0, 2: 0, 3: 0, 5: 4, 6: 3}.items()
    ]


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize("edges_per_task", [70, 1000])
def test_connected_components_handles_long_chains_and_stars(
    spark, tiny_batches, shuffled, edges_per_task
):
    ids = list(range(600))
    if shuffled:
        random.Random(5).shuffle(ids)
    chain = ids[:300]
    star = ids[300:500]
    pairs = ids[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[50], node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        sorted_tuples(
            connected_components(
                create_local_df(spark, edges, "a bigint, b bigint"), edges_per_task
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, no_broadcasts, many_partitions, how
):
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(0, 400).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "key", how, spread_by="id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    if how != "left_anti":
        assert (
            joined_df.selectExpr("key", "spark_partition_id()")
            .distinct()
            .where("key = 0")
            .count()
            == 3
        )


def test_skew_join_salts_only_hot_keys(spark, no_broadcasts, many_partitions):
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 200, 7)) AS key"
    )
    lookup_df = spark.range(0, 150).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(skewed_df, lookup_df, "key", spread_by="id", rows_per_salt=10)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    partitions_per_key = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert sorted_tuples(partitions_per_key.where("count > 1")) == [(0, 3)]
    assert skew_join(skewed_df.limit(0), lookup_df, "key", spread_by="id").isEmpty()


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(2).selectExpr("struct(repeat('x', 10000000)) AS wide")
    )


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), "numbers", 3)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_repeated_outlier_trim_matches_pandas_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = {
        row[0]: row[1:]
        for row in quality.repeated_outlier_trim(spark, data_dir).collect()
    }
    for pollutant, values in load_valid_readings(data_dir).groupby("pollutant").value:
        counts = [len(values)]
        while len(counts) < 2 or counts[-1] < counts[-2]:
            q1, q3 = values.quantile([0.25, 0.75])
            lo = round(q1 - 3 * (q3 - q1), 9)
            hi = round(q3 + 3 * (q3 - q1), 9)
            values = values[values.between(lo, hi)]
            counts.append(len(values))
        assert actual.pop(pollutant) == (
            counts[0],
            counts[1],
            counts[-1],
            len(counts) - 2,
            lo,
            hi,
        )
    assert not actual


def assert_near_quantile(values, estimate, probability, rank_error):
    rank_error += 1 / len(values)
    assert (values < estimate).mean() <= probability + rank_error
    assert (values <= estimate).mean() >= probability - rank_error


def test_approx_quantiles_are_within_rank_error(spark, medium_tables):
    valid_pdf = load_valid_readings(medium_tables)
    for row in quality.approx_outlier_fences(spark, medium_tables).collect():
        values = valid_pdf.value[valid_pdf.pollutant == row.pollutant]
        assert (row.n, row.hi) == (len(values), row.q3 + 3 * (row.q3 - row.q1))
        assert_near_quantile(values, row.q1, 0.25, 0.0001)
        assert_near_quantile(values, row.q3, 0.75, 0.0001)

    actual = {
        row[:3]: row
        for row in exploration.approx_station_percentiles(
            spark, medium_tables
        ).collect()
    }
    for key, values in valid_pdf.groupby(
        ["station", "pollutant", valid_pdf.ts.dt.year]
    ).value:
        row = actual.pop(key)
        assert (row.n, row.max_value) == (len(values), values.max())
        for percentile in (50, 95, 98):
            assert_near_quantile(values, row[f"p{percentile}"], percentile / 100, 0.002)
    assert not actual


def test_approx_coverage_is_within_tolerance_and_ignores_order_and_duplicates(
    spark, medium_tables, tmp_path
):
    valid_pdf = load_valid_readings(medium_tables).dropna(subset=["ts", "station"])
    valid_pdf = valid_pdf.assign(
        month=valid_pdf.ts.dt.strftime("%Y-%m"), hour=valid_pdf.ts.dt.floor("h")
    )
    coverage = exploration.approx_monthly_coverage(spark, medium_tables).cache()
    assert coverage.count() == (valid_pdf.month.nunique() + 1) * 8
    for month, pollutant, n_readings, estimate in coverage.collect():
        group_pdf = valid_pdf[(valid_pdf.month == month) | (month == "all")]
        group_pdf = group_pdf[(group_pdf.pollutant == pollutant) | (pollutant == "all")]
        assert n_readings == len(group_pdf)
        assert estimate == pytest.approx(
            len(group_pdf.drop_duplicates(["station", "hour"])), rel=0.03, abs=2
        )

    readings = load_table(medium_tables, "readings")
    duplicated_readings = readings.take(
        np.random.default_rng(1).permutation(2 * len(readings)) // 2
    )
    coverage_with_duplicates = exploration.approx_monthly_coverage(
        spark, save_table(tmp_path, "readings", duplicated_readings)
    )
    assert_same_rows(
        coverage_with_duplicates.drop("n_readings"), coverage.drop("n_readings")
    )
