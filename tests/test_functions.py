"""Test column expressions against hand-computed values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hazeline.functions import geo, index, numbers, times
from hazeline.sources.small import create_local_df
from hazeline.standards import DEFAULT_BANDS, Band


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="double"):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_sub_index_interpolates_within_bands(evaluate):
    expected = {
        0: 0,
        6: 25,
        12: 50,
        13: 51,
        25: 75.5,
        37: 100,
        38: 101,
        55: 150,
        151: 201,
        500: 500,
    }
    expected |= {501: 500, None: None}
    assert evaluate(index.sub_index("x", DEFAULT_BANDS["PM2.5"]), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("pollutant", DEFAULT_BANDS)
def test_sub_index_is_exact_at_band_upper_bounds(evaluate, pollutant):
    bands = DEFAULT_BANDS[pollutant]
    assert evaluate(index.sub_index("x", bands), [band.c_hi for band in bands]) == [
        50,
        100,
        150,
        200,
        300,
        500,
    ]


def test_sub_index_handles_values_between_bands(evaluate):
    bands = DEFAULT_BANDS["PM2.5"]
    assert evaluate(index.sub_index("x", bands), [12.5, 37.5, -1]) == [0, 0, 0]
    assert evaluate(
        index.sub_index("x", bands, bridge_gaps=True), [12.5, 37.5, -1]
    ) == [50, 100, 0]


def test_sub_index_uses_first_match_when_bands_overlap(evaluate):
    assert evaluate(
        index.sub_index("x", [Band(0, 40, 0, 80), Band(10, 20, 100, 200)]), [15, 30, 41]
    ) == [30, 60, 500]


def test_category_upper_bounds_are_inclusive(evaluate):
    values = [0, 50, 50.5, 100, 150, 200, 200.5, None]
    assert evaluate(index.aqi_category(F.col("x")), values) == [0, 0, 1, 1, 2, 3, 4, 4]
    assert evaluate(index.aqi_category(F.col("x"), missing=None), values)[-1] is None


def test_overall_index_skips_missing_sub_indices(evaluate):
    sub_indices = [F.col("x"), F.lit(None).cast("double"), F.col("x") / 2]
    assert evaluate(index.overall_aqi(sub_indices), [75.5, None]) == [75.5, None]


def test_parses_only_valid_timestamps_in_expected_format(evaluate):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    valid = ["2024-03-10T02:30:00", "2024-03-10 02:30:00"]
    out_of_range = ["2024-03-10T24:00:00", "2023-02-29T00:00:00"]
    invalid = [
        *out_of_range,
        "2024-3-10T02:30:00",
        "2024-03-10T02:30:00\n",
        "2024-03-10",
        None,
    ]
    assert evaluate(times.parse_timestamp(F.col("x")), valid + invalid, "string") == [
        dst_gap_time
    ] * 2 + [None] * len(invalid)


def test_time_arithmetic_ignores_daylight_saving(evaluate):
    time_fields = F.struct(
        times.from_epoch_hour(times.epoch_hour(F.col("x"))),
        times.format_to_minute(F.col("x")),
        times.month_of(F.col("x")),
        times.hours_between(
            times.timestamp_ntz_literal("2024-03-10 00:29:59.5"), F.col("x")
        ),
    )
    (result,) = evaluate(
        time_fields, [datetime(2024, 3, 10, 2, 59, 59, 500_000)], "timestamp_ntz"
    )
    assert tuple(result) == (
        datetime(2024, 3, 10, 2),
        "2024-03-10 02:59",
        date(2024, 3, 1),
        2.5,
    )


def test_cyclic_encode_returns_sine_and_cosine(evaluate):
    points = evaluate(F.array(*times.cyclic_encode(F.col("x"), 24)), [6, 24])
    assert points == [pytest.approx([1, 0]), pytest.approx([0, 1])]


def test_rounding_removes_float_noise_without_overflow(evaluate):
    values = [12.000000000000002, 0.1 + 0.2, 1e308, None]
    assert evaluate(numbers.round_off_noise(F.col("x")), values) == [
        12.0,
        0.3,
        1e308,
        None,
    ]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(
        numbers.finite_or_null(F.col("x")), [-1.0, math.nan, math.inf, -math.inf]
    ) == [-1.0, None, None, None]


def test_great_circle_distance_across_date_line(evaluate):
    distance = geo.great_circle_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), F.col("x"))
    assert evaluate(distance, [-179.5, 179.5]) == pytest.approx(
        [6371 * math.pi / 180, 0]
    )
