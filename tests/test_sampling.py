"""Tests that splits, folds and samples are exactly sized, unbiased, and independent of partitioning and row order."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.operators import sampling
from hazeline.plans import features
from hazeline.sources.small import create_local_df
from hazeline.sources.tables import read_table
from tests.helpers import assert_same_rows, ts_at, load_table, sorted_tuples

SAMPLE_SCHEMA = "ts timestamp_ntz, station string, category int"


@given(st.dictionaries(st.integers(0, 4), st.integers(1, 10**13), min_size=1))
def test_quotas_sum_to_test_size_and_are_proportional_within_one_row(category_counts):
    total = sum(category_counts.values())
    quotas = sampling.allocate_test_counts(category_counts, Fraction(1, 5))
    assert sum(quotas.values()) == -(-total // 5)
    assert all(
        abs(quotas[c] - Fraction(category_counts[c] * sum(quotas.values()), total)) < 1
        for c in category_counts
    )


def test_split_preserves_category_proportions_without_station_bias(
    spark, medium_tables
):
    split_pdf = features.stratified_split(spark, medium_tables).toPandas()
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert len(split_pdf) == len(load_table(medium_tables, "labelled_hours"))
    assert len(test_pdf) == math.ceil(len(split_pdf) / 5)
    assert (
        (
            test_pdf.category.value_counts()
            - split_pdf.category.value_counts() * len(test_pdf) / len(split_pdf)
        ).abs()
        < 1
    ).all()
    assert (
        test_pdf.station.value_counts(normalize=True)
        - split_pdf.station.value_counts(normalize=True)
    ).abs().max() < 0.03


def test_rare_category_can_be_absent_from_test_split(spark):
    df = create_local_df(
        spark,
        [(ts_at(hour), "a", 0 if hour else 4) for hour in range(9)],
        SAMPLE_SCHEMA,
    )
    counts_df = sampling.with_split(df).groupBy("category", "split").count()
    assert sorted_tuples(counts_df) == [
        (0, "test", 2),
        (0, "train", 6),
        (4, "train", 1),
    ]


def test_rare_category_is_assigned_only_to_first_folds(spark):
    df = create_local_df(
        spark,
        [(ts_at(hour), "a", 0 if hour < 7 else 3) for hour in range(9)],
        SAMPLE_SCHEMA,
    )
    assert [row[3] for row in sorted_tuples(sampling.with_folds(df))] == [
        0,
        0,
        1,
        1,
        2,
        3,
        4,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "operator",
    [
        sampling.with_split,
        sampling.with_folds,
        sampling.with_station_folds,
        partial(sampling.exact_sample, size=50),
    ],
)
def test_sampling_is_independent_of_partitioning_and_row_order(
    spark, small_tables, many_partitions, operator
):
    df = read_table(spark, small_tables, "labelled_hours")
    assert_same_rows(
        operator(df.repartition(5, "pm10").sortWithinPartitions(F.desc("co"))),
        operator(df),
        0,
    )


def test_sample_is_uniform_with_exact_size_and_unmodified_rows(
    spark, small_tables, medium_tables
):
    sample_pdf = features.sample_rows(spark, medium_tables).toPandas()
    source_pdf = load_table(medium_tables, "labelled_hours").to_pandas()
    assert (
        len(sample_pdf.drop_duplicates().merge(source_pdf)) == len(sample_pdf) == 2000
    )
    assert (
        sample_pdf.station.value_counts(normalize=True)
        - source_pdf.station.value_counts(normalize=True)
    ).abs().max() < 0.03
    assert features.sample_rows(spark, small_tables).count() == len(
        load_table(small_tables, "labelled_hours")
    )


def test_smaller_sample_is_subset_of_larger_sample(spark, medium_tables):
    small_sample, large_sample = (
        set(sorted_tuples(features.sample_rows(spark, medium_tables, size)))
        for size in (30, 3000)
    )
    assert len(small_sample) == 30
    assert small_sample < large_sample
