"""Test embedding search and deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm import jobs, jobs_sql, vector_dedup
from hazeline.llm.search import quantize, top_k
from hazeline.llm.tiles import count_blocks
from hazeline.llm.vector_dedup import find_near_vectors, principal_axes
from hazeline.llm.vectors import ColumnarVectors, pairs_reaching
from hazeline.sources.small import create_local_df
from tests.helpers import assert_same_rows, executed_plan, sorted_tuples
from tests.llm.corpus import query_duckdb, save, with_conflicting_columns


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """Write a test embeddings table.

    Contains random vectors, exact duplicates (about a third of the rows), a cluster and a chain
    of near-duplicates, and invalid vectors.
    """
    rng = np.random.default_rng(5)
    centre, orthogonal = np.linalg.qr(rng.normal(size=(12, 2)))[0].T
    chain = [
        math.cos(0.3 * step) * centre + math.sin(0.3 * step) * orthogonal
        for step in range(9)
    ]
    cluster = -centre + rng.normal(0, 0.09, (60, 12))
    vectors = np.vstack(
        [rng.normal(size=(100, 12)), chain, cluster, np.ones((90, 12))]
    ).tolist()
    vectors += [
        None,
        [0.0] * 12,
        *([invalid, *[1.0] * 11] for invalid in (None, math.nan, math.inf)),
    ] * 8
    rows = [
        (int(vec_id), vector, [0, 0, 0, 1, None][vec_id % 7 % 5])
        for vec_id, vector in zip(rng.permutation(299) - 40, vectors)
    ]
    return save(tmp_path_factory.mktemp("vectors"), "embeddings", rows)


def test_prunes_pairs_below_threshold_before_last_dimensions():
    matrix = np.random.default_rng(6).normal(size=(200, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    left = ColumnarVectors.of(matrix[:1])
    right = ColumnarVectors.of(matrix)
    right.blocks[-1, :, 1:] = 1e6 * left.blocks[-1]
    _, right_indices, products = pairs_reaching(left, right, np.array([0.95]))
    assert right_indices.tolist() == [0] and products == pytest.approx(1)


@pytest.mark.parametrize("width", [0, 1, 5, 8, 67])
def test_pruned_dot_products_match_matmul_for_any_dimension(width):
    left, right = np.random.default_rng(width).normal(size=(2, 80, width))
    for threshold in (-math.inf, 0.0, 2.5 * math.sqrt(width)):
        i, j, products = pairs_reaching(
            ColumnarVectors.of(left), ColumnarVectors.of(right), np.full(80, threshold)
        )
        np.testing.assert_array_equal([i, j], np.nonzero(left @ right.T >= threshold))
        np.testing.assert_allclose(products, (left @ right.T)[i, j], atol=1e-11)


def test_search_matches_brute_force(spark, embeddings):
    expected = query_duckdb(embeddings, jobs_sql.NEAREST_VECTORS)
    assert_same_rows(jobs.nearest_vectors(spark, embeddings), expected)

    df = with_conflicting_columns(jobs.read(spark, embeddings, "embeddings"))
    df = df.withColumn("embedding", quantize("embedding", 64))
    tiled_df = top_k(df.filter("vec_id % 20 = 0"), df, 20, block_components=200)
    assert_same_rows(tiled_df, expected)
    assert "Join" not in executed_plan(tiled_df)


def test_search_is_exact_beyond_double_precision_and_on_edge_cases(spark):
    large_value = 2**30
    schema = "vec_id bigint, embedding array<long>"
    queries_df = create_local_df(
        spark, [(0, [large_value, 1]), (0, [large_value, 2]), (None, [1])], schema
    )
    rows = [
        (0, [large_value, 9]),
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        *[(3, [1])] * 2,
        (4, []),
        (5, [2**40]),
        (None, [1]),
    ]
    result_df = top_k(queries_df, create_local_df(spark, rows, schema), 9)
    assert sorted_tuples(result_df) == [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
        (0, 3, 3, large_value),
        (0, 4, 3, large_value),
        (0, 5, 4, 0),
    ]
    assert sorted_tuples(top_k(queries_df, queries_df, 1, skip_own=False)) == [
        (0, 1, 0, 2**60 + 2)
    ]
    assert (
        sorted_tuples(top_k(queries_df, queries_df.limit(0), 1))
        == sorted_tuples(top_k(queries_df.limit(0), queries_df, 1))
        == []
    )


def test_search_rejects_non_integer_vectors(spark, embeddings):
    df = jobs.read(spark, embeddings, "embeddings")
    with pytest.raises(TypeError, match="quantize"):
        top_k(df, df, 1)


def test_connected_components_match_brute_force(spark, embeddings):
    expected = query_duckdb(embeddings, jobs_sql.VECTOR_COMPONENTS)
    assert len(set(expected["n_links"].to_pylist())) > 10
    assert_same_rows(jobs.near_duplicate_vectors(spark, embeddings), expected)


def test_connected_components_are_unchanged_with_small_tiles_and_no_broadcasts(
    spark, embeddings, no_broadcasts
):
    df = with_conflicting_columns(jobs.read(spark, embeddings, "embeddings"))
    result_df = find_near_vectors(df, 0.93, within="label", block_components=250)
    assert_same_rows(result_df, query_duckdb(embeddings, jobs_sql.VECTOR_COMPONENTS))


def test_cosine_threshold_is_inclusive_for_any_scale_or_dimension(spark):
    rows = [
        (1, [3.0, 4.0]),
        (2, [2.0**900]),
        (3, [0.0, -(2.0**-900), 0.0]),
        *[(4, [0.0, -1.0])] * 2,
    ]
    rows += [(5, []), (6, [0.0, None, -1.0]), (None, [3.0, 4.0])]
    result_df = find_near_vectors(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>"), 0.6
    )
    assert sorted_tuples(result_df) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 2, 3, True),
        *[(4, 2, 3, False)] * 2,
        (5, 0, 5, True),
        (6, 0, 6, True),
    ]


def test_first_principal_axis_has_greatest_variance(spark):
    vectors = np.random.default_rng(7).normal([9, 0, 0], [0.01, 0.1, 2], (300, 3))
    axes = principal_axes(
        create_local_df(
            spark, [(vector,) for vector in vectors.tolist()], "vector array<double>"
        )
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(3), atol=1e-12)
    assert abs(axes[2, 0]) > 0.99


def test_block_count_targets_parallelism_and_respects_max_block_size(spark):
    loads_df = create_local_df(
        spark, [(1,), (300,), (5000,), (9600,), (160_000,)], "load bigint"
    )
    counts_df = loads_df.select(
        "load", count_blocks(F.col("load"), 1600, wanted=F.lit(6))
    )
    assert sorted_tuples(counts_df) == [
        (1, 1),
        (300, 3),
        (5000, 6),
        (9600, 6),
        (160_000, 100),
    ]


@pytest.mark.parametrize("n_blocks", [1, 2])
def test_large_tile_prunes_distant_pairs_without_losing_links(monkeypatch, n_blocks):
    vectors = np.random.default_rng(8).normal(size=(3000, 3))
    nodes = np.arange(3000)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    blocks = nodes % n_blocks
    pair_mask = blocks[:, None] != blocks if n_blocks > 1 else nodes[:, None] != nodes
    tile_coords = {
        "block": blocks,
        "row": 0 * nodes,
        "column": 0 * nodes + n_blocks - 1,
    }
    tile = pa.table(
        {
            "key": nodes,
            "node": nodes,
            "vector": vectors.tolist(),
            "copies": 1 + nodes % 3,
            **tile_coords,
        }
    )
    pair_counts = []

    def pairs_reaching_spy(left, right, thresholds):
        pair_counts.append(len(left) * len(right))
        return pairs_reaching(left, right, thresholds)

    monkeypatch.setattr(vector_dedup, "pairs_reaching", pairs_reaching_spy)
    actual = vector_dedup._link_tile(tile, np.eye(3), 0.93)
    assert (
        actual["n_links"].to_pylist()
        == (
            (pair_mask & (unit_vectors @ unit_vectors.T >= 0.93)) @ (1 + nodes % 3)
        ).tolist()
    )
    assert sum(pair_counts) < pair_mask.sum() / 4
