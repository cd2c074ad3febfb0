"""Test weighted fair queueing against a sequential reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeline.llm.mixing import Recipe, mix_documents, plan_mix
from hazeline.sources.small import create_local_df
from tests.helpers import assert_same_rows, executed_plan, sorted_tuples
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = Recipe(weights=(1, 2, 3))

# Document count per source, with sources ordered by code point and null last.
SOURCES = {
    "": 30,
    "Z": 3,
    "a": 40,
    "hot": 400,
    "ü": 25,
    "\uffff": 60,
    "😀": 1,
    None: 50,
}
WEIGHTS = {source: 1 + i % 3 for i, source in enumerate(SOURCES)}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    sources = [source for source, n_docs in SOURCES.items() for _ in range(n_docs)]
    rows = [
        (doc_id, "wo\xa0rd\t" * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMA))


def compute_reference_targets(sizes: Counter) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        fair_share = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if fair_share * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: fair_share * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def plain_queue(docs):
    """Return the source sizes, source targets and document ID order from a single-process reference queue."""
    rows = sorted_tuples(
        docs.select(
            F.xxhash64(F.lit(RECIPE.seed), "doc_id", "text"), "doc_id", "text", "source"
        )
    )
    sizes = Counter()
    queued_sizes = Counter()
    queue = []
    selected_ids = []
    for _, _, text, source in rows:
        sizes[source] += text.count("\t")
    targets = compute_reference_targets(sizes)
    remaining_budget = sizes.total()
    for doc_hash, doc_id, text, source in rows * 3:
        if queued_sizes[source] < targets[source]:
            queued_sizes[source] += text.count("\t")
            queue.append(
                (
                    queued_sizes[source] / targets[source],
                    doc_hash,
                    doc_id,
                    text.count("\t"),
                )
            )
    for *_, doc_id, size in sorted(queue):
        if (remaining_budget := remaining_budget - size) >= 0:
            selected_ids.append(doc_id)
    return sizes, targets, selected_ids


def test_plan_meets_every_target_within_one_document(
    docs, plain_queue, many_partitions
):
    sizes, targets, selected_ids = plain_queue
    plan_df = plan_mix(docs, RECIPE)
    sampled_sizes = Counter()
    for row in plan_df.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * selected_ids.count(row.doc_id) <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert sizes.total() - 30 < sampled_sizes.total() <= sizes.total()
    assert (
        1
        < sum(target == 3 * sizes[source] for source, target in targets.items())
        < len(targets)
    )
    assert not any(
        name in executed_plan(plan_df) for name in ("Python", "Arrow", "RDD")
    )


def test_mix_matches_reference_regardless_of_partitioning(
    docs, plain_queue, many_partitions, no_broadcasts
):
    mixed_df = mix_documents(docs.repartition(5, "text"), RECIPE)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == plain_queue[2]


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    long_text = "w " * 400_000
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (None, "x y", "a"),
        *[(3, "x", None)] * 2,
        (4, long_text, "other"),
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    recipe = Recipe({"a": 1, None: 5}, max_epochs=2)
    assert sorted_tuples(
        plan_mix(docs, recipe).select(
            "doc_id", "size", "source_size", "target", "taken"
        )
    ) == [
        (None, 2, 2, 4.0, 4),
        (1, 0, 2, 4.0, 0),
        (2, 0, 2, 4.0, 0),
        *[(3, 1, 2, 4.0, 2)] * 2,
        (4, 400_000, 400_000, 0.0, 0),
    ]
    assert_same_rows(
        mix_documents(docs, recipe), create_local_df(spark, rows[2:5] * 2, SCHEMA)
    )


def test_heavily_duplicated_row_does_not_exceed_source_target(spark, many_partitions):
    rows = [(0, "x y", "a")] * 300 + [(doc_id, "x y", "b") for doc_id in range(1, 301)]
    docs = create_local_df(
        spark, [(*row, i % 7) for i, row in enumerate(rows)], f"{SCHEMA}, crawl int"
    )
    summary_df = (
        plan_mix(docs, RECIPE)
        .groupBy("source")
        .agg(F.count("*"), F.max("target"), F.sum("taken"))
    )
    assert sorted_tuples(summary_df) == [("a", 300, 400.0, 400), ("b", 300, 800.0, 800)]

    mixed_rows = mix_documents(docs, RECIPE).collect()
    assert all(
        [row.source for row in mixed_rows[start : start + 3]].count("a") == 1
        for start in range(0, 600, 3)
    )
    assert mix_documents(docs.repartition(4, "crawl"), RECIPE).collect() == mixed_rows


@pytest.mark.parametrize("arguments", [([],), ([-1],), ([1], -0.5), ([1], 1.0, 0)])
def test_rejects_invalid_recipe(arguments):
    with pytest.raises(ValueError, match="a mix needs"):
        Recipe(*arguments)
