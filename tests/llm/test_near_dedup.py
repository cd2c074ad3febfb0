"""Test Order MinHash and banded alignment against brute-force pairwise alignment."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import alignment, near_dedup
from hazeline.llm.alignment import are_near, count_banded_matches
from hazeline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from hazeline.llm.order_minhash import OrderMinHash, label_occurrences
from hazeline.sources.small import create_local_df
from tests.helpers import sorted_tuples
from tests.llm.corpus import make_documents_df, random_words, with_conflicting_columns

SEQUENCES = st.lists(st.integers(0, 3), max_size=40).map(
    lambda codes: np.array(codes, np.int64)
)


def count_reference_matches(a, b, max_behind=10**6, max_ahead=10**6):
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + int(x == y and -max_behind <= j - i <= max_ahead),
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(SEQUENCES, SEQUENCES, st.integers(0, 12), st.integers(0, 12), st.integers(1, 10))
def test_banded_alignment_matches_full_dp_table(
    a, b, max_behind, max_ahead, threshold_tenths
):
    assert count_banded_matches(a, b, max_behind, max_ahead) == count_reference_matches(
        a, b, max_behind, max_ahead
    )
    matches = count_reference_matches(a, b)
    assert are_near(a, b, threshold_tenths / 10) == (
        matches >= Fraction(threshold_tenths, 10) * (len(a) + len(b) - matches)
    )


def test_band_widens_to_cover_shifted_passage():
    tokens = np.arange(900)
    assert are_near(tokens, np.roll(tokens, 100), 0.8) and not are_near(
        tokens, np.roll(tokens, 101), 0.8
    )


def test_repeated_shingles_get_distinct_labels():
    labels_a = label_occurrences(np.uint64([7, 9, 7, 7]))
    labels_b = label_occurrences(np.uint64([7, 7, 5]))
    assert (
        len(set(labels_a)) == 4 and labels_a[[0, 2]].tolist() == labels_b[:2].tolist()
    )


def test_bucket_collision_rate_reflects_content_and_order_similarity():
    minhash = OrderMinHash(n_buckets=3000)
    words = np.arange(1, 905, dtype=np.uint32)

    def collision_rate(other):
        return np.mean(
            minhash.buckets(minhash.shingles(words))
            == minhash.buckets(minhash.shingles(other))
        )

    assert collision_rate(words + 100) == pytest.approx(0.8**4, abs=0.03)
    assert collision_rate(np.roll(words, 452)) == pytest.approx(2 * 0.5**4, abs=0.03)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


@pytest.fixture(scope="module")
def corpus():
    """Return test texts and their expected duplicate classes, computed by brute force.

    Covers unrelated texts, a large near-duplicate cluster with further variants, a chain of
    successive edits, shared boilerplate and a reordered text.
    """
    rng = random.Random(15)
    base = random_words(rng, 100)
    boilerplate = random_words(rng, 70)
    cluster = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(50)]
    variants = [apply_random_edits(rng, member, 2) for member in cluster]
    chain = itertools.accumulate(
        range(15),
        lambda words, _: apply_random_edits(rng, words, 2),
        initial=random_words(rng, 120),
    )
    templated = [
        random_words(rng, rng.randrange(3, 40)) + boilerplate for _ in range(50)
    ]
    texts = [
        *(random_words(rng, 60) for _ in range(20)),
        *cluster,
        *variants,
        *chain,
        *templated,
        base[50:] + base[:50],
    ]
    rng.shuffle(texts)

    shingles = [list(zip(*(words[offset:] for offset in range(5)))) for words in texts]
    class_ids = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingles), 2):
        scaled_threshold = 4 * (len(a) + len(b))
        if (
            class_ids[i] != class_ids[j]
            and 9 * len({*a} & {*b}) >= scaled_threshold
            and 9 * count_reference_matches(a, b) >= scaled_threshold
        ):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return [" ".join(words) for words in texts], [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]


def test_duplicate_classes_match_brute_force(spark, corpus):
    texts, expected = corpus
    assert (
        sorted_tuples(
            find_near_duplicates(
                with_conflicting_columns(make_documents_df(spark, texts))
            )
        )
        == expected
    )


def test_splitting_large_candidate_group_into_blocks_preserves_links(
    spark, corpus, no_broadcasts, monkeypatch
):
    unmatched_counts = []
    original_filter = near_dedup._without_loners

    def filter_spy(members_df, config):
        candidates_df = original_filter(members_df, config)
        unmatched_counts.extend(
            df.filter("is_stray").count() for df in (members_df, candidates_df)
        )
        return candidates_df

    monkeypatch.setattr(near_dedup, "_without_loners", filter_spy)
    texts, expected = corpus
    assert (
        sorted_tuples(
            find_near_duplicates(
                make_documents_df(spark, texts), SimilarityConfig(block_load=8000)
            )
        )
        == expected
    )
    assert 0 < unmatched_counts[1] < 0.8 * unmatched_counts[0]


def test_duplicate_cluster_needs_one_alignment_per_member(monkeypatch):
    aligned_pairs, minhash = [], OrderMinHash()
    monkeypatch.setattr(
        alignment,
        "are_near",
        lambda *args: aligned_pairs.append(args) or are_near(*args),
    )
    cluster = [
        minhash.shingles(np.delete(np.arange(300, dtype=np.uint32), pos))
        for pos in range(200)
    ]
    non_duplicates = [
        minhash.shingles(np.arange(300, dtype=np.uint32) + 150 * step)
        for step in range(1, 100)
    ]
    class_ids = alignment.merge_similar_classes(
        cluster + non_duplicates, np.arange(299), np.arange(299), 0.8
    )
    assert (
        class_ids.tolist() == [0] * 200 + list(range(200, 299))
        and len(aligned_pairs) == 199
    )


def test_deduplicates_edge_case_rows(spark):
    long_words = random_words(random.Random(16), 350_000)
    texts = [
        None,
        "",
        " \n",
        "Too  short",
        "too\tSHORT",
        "too long",
        "spam " * 50_000,
        "spam " * 49_000 + "end",
    ]
    texts += [
        " ".join(words)
        for words in (
            long_words,
            apply_random_edits(random.Random(17), long_words, 500),
        )
    ]
    texts += [" ".join(long_words[:250_000] + random_words(random.Random(18), 100_000))]
    rows = [
        *enumerate(texts),
        (5, "too long"),
        (4, "too short"),
        (None, "too long"),
        (None, "too long"),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )

    class_ids = [
        class_id for _, class_id, _ in sorted_tuples(find_near_duplicates(docs_df))
    ]
    assert class_ids == [None, None, 0, 0, 0, 3, 3, 3, 5, 5, 6, 6, 8, 8, 10]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in sorted_tuples(deduplicated_df.select("doc_id"))
    ] == [None, None, 0, 3, 5, 6, 8, 10]


def test_supports_full_int64_id_range(spark):
    text = " ".join(random_words(random.Random(20), 60))
    ids = (-(2**63), -1, 2**63 - 1)
    docs_df = create_local_df(
        spark,
        [(doc_id, f"{text} {doc_id}") for doc_id in ids],
        "doc_id bigint, text string",
    )
    assert sorted_tuples(find_near_duplicates(docs_df)) == [
        (doc_id, ids[0], doc_id == ids[0]) for doc_id in ids
    ]
