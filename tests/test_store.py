"""Tests for the transactional table store used by the incremental and streaming jobs."""

from __future__ import annotations

import pytest

from hazeline.sources import filesystem
from hazeline.sources import store as store_module
from hazeline.sources.filesystem import Journal
from hazeline.sources.scratch import (
    RDDCheckpointer,
    IterationState,
    materialize,
    get_scratch_root,
    materialize_with_row_id,
)
from hazeline.sources.small import create_local_df
from hazeline.sources.store import Store, Table, totals
from tests.helpers import sorted_tuples

SUMS_TABLE = Table("sums", "key string, n bigint", "key", totals("key"))
LOG_TABLE = Table("log", "key string, n bigint")


class Stop(Exception):
    """Raised to simulate a failure partway through a batch."""


def add(store, rows):
    store.write(SUMS_TABLE, rows)
    store.write(LOG_TABLE, rows)


@pytest.fixture
def batch(spark):
    return lambda *keys: create_local_df(
        spark, [(key, 1) for key in keys], LOG_TABLE.schema
    )


def test_apply_is_idempotent_per_batch_id(spark, tmp_path, batch):
    store = Store(spark, str(tmp_path))
    assert sorted_tuples(store.read(SUMS_TABLE)) == []
    for batch_id, rows in [
        (0, batch("a", "a")),
        (1, batch("a", "b")),
        (1, batch("a", "b")),
        (0, batch("c")),
    ]:
        Store(spark, str(tmp_path)).apply(add, rows, batch_id)
    store = Store(spark, str(tmp_path))
    assert sorted_tuples(store.read(SUMS_TABLE)) == [("a", 3), ("b", 1)]
    assert sorted_tuples(store.read_previous(SUMS_TABLE)) == [("a", 2)]
    assert (
        sorted_tuples(store.read(SUMS_TABLE, ["b"]))
        == sorted_tuples(store.read(SUMS_TABLE, matching=batch("b").select("key")))
        == [("b", 1)]
    )
    assert store.read(LOG_TABLE).count() == 4


def test_interrupted_batch_rolls_back_all_tables(spark, tmp_path, batch):
    def add_and_fail(store, rows):
        add(store, rows)
        assert sorted_tuples(store.read(SUMS_TABLE)) == [("a", 2)]
        assert sorted_tuples(Store(spark, str(tmp_path)).read(SUMS_TABLE)) == [("a", 1)]
        raise Stop

    store = Store(spark, str(tmp_path))
    store.apply(add, batch("a"))
    with pytest.raises(Stop):
        store.apply(add_and_fail, batch("a"))
    assert (
        sorted_tuples(store.read(SUMS_TABLE))
        == sorted_tuples(store.read(LOG_TABLE))
        == [("a", 1)]
    )
    assert len(store.unused_folders(SUMS_TABLE)) == 1
    store.apply(add, batch("a"), 1)
    assert sorted_tuples(store.read(SUMS_TABLE)) == [("a", 2)]


def test_tables_are_compacted_at_merge_threshold(spark, tmp_path, batch, monkeypatch):
    monkeypatch.setattr(store_module, "PIECES_PER_MERGE", 2)
    store = Store(spark, str(tmp_path))
    for rows in [batch("a", "b"), batch("a"), batch("a"), batch("a"), batch("a")]:
        store.apply(add, rows)
    assert sorted_tuples(store.read(SUMS_TABLE)) == [("a", 5), ("b", 1)]
    assert store.read(LOG_TABLE).count() == 6
    unmerged_table = Table(SUMS_TABLE.name, SUMS_TABLE.schema)
    assert sorted_tuples(store.read(unmerged_table)) == [("a", 1), ("a", 4), ("b", 1)]


def test_concurrent_writer_fails_instead_of_overwriting(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append("first")
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.append("second")
    assert second_writer.latest() == "first"


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_iteration_state_carries_results_forward(spark):
    state, rows = IterationState(), spark.range(3)
    for _ in range(3):
        rows = state.advance(rows.selectExpr("id * 2 AS id"))
    assert sorted_tuples(rows) == [(0,), (8,), (16,)]


def test_iteration_step_keeps_result_and_cleans_up_intermediate_files(spark):
    files = []

    def run_step():
        files.extend((materialized_df := materialize(spark.range(2))).inputFiles())
        return materialized_df

    assert sorted_tuples(IterationState().advance_by(spark, run_step)) == [(0,), (1,)]
    assert files and not any(filesystem.exists(spark, file) for file in files)


def test_row_ids_are_unique_and_stable_for_duplicate_rows(spark):
    rows = materialize_with_row_id(
        spark.range(100).selectExpr("'same' AS text").repartition(4)
    )
    assert len(set(sorted_tuples(rows))) == 100 and sorted_tuples(
        rows.coalesce(1)
    ) == sorted_tuples(rows)


@pytest.mark.parametrize("n_entries", [0, 1, 2, 3, 1023, 1440])
def test_journal_finds_latest_entry_without_directory_listing(
    spark, tmp_path, monkeypatch, n_entries
):
    for entry in range(n_entries):
        (tmp_path / f"{entry:012d}.json").write_text(str(entry))
    exists_calls = []
    original_exists = filesystem.exists
    monkeypatch.delattr(filesystem, "list_names")
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )

    journal = Journal(spark, str(tmp_path))
    expected = n_entries - 1 if n_entries else None
    assert journal.latest() == expected and len(exists_calls) <= 22
    exists_calls.clear()
    assert journal.latest() == expected and len(exists_calls) == 1


def test_batch_cleans_up_intermediate_tables(spark, tmp_path, batch):
    def materialize_and_add(store, rows):
        add(store, materialized_df := materialize(rows))
        return materialized_df.inputFiles()

    store = Store(spark, str(tmp_path))
    files = store.apply(materialize_and_add, batch("a"))
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert sorted_tuples(store.read(SUMS_TABLE)) == [("a", 1)]


def test_rdd_checkpointer_tolerates_cache_eviction_and_cleans_up(spark):
    with RDDCheckpointer(spark, checkpoint_every=2) as checkpointer:
        rdd, checkpoint_files = spark.sparkContext.parallelize([1, 2], 2), []
        for step in range(1, 8):
            rdd = checkpointer.keep(rdd.map(lambda x: x * 2))
            assert rdd.sum() == 3 * 2**step
            checkpoint_files.append(rdd.getCheckpointFile())
            assert rdd.unpersist(blocking=True).sum() == 3 * 2**step
    assert any(checkpoint_files) and not any(
        filesystem.exists(spark, file) for file in checkpoint_files if file
    )
