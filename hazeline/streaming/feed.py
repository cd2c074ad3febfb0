"""Stream input tables into a store with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazeline.sources.filesystem import (
    exists,
    is_folder,
    read_json_file,
    write_json_file,
)
from hazeline.sources.store import Store
from hazeline.sources.tables import InputTable, resolve_input_table, write_table

# Target number of micro-batches for processing a table's backlog with the availableNow trigger.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the newest one, which could skip late deliveries.
_MAX_FILE_AGE = "36500d"


def run_stream(
    store: Store,
    source: str,
    table: str,
    update: Callable[[Store, DataFrame], object],
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``update`` to each micro-batch of an input table that the store has not yet committed.

    If ``every`` is a trigger interval such as ``"1 minute"``, the stream runs until stopped; otherwise
    it processes the available data and exits. Spark replays an interrupted batch with the same batch
    ID, which the store uses to skip committed batches. ``prepare`` transforms the stream first;
    if it aggregates, each batch contains only the updated groups.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.next_batch:
            # Force evaluation of an already committed batch so that Spark's aggregation state advances.
            batch_df.write.format("noop").mode("append").save()
        store.apply(update, batch_df, batch_id)

    query = (
        prepare(_open_stream(store, source, table, catching_up=not every))
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _open_stream(store: Store, source: str, table: str, catching_up: bool) -> DataFrame:
    """Open a table as a streaming DataFrame with its declared schema.

    A folder of Parquet, CSV or HTML files is read in place and monitored for new files.
    """
    input_table = resolve_input_table(store.spark, source, table)
    if not is_folder(store.spark, input_table.location) or exists(
        store.spark, f"{store.folder}/replay"
    ):
        input_table = _split_for_replay(store, input_table, table)
    files_per_batch = MAX_FILES_PER_BATCH
    if catching_up and (file_count := input_table.files().count()):
        files_per_batch = min(files_per_batch, math.ceil(file_count / BACKLOG_BATCHES))
    return input_table.stream(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def _split_for_replay(store: Store, single_file: InputTable, table: str) -> InputTable:
    """Split a single file, which Spark cannot stream, into part files once, preserving row order.

    Raises ``ValueError`` if the file has changed since the split, because its new rows cannot be identified.
    """
    spark = store.spark
    replay_dir = f"{store.folder}/replay"
    fingerprint = [[file.length, file.modified] for file in single_file.files().take(2)]
    if not exists(spark, f"{replay_dir}/version.json"):
        source_df = single_file.read()
        write_table(
            source_df, replay_dir, table, math.ceil(source_df.count() / BACKLOG_BATCHES)
        )
        write_json_file(spark, f"{replay_dir}/version.json", fingerprint)
    if read_json_file(spark, f"{replay_dir}/version.json") != fingerprint:
        raise ValueError(
            f"{single_file.location} has changed since this stream began with it as a single file; "
            "start in a new output folder, and deliver further rows as files of a folder"
        )
    return resolve_input_table(spark, replay_dir, table)
