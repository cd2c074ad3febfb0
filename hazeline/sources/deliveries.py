"""Incremental ingestion of an input table's files into a store, processing each file once.

The store tracks processed files, so a run reads only new files, regardless of the timestamps
they contain. A run with no new files writes nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from functools import reduce
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hazeline.functions.times import timestamp_ntz_literal
from hazeline.sources.small import create_local_df
from hazeline.sources.store import Store, Table, totals
from hazeline.sources.tables import InputTable, log

# Sentinel strings that sort before and after every cutoff timestamp.
_START, _END = "", "end"

_FILE_KEY = ["path", "length", "modified"]

# High-water mark for each version of an input file: rows that arrived before ``until`` have been processed.
PROCESSED_FILES = Table(
    "taken_files",
    "path string, length bigint, modified bigint, until string",
    merge=totals(*_FILE_KEY, until=F.max),
)


def process_new_files(
    store: Store,
    table: InputTable,
    update_fn: Callable[[Store, DataFrame], object],
    arrival_column: str,
    cutoffs: Sequence[str] = (),
    rebuild_tables: Sequence[Table] = (),
) -> None:
    """Apply ``update_fn`` to the rows of files that the store has not yet processed.

    A new store's initial load is split into batches: one per cutoff, for rows whose ``arrival_column``
    is before it, and one for the remaining rows. A modified file is treated as new. Non-idempotent
    updates should list their tables in ``rebuild_tables``: if a processed file is modified or
    deleted, those tables are rebuilt from the current input table.
    """
    for cutoff in sorted(cutoff.replace("T", " ") for cutoff in cutoffs)[
        store.next_batch :
    ]:
        _process_file_batch(
            store, table, update_fn, arrival_column, cutoff, rebuild_tables
        )
    _process_file_batch(store, table, update_fn, arrival_column, _END, rebuild_tables)


def _process_file_batch(
    store: Store,
    table: InputTable,
    update_fn: Callable[[Store, DataFrame], object],
    arrival_column: str,
    cutoff: str,
    rebuild_tables: Sequence[Table],
) -> None:
    listing_df = table.files().withColumn("present", F.lit(True))
    file_status_df = listing_df.join(
        store.read(PROCESSED_FILES), _FILE_KEY, "full"
    ).fillna({"until": _START, "present": False})
    # Safe to collect: this is no larger than the file listing Spark already holds to read the table.
    pending_files = file_status_df.filter(
        (F.col("until") < cutoff) | (~F.col("present") & bool(rebuild_tables))
    ).collect()
    if needs_rebuild := not all(file.present for file in pending_files):
        log.warning(
            "files of %s have changed or are gone; rebuilding from all of it",
            table.location,
        )
        pending_files = listing_df.withColumn("until", F.lit(_START)).collect()
    elif not pending_files:
        return

    def read_pending_rows(high_water_mark: str, files: Sequence[Row]) -> DataFrame:
        df = table.read([file.path for file in files])
        if high_water_mark != _START:
            df = df.filter(
                (F.col(arrival_column) >= timestamp_ntz_literal(high_water_mark))
                | F.isnull(arrival_column)
            )
        return (
            df
            if cutoff == _END
            else df.filter(F.col(arrival_column) < timestamp_ntz_literal(cutoff))
        )

    def update_and_record_progress(store: Store, batch_df: DataFrame) -> None:
        if needs_rebuild:
            for stale_table in (PROCESSED_FILES, *rebuild_tables):
                store.clear(stale_table)
        update_fn(store, batch_df)
        processed_files = [
            (file.path, file.length, file.modified, cutoff) for file in pending_files
        ]
        store.write(
            PROCESSED_FILES,
            create_local_df(store.spark, processed_files, PROCESSED_FILES.schema),
            merged=True,
        )

    file_groups = itertools.groupby(
        sorted(pending_files, key=attrgetter("until")), attrgetter("until")
    )
    pending_dfs = [
        read_pending_rows(high_water_mark, list(files))
        for high_water_mark, files in file_groups
    ] or [read_pending_rows(_START, [])]
    store.apply(update_and_record_progress, reduce(DataFrame.unionByName, pending_dfs))
