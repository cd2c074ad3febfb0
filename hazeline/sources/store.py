"""Parquet tables that a job updates incrementally, one batch at a time.

A batch never modifies existing files. It writes a new *segment* of each table (a "piece" in paths
and in the journal), then commits all its segments atomically with one journal entry. A failure before
the commit leaves the tables unchanged, and a batch whose ID is already in the journal is skipped.

The cost of an upsert therefore scales with the batch rather than the table: rows that share a key
across segments are merged on read, and segments are compacted as they accumulate.
"""

from __future__ import annotations

import itertools
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.operators.partitioning import estimate_task_count
from hazeline.sources.filesystem import Journal, list_names
from hazeline.sources.scratch import new_scratch_path, short_lived_intermediates
from hazeline.sources.small import collect_small, create_local_df

# Compact a partition's segments into one once this many are at the same compaction level.
PIECES_PER_MERGE = 8

# Number of station hash buckets that further partition station time series. One is enough for a
# country's networks; aim for a few hundred megabytes per bucket per day.
STATION_BUCKETS_SETTING = "spark.hazeline.stationBuckets"

_MAX_PARTITIONS = 10_000_000
_EMPTY_STATE = {"next_batch": 0, "marks": {}, "pieces": {}}

Result = TypeVar("Result")


def month_partition(column: str) -> str:
    return f"cast(trunc(cast({column} AS date), 'month') AS string)"


def day_partition(column: str) -> str:
    return f"cast(cast({column} AS date) AS string)"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a :class:`Store`.

    ``partition`` is a SQL expression over the key that gives a row's partition; ``by_station`` further
    buckets it by station. ``merge`` reduces the rows for each key to one and must be associative and
    commutative; without it the table is append-only.

    ``ranges`` is for large tables with mostly unique keys, where map-side aggregation saves nothing.
    It lists the key columns to range-partition by before merging, starting with the one that
    ``partition`` is derived from.
    """

    name: str
    schema: str
    partition: str = "'all'"
    merge: Callable[[DataFrame], DataFrame] | None = None
    by_station: bool = False
    ranges: tuple[str, ...] = ()

    def fold(self, df: DataFrame) -> DataFrame:
        if self.ranges:
            df = df.repartitionByRange(estimate_task_count(df), *self.ranges)
        return self.merge(df) if self.merge else df


class _Segment(NamedTuple):
    name: str
    partition: str
    times_merged: int


def _serialize_segments(pieces: Sequence[_Segment]) -> list:
    """Serialize segments as (name, times_merged, partitions), so each name is stored only once."""
    by_write = itertools.groupby(pieces, lambda seg: (seg.name, seg.times_merged))
    return [
        (*write_key, [seg.partition for seg in segments])
        for write_key, segments in by_write
    ]


def _deserialize_segments(serialized: list) -> list[_Segment]:
    return [
        _Segment(name, partition, level)
        for name, level, partitions in serialized
        for partition in partitions
    ]


def totals(
    *key: str, **overrides: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums each non-key column, unless ``overrides`` sets another aggregate for it."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            overrides.get(column, F.sum)(column).alias(column)
            for column in df.columns
            if column not in key
        )
        return df.groupBy(*key).agg(*agg_exprs)

    return merge


def keep_latest_revision(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``revision`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max_by(column, "revision").alias(column)
            for column in df.columns
            if column not in key
        )
        return df.groupBy(*key).agg(*agg_exprs)

    return merge


class Store:
    """A job's tables in a single directory, as of the last committed batch.

    ``marks`` holds a few string or numeric metadata values that an update may set, such as its input offset.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/journal")
        self._load()

    @classmethod
    def of_job(cls, spark: SparkSession, output: str | None, job: str) -> Store:
        """Open a job's store under ``output``, which other jobs may share, or an empty scratch store if it is unset."""
        return cls(spark, f"{output}/{job}" if output else new_scratch_path(spark, job))

    def _load(self) -> None:
        state = self._journal.latest() or _EMPTY_STATE
        self.next_batch: int = state["next_batch"]
        self.marks: dict[str, str | float] = dict(state["marks"])
        self._last_written: dict[str, list[_Segment]] = {}
        self._pieces = {
            table: _deserialize_segments(pieces)
            for table, pieces in state["pieces"].items()
        }

    def apply(
        self,
        update_fn: Callable[[Store, DataFrame], Result],
        df: DataFrame,
        batch_id: int | None = None,
    ) -> Result | None:
        """Run ``update_fn(store, df)`` and atomically commit its writes and ``marks``, or nothing if it fails.

        Every call starts from the persisted state alone, as a new process would. ``batch_id`` starts
        at 0. Batches that are already committed are skipped; without an ID, ``df`` is treated as the
        next batch.
        """
        self._load()
        if batch_id is not None and batch_id < self.next_batch:
            return None
        self.next_batch = self.next_batch if batch_id is None else batch_id
        try:
            with short_lived_intermediates(self.spark):
                result = update_fn(self, df)
            pieces = {
                table: _serialize_segments(pieces)
                for table, pieces in self._pieces.items()
            }
            self._journal.append(
                {
                    "next_batch": self.next_batch + 1,
                    "marks": self.marks,
                    "pieces": pieces,
                }
            )
            return result
        finally:
            self._load()

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, including uncommitted writes from the running update.

        ``partitions`` limits the partitions scanned. ``matching`` holds key columns and filters the
        rows with a semi join before they are merged.
        """
        all_segments = self._pieces.get(table.name, [])
        pieces = [
            seg
            for seg in all_segments
            if partitions is None or seg.partition in partitions
        ]
        return self._merged(table, pieces, matching)

    def read_previous(self, table: Table) -> DataFrame:
        """Read the table as it was before the last committed batch."""
        pieces = (self._journal.previous() or _EMPTY_STATE)["pieces"].get(
            table.name, []
        )
        return self._merged(table, _deserialize_segments(pieces))

    def is_empty(self, table: Table) -> bool:
        return not self._pieces.get(table.name)

    def partition_of(self, table: Table) -> Column:
        """Return the table's partition expression. A store's station bucket count is fixed on first use."""
        if not table.by_station:
            return F.expr(table.partition)
        n_buckets = self.marks.setdefault(
            "station buckets", int(self.spark.conf.get(STATION_BUCKETS_SETTING, "1"))
        )
        return F.concat_ws(
            "_",
            F.expr(table.partition),
            F.pmod(F.xxhash64("station"), F.lit(n_buckets)),
        )

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the current rows for ``keys``, scanning only the partitions those keys belong to."""
        partitions = collect_small(
            keys.select(self.partition_of(table)).distinct(),
            "partitions",
            _MAX_PARTITIONS,
        )
        return self.read(table, {partition for (partition,) in partitions}, keys)

    def partitions(self, table: Table) -> set[str]:
        return {seg.partition for seg in self._pieces.get(table.name, [])}

    def clear(self, table: Table) -> None:
        """Logically truncate a table in this update. Its files remain until the owner deletes them."""
        self._pieces[table.name] = []

    def publish(self, name: str, records: DataFrame) -> None:
        """Write a new version of a public UTF-8 JSON output. It becomes current when this update commits."""
        self.marks[f"published {name}"] = version = (
            f"{name}.json/{self.next_batch:08d}-{uuid.uuid4().hex}"
        )
        records.write.json(f"{self.folder}/{version}", ignoreNullFields=False)

    def published(self, name: str) -> str | None:
        """Return the path of the current published version, if any. Its contents are complete and immutable."""
        version = self.marks.get(f"published {name}")
        return version and f"{self.folder}/{version}"

    def revision(self) -> Column:
        """Return the current batch ID as the ``revision`` column used by :func:`keep_latest_revision`."""
        return F.lit(self.next_batch).alias("revision")

    def write(self, table: Table, df: DataFrame, merged: bool = False) -> list[str]:
        """Upsert ``df`` using the table's merge function, or append if it has none. Return the partitions written.

        Set ``merged`` if ``df`` already has one row per key, to avoid a shuffle.
        """
        new_segments = self._add_piece(
            table,
            df if merged else table.fold(df),
            0,
            bool(table.ranges) and not merged,
        )
        self._last_written[table.name] = new_segments
        for level in itertools.count():
            level_segments = [
                seg for seg in self._pieces[table.name] if seg.times_merged == level
            ]
            segment_counts = Counter(seg.partition for seg in level_segments)
            to_compact = {
                seg
                for seg in level_segments
                if segment_counts[seg.partition] >= PIECES_PER_MERGE
            }
            if not to_compact:
                break
            self._add_piece(table, self._merged(table, sorted(to_compact)), level + 1)
            self._pieces[table.name] = [
                seg for seg in self._pieces[table.name] if seg not in to_compact
            ]
        return [seg.partition for seg in new_segments]

    def just_written(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read back this update's last write to a table, to avoid recomputing it.

        ``partitions`` limits the partitions scanned.
        """
        segments = self._last_written[table.name]
        return self._scan(
            table,
            [
                seg
                for seg in segments
                if partitions is None or seg.partition in partitions
            ],
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List segment directories that were superseded or never committed, for the owner's retention policy to delete."""
        referenced = {f"piece={seg.name}" for seg in self._pieces.get(table.name, [])}
        root = f"{self.folder}/{table.name}"
        return [
            f"{root}/{name}"
            for name in list_names(self.spark, root)
            if name not in referenced
        ]

    def _add_piece(
        self, table: Table, df: DataFrame, level: int, range_partitioned: bool = False
    ) -> list[_Segment]:
        name = f"{self.next_batch:08d}-{uuid.uuid4().hex}"
        path = f"{self.folder}/{table.name}/piece={name}"
        out_df = df.to(StructType.fromDDL(table.schema)).withColumn(
            "part", self.partition_of(table)
        )
        # Rebalancing writes one file per small partition and splits large ones. Range partitioning already yields few files.
        (
            out_df if range_partitioned else out_df.hint("rebalance", "part")
        ).write.partitionBy("part").parquet(path)
        new_segments = [
            _Segment(name, part.removeprefix("part="), level)
            for part in list_names(self.spark, path)
        ]
        self._pieces.setdefault(table.name, []).extend(new_segments)
        return new_segments

    def _merged(
        self,
        table: Table,
        pieces: Sequence[_Segment],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read and merge the given segments. Only partitions with multiple segments need a shuffle."""
        if matching is not None:
            df = self._scan(table, pieces)
            return table.fold(
                df.join(matching, matching.columns, "left_semi").select(*df.columns)
            )
        if table.merge is None:
            return self._scan(table, pieces)
        segment_counts = Counter(seg.partition for seg in pieces)
        single_segment_df = self._scan(
            table, [seg for seg in pieces if segment_counts[seg.partition] == 1]
        )
        multi_segment_df = self._scan(
            table, [seg for seg in pieces if segment_counts[seg.partition] > 1]
        )
        return single_segment_df.unionByName(table.fold(multi_segment_df))

    def _scan(self, table: Table, pieces: Sequence[_Segment]) -> DataFrame:
        if not pieces:
            return create_local_df(self.spark, [], table.schema)
        paths = (
            f"{self.folder}/{table.name}/piece={seg.name}/part={seg.partition}"
            for seg in pieces
        )
        return self.spark.read.schema(table.schema).parquet(*sorted(paths))
