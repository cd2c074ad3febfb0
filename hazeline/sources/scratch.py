"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory.

Intermediate results used by several steps are written as Parquet. This truncates their lineage,
tolerates executor loss, and lets each downstream step read only the columns it needs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sources.filesystem import resolve_path

_scoped_intermediates: ContextVar[list[str]] = ContextVar(
    "intermediate tables of the innermost block"
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/hazeline/{prefix}-{uuid.uuid4().hex}"


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    filesystem, path = resolve_path(spark, scratch_folder)
    filesystem.cancelDeleteOnExit(path)
    filesystem.delete(path, True)


def write_intermediate(spark: SparkSession, write_fn: Callable[[str], object]) -> str:
    """Call ``write_fn`` with a new scratch path and return that path.

    It is deleted when the enclosing :func:`short_lived_intermediates` block exits, or otherwise on application exit.
    """
    folder = new_scratch_path(spark, "intermediate")
    _scoped_intermediates.get([]).append(folder)
    write_fn(folder)
    filesystem, path = resolve_path(spark, folder)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables this thread created in the block so they do not accumulate."""
    token = _scoped_intermediates.set(folders := [])
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate table and read it back, so it is computed only once."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        write_intermediate(spark, rows.write.parquet)
    )


def materialize_with_row_id(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a unique ``serial`` ID that distinguishes even duplicate rows.

    The IDs are arbitrary. Because they are persisted, they are stable across readers and task retries.
    """
    return materialize(rows.withColumn("serial", F.monotonically_increasing_id()))


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits."""
    folder = write_intermediate(rows.sparkSession, rows.write.parquet)
    try:
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
    finally:
        _delete_folder(rows.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block so that several outputs can reuse it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationState:
    """State table that is rewritten on every iteration. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next version, which may depend on the current one, then delete the current one."""
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, write_intermediate(
            spark, rows.write.parquet
        )
        if previous_folder:
            _delete_folder(spark, previous_folder)
        return spark.read.schema(rows.schema).parquet(self._folder)

    def advance_by(
        self, spark: SparkSession, step_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Advance to the result of ``step_fn`` and delete any intermediate tables it created."""
        outer_context = copy_context()
        with short_lived_intermediates(spark):
            return outer_context.run(self.advance, step_fn())


class RDDCheckpointer:
    """Caches and periodically checkpoints an iteratively updated RDD.

    Checkpointing to the shared directory every ``checkpoint_every`` versions bounds recomputation after
    executor loss. Each version must be materialized before the next is passed to :meth:`keep`.
    """

    def __init__(self, spark: SparkSession, checkpoint_every: int):
        folder = get_scratch_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        self._spark = spark
        self._checkpoint_every = checkpoint_every
        self._n_versions = 0
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []

    def keep(self, rdd: RDD) -> RDD:
        self._release(spared=1)
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        self._n_versions += 1
        if self._n_versions % self._checkpoint_every == 0:
            rdd.checkpoint()
            self._checkpointed.append(rdd)
        return rdd

    def __enter__(self) -> RDDCheckpointer:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(spared=0)

    def _release(self, spared: int) -> None:
        while len(self._cached) > spared:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > spared:
            if folder := self._checkpointed.pop(0).getCheckpointFile():
                _delete_folder(self._spark, folder)
