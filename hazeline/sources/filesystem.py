"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding the hidden entries that Spark also ignores."""
    filesystem, path = resolve_path(spark, folder)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    filesystem, path = resolve_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    filesystem, path = resolve_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.write(content)


def read_json_file(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, location))


def write_json_file(spark: SparkSession, location: str, document: Any) -> None:
    write_bytes(
        spark, location, json.dumps(document, ensure_ascii=False, default=str).encode()
    )


class Journal:
    """Checkpoint log for a resumable job, stored as numbered JSON files. The latest holds the current state.

    Entries are committed atomically by rename. A single writer is assumed; a concurrent writer
    that started from the same entry fails instead of overwriting the first writer's commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._next_entry = 0

    def latest(self) -> Any | None:
        """Return the latest entry, if any. Entry numbers are contiguous, so exponential search avoids a listing."""
        step = 1
        while exists(self._spark, self._location(self._next_entry + step - 1)):
            self._next_entry += step
            step *= 2
        while step := step // 2:
            if exists(self._spark, self._location(self._next_entry + step - 1)):
                self._next_entry += step
        return (
            read_json_file(self._spark, self._location(self._next_entry - 1))
            if self._next_entry
            else None
        )

    def previous(self) -> Any | None:
        """Return the entry before the one last read or appended, if any."""
        return (
            read_json_file(self._spark, self._location(self._next_entry - 2))
            if self._next_entry > 1
            else None
        )

    def append(self, state: Any) -> None:
        """Commit ``state`` as the entry after the one last read or appended."""
        temp_location = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        write_json_file(self._spark, temp_location, state)
        filesystem, entry_path = resolve_path(
            self._spark, self._location(self._next_entry)
        )
        if filesystem.exists(entry_path) or not filesystem.rename(
            resolve_path(self._spark, temp_location)[1], entry_path
        ):
            raise RuntimeError(f"another writer has advanced {self._folder}")
        self._next_entry += 1

    def _location(self, entry_no: int) -> str:
        return f"{self._folder}/{entry_no:012d}.json"
