"""Read and write named tables in a directory: ``<name>.parquet``, ``<name>.csv`` or ``<name>.json``.

Jobs use the same table names for input and output, so one job's output directory can be the next
job's source.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline import schemas
from hazeline.functions.times import parse_timestamp
from hazeline.session import with_settings
from hazeline.sources.filesystem import exists, list_names, write_json_file

log = logging.getLogger("hazeline")

# Session-wide datetime pattern for raw input with non-ISO timestamps.
TIME_FORMAT_SETTING = "spark.hazeline.timeFormat"

# RFC 4180 quoting with no whitespace trimming, so strings round-trip unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless nullValue is overridden. This sentinel is a Unicode
# noncharacter, so it does not occur in real text; unquoted empty fields are still read as null.
_NULL_SENTINEL = "\uffff"

# Maximum open files per task when writing partitioned CSV, e.g. ten years of monthly partitions.
MAX_OPEN_FILES = 120


@dataclass(frozen=True)
class InputTable:
    """Location and format of a table that can be read in full, file by file or as a stream."""

    spark: SparkSession
    location: str
    format: str
    schema: str
    finish: Callable[[DataFrame], DataFrame]
    options: Mapping[str, Any] = field(default_factory=dict)

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given subset of its :meth:`files`."""
        paths = (
            [self.location]
            if files is None
            else [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        )
        return self.finish(
            self.spark.read.load(paths, self.format, self.schema, **self.options)
        )

    def stream(self, **options: Any) -> DataFrame:
        reader = self.spark.readStream.options(**self.options, **options)
        return self.finish(reader.load(self.location, self.format, self.schema))

    def files(self) -> DataFrame:
        """List each file's ``path``, ``length`` and ``modified`` time without opening it."""
        files_df = self.spark.read.load(
            self.location, "binaryFile", **{**self.options, "recursiveFileLookup": True}
        )
        return files_df.select(
            "path", "length", F.unix_millis("modificationTime").alias("modified")
        )


def resolve_input_table(
    spark: SparkSession, folder: str, name: str, time_format: str | None = None
) -> InputTable:
    """Resolve an input table with its declared schema, preferring Parquet and falling back to CSV.

    Raw CSV readings may have any header, no arrival time, and a custom timestamp format. Report
    pages may be downloaded files at ``report_pages/<network>/<any name>.html``.
    """
    schema = schemas.TABLES[name]
    parquet_path = f"{folder}/{name}.parquet"
    csv_path = f"{folder}/{name}.csv"

    def select_columns(df: DataFrame) -> DataFrame:
        return df.select(*StructType.fromDDL(schema).names)

    if exists(spark, parquet_path):
        return InputTable(spark, parquet_path, "parquet", schema, select_columns)
    if name == "report_pages" and exists(spark, f"{folder}/{name}"):
        options = {
            "wholetext": True,
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.html",
        }
        return InputTable(
            spark, f"{folder}/{name}", "text", "value string", _files_to_pages, options
        )
    if not exists(spark, csv_path):
        raise FileNotFoundError(f"there is no table {name} in {folder}")

    # A file is splittable only if no record spans lines. Gzip files are never splittable, so multiLine
    # is enabled for them (including this library's own output) to support quoted line breaks.
    is_gzipped = {file.endswith(".gz") for file in list_names(spark, csv_path)} == {
        True
    }
    options = {**_CSV_DIALECT, "multiLine": is_gzipped, "nullValue": _NULL_SENTINEL}
    if name != "readings":
        return InputTable(
            spark,
            csv_path,
            "csv",
            schema,
            select_columns,
            options | {"enforceSchema": False},
        )

    ts_cols = {"received_at": F.lit(None).cast("timestamp_ntz")}
    if formats := time_formats(spark, time_format):
        ts_cols["ts"] = parse_timestamp(F.col("ts"), formats)
    csv_schema = (
        schemas.RAW_READINGS.replace("timestamp_ntz", "string")
        if formats
        else schemas.RAW_READINGS
    )
    return InputTable(
        spark,
        csv_path,
        "csv",
        csv_schema,
        lambda df: select_columns(df.withColumns(ts_cols)),
        options,
    )


def read_table(
    spark: SparkSession, folder: str, name: str, time_format: str | None = None
) -> DataFrame:
    """Read the whole table found by :func:`resolve_input_table`."""
    return resolve_input_table(spark, folder, name, time_format).read()


def time_formats(spark: SparkSession, time_format: str | None = None) -> list[str]:
    """Return the non-ISO timestamp formats accepted in raw input: ``time_format``, or else the session setting."""
    pattern = time_format or spark.conf.get(TIME_FORMAT_SETTING, None)
    return [pattern] if pattern else []


def read_csv(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read a table written by :func:`write_csv`. The header must match the columns of ``schema``, in order."""
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.csv(f"{folder}/{name}.csv", enforceSchema=False)


def _files_to_pages(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(path).alias("page_id"),
        F.element_at(F.split(path, "/"), -2).alias("network"),
        path.alias("url"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("html"),
    )


def prepare_output_path(spark: SparkSession, folder: str, table: str) -> str:
    """Return an output table's path after checking that a write would only overwrite previous output.

    Outputs share names with inputs, so a wrong directory could otherwise overwrite source data.
    """
    output_path = f"{folder}/{table}"
    marker_path = f"{folder}/_outputs/{table}"
    if not exists(spark, marker_path):
        if exists(spark, output_path):
            raise FileExistsError(
                f"{output_path} is not the output of an earlier run; choose another folder"
            )
        write_json_file(spark, marker_path, "written by hazeline")
    return output_path


def write_table(
    df: DataFrame, folder: str, name: str, rows_per_file: int = 0
) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and read it back."""
    output_path = prepare_output_path(df.sparkSession, folder, f"{name}.parquet")
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
        output_path
    )
    return df.sparkSession.read.schema(df.schema).parquet(output_path)


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count as metric ``n`` during a write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("n")), observation


def write_csv(
    df: DataFrame, folder: str, name: str, split_by: Sequence[str] = ()
) -> int:
    """Write gzipped CSV with headers, overwriting previous output, and return the row count.

    By default Spark sorts each task's rows by the ``split_by`` partition columns to write one file at a time. An open
    CSV file needs only a small buffer, so concurrent writers are used to skip the sort. A task that reaches
    ``MAX_OPEN_FILES`` falls back to sorting its remaining rows.
    """
    ts_casts = {
        column: F.col(column).cast("string")
        for column, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df = df.withColumns(ts_casts)
    if split_by:
        df = with_settings(
            df, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        )
    df, observation = _observe_row_count(df)
    writer = df.write.mode("overwrite").partitionBy(*split_by).options(**_CSV_DIALECT)
    writer.csv(
        prepare_output_path(df.sparkSession, folder, f"{name}.csv"),
        compression="gzip",
        lineSep="\n",
    )
    return observation.get["n"]


def write_json(df: DataFrame, folder: str, name: str) -> int:
    """Write UTF-8 JSON Lines, overwriting previous output, and return the row count."""
    df, observation = _observe_row_count(df)
    df.write.mode("overwrite").json(
        prepare_output_path(df.sparkSession, folder, f"{name}.json"),
        ignoreNullFields=False,
    )
    return observation.get["n"]


def write_job_report(
    spark: SparkSession, folder: str, job: str, **metrics: Any
) -> None:
    """Log a job's figures and keep them beside its output, as ``<job>.report.json``."""
    log.info("%s: %s (output in %s)", job, metrics, folder)
    write_json_file(spark, f"{folder}/{job}.report.json", metrics)
