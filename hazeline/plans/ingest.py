"""Jobs that ingest readings from report pages and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_or_null
from hazeline.functions.times import month_of
from hazeline.operators.partitioning import ensure_parallelism
from hazeline.schemas import RAW_READINGS, REJECTED_LINES
from hazeline.session import with_settings
from hazeline.sources import report_pages
from hazeline.sources.csv_lines import LocalFormats, validate_lines
from hazeline.sources.scratch import cached, new_scratch_path
from hazeline.sources.tables import (
    prepare_output_path,
    read_csv,
    read_table,
    write_job_report,
    write_csv,
    write_table,
)

__all__ = [
    "ingest_reports",
    "report_calendar",
    "report_extraction_audit",
    "report_station_inputs",
    "load_raw_csv",
    "recover_rejected_lines",
    "combine_reading_sources",
]

# URL template for a network's daily report, and the date range the archive should cover.
REPORT_URL = "https://aire.example/%s/horario?dia=%s"
FIRST_DAY = "2024-01-01"
LAST_DAY = "2025-12-31"

# Timestamp formats and null markers used by networks that do not follow the export standard.
DAY_FIRST_FORMATS = ("dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm")
LOCAL_NULL_MARKERS = ("----", "sin dato")

_READING_COLUMNS = ("ts", "station", "pollutant", "value")

# Limit the Arrow batch size: a batch of pages stays in JVM and Python memory until all its readings are written.
_PAGE_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read the ID and HTML of the stored report pages, partitioned for parallel parsing."""
    return ensure_parallelism(
        read_table(spark, source, "report_pages").select("page_id", "html"), "page_id"
    )


def ingest_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Parse the stored report pages into a long-format readings table.

    Writes ``readings.csv``, and ``undated_entries`` for measurements without a valid timestamp. Fetches
    are not deduplicated, so a report fetched twice yields duplicate readings. Timestamps may be in
    ISO format or match ``time_format``, a pattern such as ``dd/MM/yyyy HH:mm``.
    """
    output = output or new_scratch_path(spark, "ingest_reports")
    with cached(
        report_pages.extract_entries(read_pages(spark, source), time_format)
    ) as entries_df:
        n_readings = write_csv(
            report_pages.select_dated_readings(entries_df).select(*_READING_COLUMNS),
            output,
            "readings",
        )
        write_table(
            report_pages.select_undated_entries(entries_df), output, "undated_entries"
        )
    write_job_report(spark, output, "ingest_reports", readings_written=n_readings)
    return read_csv(spark, output, "readings", RAW_READINGS)


def report_calendar(
    spark: SparkSession,
    source: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    url_template: str = REPORT_URL,
) -> DataFrame:
    """List each network's daily reports as ``stored``, ``failed`` (all fetches failed) or ``missing``."""
    pages_df = read_table(spark, source, "report_pages")
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    expected_df = (
        pages_df.select("network")
        .distinct()
        .withColumn("day", F.explode(days))
        .withColumn(
            "url", F.format_string(url_template, "network", F.col("day").cast("string"))
        )
    )
    fetch_counts_df = pages_df.groupBy("url").agg(
        F.count("*").alias("n_fetches"), F.count("html").alias("n_stored")
    )
    status = (
        F.when(F.col("n_stored") > 0, "stored")
        .when(F.col("n_stored") == 0, "failed")
        .otherwise("missing")
    )
    return expected_df.join(fetch_counts_df, "url", "left").select(
        "network",
        "day",
        "url",
        F.zeroifnull("n_fetches").alias("n_fetches"),
        status.alias("status"),
    )


def report_extraction_audit(
    spark: SparkSession, source: str, time_format: str | None = None
) -> DataFrame:
    """Audit everything that extraction skips on each page, to help detect markup changes."""
    return report_pages.audit_extraction(read_pages(spark, source), time_format)


def report_station_inputs(spark: SparkSession, source: str) -> DataFrame:
    """List the raw payload of every station input, for debugging those the audit counts as malformed."""
    return report_pages.extract_inputs(read_pages(spark, source))


def load_raw_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate raw CSV exports and return each line's status and parsed reading.

    Writes valid lines to ``readings``, invalid lines to ``rejected_lines`` with their raw text and
    rejection reason, and per-file counts of both to ``file_counts``.
    """
    output = output or new_scratch_path(spark, "load_raw_csv")
    lines_df = write_table(
        _with_rejection_reason(validate_lines(read_table(spark, source, "csv_lines"))),
        output,
        "validated_lines",
    )
    readings_df = lines_df.filter(F.isnull("reason")).select(
        *_READING_COLUMNS, F.lit("loaded").alias("origin")
    )
    readings_df.write.mode("overwrite").partitionBy("origin").parquet(
        prepare_output_path(spark, output, "readings.parquet")
    )
    _write_ingest_audit(
        lines_df,
        output,
        "load_raw_csv",
        "loaded",
        quarantine="rejected_lines",
        counts="file_counts",
    )
    return lines_df.drop("line", "reason")


def recover_rejected_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loaded: str | None = None,
    time_formats: Sequence[str] = DAY_FIRST_FORMATS,
    separators: Sequence[str] = (";",),
    decimal_mark: str = ",",
    missing_texts: Sequence[str] = LOCAL_NULL_MARKERS,
) -> DataFrame:
    """Reparse quarantined CSV lines using local formats and return each line's old and new status.

    ``loaded`` is an output directory of ``load_raw_csv``; if omitted, ``source`` is first loaded into
    ``output``. Recovered readings overwrite their own partition of its ``readings`` table, so reruns
    are idempotent. Lines that still fail go to ``unrecovered_lines``, and per-file counts of both go
    to ``recovery_counts``. A time of 24:00 is parsed as the start of the next day.
    """
    output = output or new_scratch_path(spark, "recover_rejected_lines")
    if not loaded:
        load_raw_csv(spark, source, loaded := output)
    local_formats = LocalFormats(
        separators, time_formats, True, decimal_mark, missing_texts
    )
    rejected_df = spark.read.schema(REJECTED_LINES).parquet(
        f"{loaded}/rejected_lines.parquet"
    )
    retried_df = validate_lines(
        rejected_df.withColumnRenamed("reason", "old_status"), local_formats
    )
    lines_df = write_table(_with_rejection_reason(retried_df), output, "retried_lines")
    readings_df = lines_df.filter(F.isnull("reason")).select(*_READING_COLUMNS)
    readings_df.write.mode("overwrite").parquet(
        f"{prepare_output_path(spark, loaded, 'readings.parquet')}/origin=recovered"
    )
    _write_ingest_audit(
        lines_df,
        output,
        "recover_rejected_lines",
        "recovered",
        "unrecovered_lines",
        "recovery_counts",
    )
    return lines_df.drop("line", "reason")


def _with_rejection_reason(validated_df: DataFrame) -> DataFrame:
    """Add a ``reason`` to rejected lines and null out the raw text of valid lines, which no longer need it."""
    is_rejected = F.col("status") != "ok"
    rejection_columns = {"line": F.col("line"), "reason": F.col("status")}
    return validated_df.withColumns(
        {
            name: F.when(is_rejected, column)
            for name, column in rejection_columns.items()
        }
    )


def _write_ingest_audit(
    lines_df: DataFrame,
    output: str,
    job_name: str,
    accepted_column: str,
    quarantine: str,
    counts: str,
) -> None:
    """Write the rejected lines, the per-file counts and a job report with the totals."""
    write_table(
        lines_df.filter(F.isnotnull("reason")).select(
            "file_name", "line_no", "line", "reason"
        ),
        output,
        quarantine,
    )
    file_counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(F.isnull("reason")).alias(accepted_column),
        F.count("reason").alias("rejected"),
    )
    totals_df = write_table(file_counts_df, output, counts).agg(
        F.count("*").alias("files"),
        F.sum(accepted_column).alias(accepted_column),
        F.sum("rejected").alias("rejected"),
    )
    write_job_report(
        lines_df.sparkSession, output, job_name, **totals_df.first().asDict()
    )


def combine_reading_sources(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Union table, report page and CSV readings into a monthly gzipped CSV archive, and read it back.

    Readings are not filtered or deduplicated. Non-finite values and empty strings become null; the rest is unchanged.
    """
    output = output or new_scratch_path(spark, "combine_reading_sources")
    readings_by_source = {
        "table": read_table(spark, source, "readings"),
        "pages": report_pages.extract_readings(read_pages(spark, source)),
        "csv": validate_lines(read_table(spark, source, "csv_lines")).filter(
            F.col("status") == "ok"
        ),
    }
    tagged_dfs = (
        df.select(F.lit(name).alias("source"), *_READING_COLUMNS)
        for name, df in readings_by_source.items()
    )
    string_columns = {
        name: F.nullif(name, F.lit("")) for name in ("station", "pollutant")
    }
    archive_df = reduce(DataFrame.unionByName, tagged_dfs).withColumns(
        {
            **string_columns,
            "value": finite_or_null(F.col("value")),
            "month": month_of(F.col("ts")),
        }
    )
    n_readings = write_csv(
        with_settings(archive_df, _PAGE_BATCH_SETTINGS),
        output,
        "archive",
        split_by=["month"],
    )
    write_job_report(
        spark, output, "combine_reading_sources", readings_written=n_readings
    )
    stored_df = read_csv(
        spark, output, "archive", f"source string, {RAW_READINGS}, month date"
    )
    return stored_df.select("source", "month", *_READING_COLUMNS)
