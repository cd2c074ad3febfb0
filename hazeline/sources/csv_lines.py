"""Line-by-line validation of raw CSV exports.

Spark's CSV reader repairs or nulls values it cannot parse. Exports must be auditable, so this
module either parses each line into a reading or rejects it with a reason.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.evaluation import once
from hazeline.functions.numbers import parse_decimal
from hazeline.functions.times import parse_timestamp

# Standard export header (timestamp, station, pollutant, value) and null markers.
EXPORT_HEADER = "fecha_hora,estacion,contaminante,valor"
NULL_MARKERS = ("", "NaN")

_N_FIELDS = 4


@dataclass(frozen=True)
class LocalFormats:
    """Fallback parsing options for non-standard exports. The standard format is always tried first."""

    separators: Sequence[str] = ()
    time_formats: Sequence[str] = ()
    end_of_day: bool = False
    decimal_mark: str | None = None
    missing_texts: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(
            len(separator) != 1 or separator == '"' for separator in self.separators
        ):
            raise ValueError("a separator is one character other than the quote")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields. Return null if it contains quotes and is not a well-formed four-field record."""
    separator = re.escape(separator)
    field_pattern = rf'("[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+)'
    record_pattern = rf"\A{separator.join([field_pattern] * _N_FIELDS)}\z"
    unquoted_fields = F.array(
        *(
            _unquote(F.regexp_extract(line, record_pattern, group + 1))
            for group in range(_N_FIELDS)
        )
    )
    return F.when(~line.contains('"'), F.split(line, separator)).when(
        line.rlike(record_pattern), unquoted_fields
    )


def _split_with_fallback(line: Column, fallback_separators: Sequence[str]) -> Column:
    """Split a line using the first separator that yields four fields, starting with a comma."""
    if not fallback_separators:
        return _split_fields(line, ",")
    candidates = F.array(
        *(_split_fields(line, separator) for separator in (",", *fallback_separators))
    )
    return F.get(
        F.filter(candidates, lambda fields: F.array_size(fields) == _N_FIELDS), 0
    )


def validate_lines(
    lines_df: DataFrame, local_formats: LocalFormats = LocalFormats()
) -> DataFrame:
    """Add a validation ``status`` to each line, plus the parsed reading when the status is ``ok``.

    Empty lines and headers are skipped anywhere in the file. The status reports the first failed check:
    ``bad_fields``, ``bad_time``, ``no_name`` or ``bad_value``. Whitespace is not trimmed.
    """
    raw_ts, station, pollutant, raw_value = (
        F.get("fields", position) for position in range(_N_FIELDS)
    )
    status = (
        F.when(~F.array_size("fields").eqNullSafe(_N_FIELDS), "bad_fields")
        .when(F.col("ts").isNull(), "bad_time")
        .when((station == "") | (pollutant == ""), "no_name")
        .when(
            F.col("value").isNull()
            & ~raw_value.isin(*NULL_MARKERS, *local_formats.missing_texts),
            "bad_value",
        )
        .otherwise("ok")
    )
    ts = parse_timestamp(raw_ts, local_formats.time_formats, local_formats.end_of_day)
    value = parse_decimal(
        F.translate(raw_value, local_formats.decimal_mark, ".")
        if local_formats.decimal_mark
        else raw_value
    )
    reading_columns = {
        "ts": F.col("ts"),
        "station": station,
        "pollutant": pollutant,
        "value": F.col("value"),
    }
    return (
        lines_df.filter(~F.col("line").isin("", EXPORT_HEADER))
        .withColumn(
            "fields",
            once(_split_with_fallback(F.col("line"), local_formats.separators)),
        )
        .withColumns({"ts": ts, "value": value})
        .withColumn("status", once(status))
        .select(
            *lines_df.columns,
            "status",
            *(
                F.when(F.col("status") == "ok", column).alias(name)
                for name, column in reading_columns.items()
            ),
        )
    )
