"""Extract readings from stored daily HTML reports.

A report has one table per station. Each variable is an ``<input>`` in that table whose
``onclick`` handler contains the day's measurements as a JSON array. Python's HTML parser extracts
the handlers. Arrays of flat objects are parsed with Arrow in the same task, and all others fall
back to Spark's JSON parser. Every step is stateless and shuffle-free, so the same functions work
for batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.evaluation import once
from hazeline.functions.numbers import parse_decimal
from hazeline.functions.times import parse_timestamp
from hazeline.sources.tables import time_formats

# Report format: the marker in a station table's id (misspelled upstream), the JSON payload in a
# handler, and the non-measurement keys of an entry.
STATION_TABLE_MARKER = "talbe_"
PAYLOAD_PATTERN = r"\[\{[^\n]*?\}\]"
TIME_KEY = "DATE_TIME"
STATUS_PREFIX = "STATUS"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENTRY_SCHEMA = "map<string,string>"
_FIELDS_SCHEMA = (
    "array<struct<pollutant: string, value_text: string, time_text: string>>"
)
_PAGES_PER_BATCH = 256

# A flat payload is strict JSON with no nesting, no escapes, and no commas or braces inside strings.
_FLAT_KEY = r'"[^"\\,{}&\x00-\x1f:]*"'
_FLAT_VALUE = r'"[^"\\,{}&\x00-\x1f]*"|null|true|false|0|-?[1-9]\d{0,17}|-?(?:0|[1-9]\d{0,17})\.\d{1,20}'
_FLAT_PAIR = rf" *{_FLAT_KEY} *: *(?:{_FLAT_VALUE}) *"
_FLAT_PAYLOAD = rf"\A\[\{{{_FLAT_PAIR}(?:(?:,|\}} *, *\{{){_FLAT_PAIR})*\}}\]\z"
_NUMERIC_TIME_PATTERN = rf'"{TIME_KEY}" *: *[-\d]'

# Consecutive row and cell tags without attributes. They hold no station or input data and can be skipped.
_BARE_CELLS = re.compile(r"(?:[^<]*+</?t[rdh]>)++")

# Unicode noncharacter used as a placeholder for &quot; while a page is parsed.
_QUOTE_PLACEHOLDER = "\ufdd0"

# Comment syntax per the HTML standard; Python's parser only recognizes the common form.
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)

# Eight digits already exceed the Unicode range, and Python refuses to convert thousands of digits to an int.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class _StationInputParser(HTMLParser):
    """Collects (station, onclick) pairs for inputs inside station tables, at any nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.open_tables: list[str | None] = []
        self.n_tables = 0
        self.inputs: list[tuple[str, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            table_id = dict(attrs).get("id") or ""
            is_station = STATION_TABLE_MARKER in table_id
            self.open_tables.append(
                table_id.replace(STATION_TABLE_MARKER, "") if is_station else None
            )
            self.n_tables += is_station
        elif tag == "input" and "onclick" in (attributes := dict(attrs)):
            onclick = attributes["onclick"] or ""
            self.inputs += [
                (station, onclick)
                for station in self.open_tables
                if station is not None
            ]

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self.open_tables:
            self.open_tables.pop()

    def parse_starttag(self, i: int) -> int:
        cells = _BARE_CELLS.match(self.rawdata, i)
        return cells.end() if cells else super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        cells = _BARE_CELLS.match(self.rawdata, i)
        return cells.end() if cells else super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is never used."""
        return j

    def parse_comment(self, i: int, report: bool = True) -> int:
        comment = _COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def parse_html_declaration(self, i: int) -> int:
        """End any non-comment ``<!`` markup at the next ``>``, as browsers do."""
        return self.parse_bogus_comment(i)


def _parse_html(html: str) -> _StationInputParser:
    """Parse a whole page, treating an unclosed comment, tag or script as text so later markup is still parsed."""
    parser = _StationInputParser()
    parser.feed(_LONG_NUMERIC_CHARREF.sub(r"&#\1", html))
    while ">" in parser.rawdata:
        remaining = parser.rawdata if parser.cdata_elem else parser.rawdata[1:]
        parser.reset()
        parser.feed(remaining)
    return parser


def _scan_page(html: str) -> tuple[int, list[tuple[str, ...]]]:
    if _QUOTE_PLACEHOLDER in html:
        page = _parse_html(html)
        return page.n_tables, page.inputs
    # The parser makes one Python call per entity. Nearly all of them are quotes, so replace those in bulk.
    page = _parse_html(html.replace("&quot;", _QUOTE_PLACEHOLDER))
    return page.n_tables, [
        tuple(text.replace(_QUOTE_PLACEHOLDER, '"') for text in pair)
        for pair in page.inputs
    ]


def _first_payload_candidate(onclick: str) -> str:
    """Return the substring from the first ``[{`` to the next ``}]``. If it is flat, it is the payload."""
    start = onclick.find("[{")
    return onclick[start : onclick.find("}]", start) + 2]


def _parse_flat_payloads(payloads: pa.Array) -> pa.Array:
    """Parse flat payloads with Arrow into the same entry fields that :func:`_extract_fields` returns for others."""
    pairs = pc.split_pattern(payloads, ",")
    split_pairs = pc.split_pattern(pairs.flatten(), ":", max_splits=1)
    raw_keys = pc.list_element(split_pairs, 0).dictionary_encode()
    raw_values = pc.list_element(split_pairs, 1)
    keys = (
        pc.ascii_trim(pc.ascii_trim(raw_keys.dictionary, "[{ "), '"')
        .dictionary_encode()
        .take(raw_keys.indices)
    )
    key_names = keys.dictionary
    key_ids = keys.indices.to_numpy()
    is_start = np.asarray(pc.match_substring(raw_keys.dictionary, "{"))[
        raw_keys.indices
    ]
    starts = np.flatnonzero(is_start)
    entry_offsets = np.append(0, is_start.cumsum())
    pair_idx = np.arange(len(key_ids))

    def get_last_value(pair_mask: np.ndarray) -> pa.Array:
        last_idx = np.maximum.reduceat(np.where(pair_mask, pair_idx, -1), starts)
        literals = pc.ascii_trim(
            raw_values.take(pa.array(last_idx, mask=last_idx < 0)), "}] "
        )
        return pc.if_else(
            pc.equal(literals, "null"), None, pc.ascii_trim(literals, '"')
        )

    is_time = np.asarray(pc.equal(key_names, TIME_KEY))[key_ids]
    is_measure = (
        ~is_time & ~np.asarray(pc.starts_with(key_names, STATUS_PREFIX))[key_ids]
    )
    measure_key_ids = np.append(key_ids, -1)[
        np.minimum.reduceat(np.where(is_measure, pair_idx, len(key_ids)), starts)
    ]
    fields = {
        "pollutant": key_names.take(
            pa.array(measure_key_ids, mask=measure_key_ids < 0)
        ),
        "value_text": get_last_value(key_ids == measure_key_ids[entry_offsets[1:] - 1]),
        "time_text": get_last_value(is_time),
    }
    entries = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(entry_offsets[pairs.offsets], entries)


def _with_flat_fields(inputs: pa.ListArray) -> pa.Array:
    """Return each page's inputs, replacing ``onclick`` with parsed ``fields`` where the payload is flat."""
    station, onclick = inputs.flatten().flatten()
    spans = pa.array(map(_first_payload_candidate, onclick.to_pylist()), pa.string())
    is_flat = pc.and_not(
        *(
            pc.match_substring_regex(spans, pattern)
            for pattern in (_FLAT_PAYLOAD, _NUMERIC_TIME_PATTERN)
        )
    )
    flat_idx = pc.if_else(is_flat, np.asarray(is_flat).cumsum() - 1, None)
    columns = (
        station,
        pc.if_else(is_flat, None, onclick),
        _parse_flat_payloads(spans.filter(is_flat)).take(flat_idx),
    )
    parsed_inputs = pa.StructArray.from_arrays(
        columns, ["station", "onclick", "fields"]
    )
    return pa.ListArray.from_arrays(inputs.offsets, parsed_inputs)


def scan_pages(pages: DataFrame, cut_flat: bool = False) -> DataFrame:
    """Replace ``html`` with the page's station table count and its (station, onclick) ``inputs``.

    If ``cut_flat`` is set, inputs with a flat payload have parsed ``fields`` instead of a handler.
    """
    passthrough_schema = pages.drop("html").schema

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_type = pa.list_(
            pa.struct({"station": pa.string(), "onclick": pa.string()})
        )
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                n_tables, page_inputs = zip(
                    *(_scan_page(html or "") for html in chunk["html"].to_pylist())
                )
                inputs = pa.array(page_inputs, input_type)
                yield (
                    chunk.append_column("n_tables", pa.array(n_tables, pa.int64()))
                    .append_column(
                        "inputs", _with_flat_fields(inputs) if cut_flat else inputs
                    )
                    .drop_columns("html")
                )

    input_ddl = "station: string, onclick: string" + (
        f", fields: {_FIELDS_SCHEMA}" if cut_flat else ""
    )
    scan_schema = StructType.fromDDL(
        f"n_tables bigint, inputs array<struct<{input_ddl}>>"
    )
    return pages.mapInArrow(
        scan_batches, StructType([*passthrough_schema, *scan_schema])
    )


def _extract_payload(onclick: Column) -> Column:
    """Extract a handler's first JSON-like substring, or an empty string. Some pages double-encode quotes."""
    return F.replace(
        F.regexp_extract(onclick, PAYLOAD_PATTERN, 0), F.lit("&quot;"), F.lit('"')
    )


def _parse_entries(payload: Column) -> Column:
    """Parse a payload into an array of maps, preserving key order. Return null unless it is strict JSON.

    ``from_json`` ignores text after the first complete value. Wrapping the payload in extra brackets
    turns trailing text into either a syntax error or a second element, and both are rejected.
    """

    def parse(text: Column, data_type: str) -> Column:
        return F.from_json(text, data_type, _STRICT_JSON)

    def parse_array(data_type: str) -> Column:
        wrapped = parse(
            F.concat(F.lit("["), payload, F.lit("]")), f"array<array<{data_type}>>"
        )
        return F.transform(
            F.array(wrapped), lambda values: F.when(F.size(values) == 1, values[0])
        )[0]

    # The slower fallback handles arrays with non-object elements, which become null entries.
    return F.coalesce(
        parse_array(_ENTRY_SCHEMA),
        F.transform(parse_array("string"), lambda text: parse(text, _ENTRY_SCHEMA)),
    )


def _with_payloads(scanned_pages: DataFrame) -> DataFrame:
    """Explode inputs into rows with ``station``, ``payload`` and ``entries``. A page without inputs keeps one row."""
    return (
        scanned_pages.select("*", F.inline_outer("inputs"))
        .withColumn("payload", _extract_payload(F.col("onclick")))
        .withColumn("entries", _parse_entries(F.col("payload")))
        .drop("inputs", "onclick")
    )


def extract_inputs(pages: DataFrame) -> DataFrame:
    """Return one row per station table input, with its ``payload`` (null if missing) and entry count."""
    inputs = _with_payloads(scan_pages(pages)).filter(F.col("station").isNotNull())
    return inputs.select(
        *pages.drop("html").columns,
        "station",
        F.nullif("payload", F.lit("")).alias("payload"),
        F.array_size("entries").alias("n_entries"),
    )


def _measure_key(entry: Column) -> Column:
    measure_keys = F.filter(
        F.map_keys(entry),
        lambda key: (key != TIME_KEY) & ~key.startswith(STATUS_PREFIX),
    )
    return F.get(measure_keys, 0)


def _get_field(entry: Column, key: Column | str) -> Column:
    """Return the value for ``key``. For duplicate keys, use the last occurrence, as most JSON parsers do."""
    position_from_end = F.array_position(F.reverse(F.map_keys(entry)), key).cast("int")
    return F.get(F.map_values(entry), F.size(entry) - position_from_end)


def _extract_fields(flat_fields: Column, payload: Column) -> Column:
    """Return each entry's variable name (null if it has no measurement) and its raw value and time strings."""

    def extract_entry_fields(entry: Column) -> Column:
        pollutant = _measure_key(entry)
        text_cols = _get_field(entry, pollutant).alias("value_text"), _get_field(
            entry, TIME_KEY
        ).alias("time_text")
        return F.struct(pollutant.alias("pollutant"), *text_cols)

    return F.coalesce(
        flat_fields, F.transform(_parse_entries(payload), extract_entry_fields)
    )


def extract_entries(pages: DataFrame, time_format: str | None = None) -> DataFrame:
    """Return one row per entry with a measurement. ``ts`` is null where ``time_text`` cannot be parsed.

    The variable name is the first key that is neither the time nor a status. Its value is null
    unless it is a number or a decimal string. Columns of ``pages`` other than ``html`` are preserved.
    """
    page_cols = pages.drop("html").columns
    return (
        scan_pages(pages, cut_flat=True)
        .select(*page_cols, F.explode("inputs").alias("input"))
        .withColumn("payload", _extract_payload(F.col("input.onclick")))
        .select(
            *page_cols,
            "input.station",
            _extract_fields(F.col("input.fields"), F.col("payload")).alias("fields"),
        )
        .select(*page_cols, "station", F.inline_outer("fields"))
        .filter(F.col("pollutant").isNotNull())
        .withColumn("value", parse_decimal(F.col("value_text")))
        .withColumn(
            "ts",
            once(
                parse_timestamp(
                    F.col("time_text"), time_formats(pages.sparkSession, time_format)
                )
            ),
        )
        .select(*page_cols, "ts", "station", "pollutant", "value", "time_text")
    )


def select_dated_readings(entries: DataFrame) -> DataFrame:
    """Return entries with a valid timestamp, keeping duplicates, negative values and all variables."""
    return entries.filter(F.col("ts").isNotNull()).drop("time_text")


def select_undated_entries(entries: DataFrame) -> DataFrame:
    """Return entries to quarantine because their timestamp is missing or invalid."""
    return entries.filter(F.col("ts").isNull()).drop("ts")


def extract_readings(pages: DataFrame) -> DataFrame:
    """Return one row per reading, with the page's columns (except ``html``) first."""
    return select_dated_readings(extract_entries(pages))


def readings_by_page(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with an array of readings (see :func:`extract_readings`), dropping pages that have none."""
    formats = time_formats(pages.sparkSession)

    def parse_input(page_input: Column) -> Column:
        def to_reading(fields: Column) -> Column:
            return F.struct(
                parse_timestamp(fields["time_text"], formats).alias("ts"),
                page_input["station"].alias("station"),
                fields["pollutant"].alias("pollutant"),
                parse_decimal(fields["value_text"]).alias("value"),
            )

        entries = F.transform(
            _extract_fields(
                page_input["fields"], _extract_payload(page_input["onclick"])
            ),
            to_reading,
        )
        return F.filter(
            entries,
            lambda entry: entry["ts"].isNotNull() & entry["pollutant"].isNotNull(),
        )

    readings = once(
        F.flatten(F.array_compact(F.transform("inputs", parse_input)))
    ).alias("readings")
    return (
        scan_pages(pages, cut_flat=True)
        .select(*pages.drop("html").columns, readings)
        .filter(F.size("readings") > 0)
    )


def audit_extraction(pages: DataFrame, time_format: str | None = None) -> DataFrame:
    """Count the inputs and entries that extraction finds, skips and keeps for each ``page_id``."""
    formats = time_formats(pages.sparkSession, time_format)
    measurements = F.filter("entries", lambda entry: _measure_key(entry).isNotNull())
    inputs = _with_payloads(scan_pages(pages.select("page_id", "html"))).withColumn(
        "times",
        F.transform(
            measurements,
            lambda entry: parse_timestamp(_get_field(entry, TIME_KEY), formats),
        ),
    )

    def sum_array_sizes(array: Column | str) -> Column:
        return F.coalesce(F.sum(F.array_size(array)), F.lit(0))

    n_entries, n_measurements, n_readings = map(
        sum_array_sizes, ("entries", "times", F.array_compact("times"))
    )
    return inputs.groupBy("page_id", "n_tables").agg(
        F.count("payload").alias("n_inputs"),
        F.count_if(F.col("payload") == "").alias("n_no_payload"),
        F.count_if((F.col("payload") != "") & F.col("entries").isNull()).alias(
            "n_bad_json"
        ),
        n_entries.alias("n_entries"),
        (n_entries - n_measurements).alias("n_no_measure"),
        (n_measurements - n_readings).alias("n_bad_time"),
        n_readings.alias("n_readings"),
    )
