"""Tests for report page and CSV ingestion. All pages and malformed inputs here are synthetic."""

from __future__ import annotations

import gzip
import math
from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.plans import features, ingest
from hazeline.schemas import RAW_READINGS
from hazeline.sources.csv_lines import EXPORT_HEADER, validate_lines
from hazeline.sources.report_pages import (
    audit_extraction,
    extract_inputs,
    extract_readings,
)
from hazeline.sources.small import create_local_df
from hazeline.sources.tables import read_csv, read_table, write_csv
from tests.brute_force import parse_page
from tests.helpers import (
    to_arrow_table,
    assert_same_rows,
    ts_at,
    executed_plan,
    load_report,
    load_table,
    save_table,
    sorted_tuples,
)

TIME_FIELD = '"DATE_TIME":"2024-01-01T01:00:00"'
INPUT_TAG = f"""<input onclick='plot([{{{TIME_FIELD},"CO":9}}])'>"""


def wrap_in_station_table(markup: str, station: str = "north") -> str:
    return f'<table id="talbe_{station}"><tr><td>{markup}</td></tr></table>'


def build_page_with_payload(payload: str) -> str:
    return wrap_in_station_table(f"<input onclick='plot({payload})'>")


PAGE_CASES = {
    "plain": (wrap_in_station_table(INPUT_TAG), [("north", "CO", 9.0)]),
    "no page": (None, []),
    "other table": (
        f'<table id="table_north" data-id="talbe_north">{INPUT_TAG}</table>',
        [],
    ),
    "outside": (INPUT_TAG + wrap_in_station_table("") + INPUT_TAG, []),
    "comment": (f"<!-- {wrap_in_station_table(INPUT_TAG)} -->", []),
    "script": (f"<script>{wrap_in_station_table(INPUT_TAG)}</script>", []),
    "stray end": (
        "</table>" + wrap_in_station_table(INPUT_TAG),
        [("north", "CO", 9.0)],
    ),
    "after layout table": (
        wrap_in_station_table(f"<table>{INPUT_TAG}</table>{INPUT_TAG}"),
        [("north", "CO", 9.0)] * 2,
    ),
    "nested stations": (
        wrap_in_station_table(wrap_in_station_table(INPUT_TAG, "inner")),
        [("inner", "CO", 9.0), ("north", "CO", 9.0)],
    ),
    "entities in id": (
        wrap_in_station_table(INPUT_TAG, "&ntilde;&#111;&#x27;&quot;"),
        [("ño'\"", "CO", 9.0)],
    ),
    "text before mark": (
        f"<TABLE title='a > b' ID=copy_talbe_x>{INPUT_TAG.replace('onclick', 'ONCLICK ')}",
        [("copy_x", "CO", 9.0)],
    ),
    "data attribute": (
        wrap_in_station_table(INPUT_TAG.replace("onclick", "data-onclick")),
        [],
    ),
    "bare attribute": (wrap_in_station_table("<input onclick>"), []),
    "encoded": (
        wrap_in_station_table(INPUT_TAG.replace('"', "&quot;")),
        [("north", "CO", 9.0)],
    ),
    "twice encoded": (
        wrap_in_station_table(INPUT_TAG.replace('"', "&amp;quot;")),
        [("north", "CO", 9.0)],
    ),
    "noncharacter": (
        wrap_in_station_table(INPUT_TAG.replace('"', "&quot;"), "\ufdd0"),
        [("\ufdd0", "CO", 9.0)],
    ),
    "first measure": (
        build_page_with_payload(f'[{{"STATUS1":0,"NO":null,{TIME_FIELD},"CO":9}}]'),
        [("north", "NO", None)],
    ),
    "lower-case status": (
        build_page_with_payload(f'[{{{TIME_FIELD},"status":1,"CO":9}}]'),
        [("north", "status", 1.0)],
    ),
    "no measure": (build_page_with_payload(f'[{{{TIME_FIELD},"STATUS":1}},{{}}]'), []),
    "texts": (
        build_page_with_payload(
            f'[{{{TIME_FIELD},"CO":"-7.5"}},{{{TIME_FIELD},"NO":"n/a"}}]'
        ),
        [("north", "CO", -7.5), ("north", "NO", None)],
    ),
    "not numbers": (
        build_page_with_payload(
            f'[{{{TIME_FIELD},"CO":true}},{{"CO":[1],{TIME_FIELD}}}]'
        ),
        [("north", "CO", None)] * 2,
    ),
    "bad times": (
        build_page_with_payload(
            '[{"CO":1},{"DATE_TIME":null,"CO":1},{"DATE_TIME":"2024-02-30T01:00:00","CO":1}]'
        ),
        [],
    ),
    "two payloads": (
        build_page_with_payload(
            f'[{{{TIME_FIELD},"CO":1}}], [{{{TIME_FIELD},"CO":2}}]'
        ),
        [("north", "CO", 1.0)],
    ),
    "run-on payloads": (
        build_page_with_payload(
            f'[{{{TIME_FIELD},"CO":1}} ], [{{{TIME_FIELD},"CO":2}}]'
        ),
        [],
    ),
    "line break": (build_page_with_payload(f'[{{{TIME_FIELD},\n"CO":1}}]'), []),
    "cut off": (build_page_with_payload(f'[{{{TIME_FIELD},"CO":1}},{{"DATE_TI}}]'), []),
    "single quotes": (
        wrap_in_station_table(
            "<input onclick=\"plot([{'DATE_TIME':'2024-01-01T01:00:00','CO':1}])\">"
        ),
        [],
    ),
    "not a number": (build_page_with_payload(f'[{{{TIME_FIELD},"CO":NaN}}]'), []),
    "trailing comma": (build_page_with_payload(f'[{{{TIME_FIELD},"CO":1,}}]'), []),
    "stray values": (
        build_page_with_payload(
            f'[{{{TIME_FIELD},"CO":1}},5,null,{{{TIME_FIELD},"CO":2}}]'
        ),
        [("north", "CO", 1.0), ("north", "CO", 2.0)],
    ),
    "repeated key": (
        build_page_with_payload(f'[{{{TIME_FIELD},"CO":1,"CO":2}}]'),
        [("north", "CO", 2.0)],
    ),
}


@pytest.fixture(scope="module")
def pages(spark):
    return create_local_df(
        spark,
        [(name, html) for name, (html, _) in PAGE_CASES.items()],
        "page_id string, html string",
    )


@pytest.fixture(scope="module")
def extracted(pages):
    return sorted_tuples(extract_readings(pages)), {
        row.page_id: row.asDict() for row in audit_extraction(pages).collect()
    }


@pytest.mark.parametrize("name", PAGE_CASES)
def test_markup_and_payload_variants(extracted, name):
    html, expected = PAGE_CASES[name]
    readings, audits = extracted
    assert [row[1:] for row in readings if row[0] == name] == [
        (ts_at(1), *reading) for reading in expected
    ]
    counts = parse_page(html)[1]
    assert audits[name] == {column: counts[column] for column in audits[name]} | {
        "page_id": name
    }


MALFORMED_MARKUP = [
    "<![ x ]>",
    "<![junk[ ]]>",
    "<![CDATA[ open >",
    "<!-->",
    "<!-- odd end --!>",
    "<!-- open",
    "<script> open",
    f"<p title='&#{'9' * 5000};'>&#{'0' * 5000}65;</p>",
]


def test_malformed_markup_around_tables_does_not_drop_stations(spark):
    table_a = wrap_in_station_table(INPUT_TAG, "a")
    table_b = wrap_in_station_table(INPUT_TAG, "b")
    markup = [
        html
        for malformed in MALFORMED_MARKUP
        for html in (
            malformed + table_a + table_b,
            table_a + malformed + table_b,
            table_a + table_b + malformed,
        )
    ]
    markup += [
        table_a + table_b + truncated
        for truncated in ("<![junk[", "<input onclick='[{", "<input title='>")
    ]
    pages = create_local_df(spark, enumerate(markup), "page_id int, html string")
    expected = [
        (page_id, ts_at(1), station, "CO", 9.0)
        for page_id in range(len(markup))
        for station in "ab"
    ]
    assert sorted_tuples(extract_readings(pages)) == expected
    assert sorted_tuples(
        audit_extraction(pages).select("n_tables", "n_readings").distinct()
    ) == [(2, 2)]


def test_inputs_are_extracted_with_their_payloads(pages):
    actual = sorted_tuples(
        extract_inputs(pages).where(
            "page_id IN ('twice encoded', 'bare attribute', 'cut off', 'outside')"
        )
    )
    assert actual == [
        ("bare attribute", "north", None, None),
        ("cut off", "north", f'[{{{TIME_FIELD},"CO":1}},{{"DATE_TI}}]', None),
        ("twice encoded", "north", f'[{{{TIME_FIELD},"CO":9}}]', 1),
    ]


def test_report_ingest_supports_custom_time_format(spark, tmp_path):
    html = build_page_with_payload(
        '[{"DATE_TIME":"10/03/2024 02:30","CO":1},{"DATE_TIME":"30/02/2024 02:30","CO":2}]'
    )
    source = save_table(tmp_path, "report_pages", [(1, "city", "url", ts_at(0), html)])
    assert sorted_tuples(ingest.ingest_reports(spark, source)) == []
    actual_df = ingest.ingest_reports(spark, source, time_format="dd/MM/yyyy HH:mm")
    assert sorted_tuples(actual_df) == [
        (datetime(2024, 3, 10, 2, 30), "north", "CO", 1.0)
    ]


def test_extraction_parses_once_and_does_not_shuffle(pages):
    plan = executed_plan(extract_readings(pages))
    assert "Exchange" not in plan
    assert plan.count("MapInArrow") == plan.count("regexp_extract") == 1


def test_report_ingest_matches_reference_parser(spark, medium_tables, tmp_path):
    pages = load_table(medium_tables, "report_pages").to_pylist()
    parsed_pages = {page["page_id"]: parse_page(page["html"]) for page in pages}
    expected = [
        reading for readings, _ in parsed_pages.values() for reading in readings
    ]
    ingest.ingest_reports(spark, medium_tables, str(tmp_path))

    assert_same_rows(
        ingest.ingest_reports(spark, medium_tables, str(tmp_path)),
        to_arrow_table(expected, RAW_READINGS),
        0,
    )
    assert load_report(tmp_path, "ingest_reports") == {
        "readings_written": len(expected)
    }
    n_undated = sum(counts["n_bad_time"] for _, counts in parsed_pages.values())
    assert len(load_table(tmp_path, "undated_entries")) == n_undated > 0
    with gzip.open(next(tmp_path.glob("readings.csv/*.csv.gz")), "rt") as file:
        assert file.readline() == "ts,station,pollutant,value\n"

    audit_df = ingest.report_extraction_audit(spark, medium_tables)
    expected_audit = [
        (page_id, *(counts[column] for column in audit_df.columns[1:]))
        for page_id, (_, counts) in parsed_pages.items()
    ]
    assert sorted_tuples(audit_df) == sorted(expected_audit)
    assert ingest.report_station_inputs(spark, medium_tables).count() == sum(
        row[2] for row in expected_audit
    )


def test_pages_can_be_read_from_folder_of_html_files(spark, tmp_path):
    (network_dir := tmp_path / "report_pages" / "city").mkdir(parents=True)
    (network_dir / "2024-01-01.html").write_text(
        wrap_in_station_table(f"\n{INPUT_TAG}\n", "río"), "utf-8"
    )
    (network_dir / "notes.txt").write_text(wrap_in_station_table(INPUT_TAG))
    assert sorted_tuples(
        read_table(spark, str(tmp_path), "report_pages").select("network")
    ) == [("city",)]
    assert sorted_tuples(ingest.ingest_reports(spark, str(tmp_path))) == [
        (ts_at(1), "río", "CO", 9.0)
    ]


def test_job_does_not_overwrite_table_it_did_not_create(
    spark, awkward_tables, tmp_path
):
    (tmp_path / "readings.parquet").write_text("someone's data")
    with pytest.raises(FileExistsError):
        ingest.load_raw_csv(spark, awkward_tables, str(tmp_path))
    assert (tmp_path / "readings.parquet").read_text() == "someone's data"


def test_features_from_raw_csv_match_features_from_parquet(
    spark, small_tables, tmp_path
):
    write_csv(
        read_table(spark, small_tables, "readings").drop("received_at"),
        str(tmp_path),
        "readings",
    )
    assert_same_rows(
        features.build_features(spark, str(tmp_path)),
        features.build_features(spark, small_tables),
    )


def test_plain_csv_with_custom_time_format_is_read_in_parallel(
    spark, small_tables, tmp_path, small_splits
):
    raw_pdf = (
        load_table(small_tables, "readings").drop_columns("received_at").to_pandas()
    )
    raw_pdf.to_csv(
        tmp_path / "readings.csv", index=False, date_format="%d/%m/%Y %H.%M.%S"
    )
    assert read_table(spark, str(tmp_path), "readings").rdd.getNumPartitions() > 3
    actual_df = features.build_features(
        spark, str(tmp_path), time_format="dd/MM/yyyy HH.mm.ss"
    )
    assert_same_rows(actual_df, features.build_features(spark, small_tables))


def test_labelled_csv_is_sorted_by_station_and_time(
    spark, small_tables, tmp_path, many_partitions
):
    features.build_labelled_table(spark, small_tables, str(tmp_path))
    parts = [
        pd.read_csv(part, keep_default_na=False)
        for part in sorted(tmp_path.glob("labelled_hours.csv/part-*"))
    ]
    keys = [key for part in parts for key in zip(part.station, part.ts)]
    assert len(parts) > 1 and keys == sorted(keys)


def test_recovered_lines_are_added_to_loaded_table_exactly_once(spark, tmp_path):
    expected_by_line = {
        "2024-01-01T01:00:00,a,CO,1": (ts_at(1), "a", "CO", 1.0),
        "01/01/2024 02:00;a,b;CO;2,5": (ts_at(2), "a,b", "CO", 2.5),
        '2024-01-01 24:00:00,a,CO,"3,5"': (ts_at(24), "a", "CO", 3.5),
        "02/01/2024 24:00,a,CO,sin dato": (ts_at(48), "a", "CO", None),
        "10/03/2024 02:30:15,a,CO,----": (
            datetime(2024, 3, 10, 2, 30, 15),
            "a",
            "CO",
            None,
        ),
        "1/1/2024 02:00,a,CO,1": "bad_time",
        "01/01/2024 24:01,a,CO,1": "bad_time",
        "30/02/2024 24:00,a,CO,1": "bad_time",
        "01/01/+999999999 02:00,a,CO,1": "bad_time",
        " 01/01/2024 02:00,a,CO,1": "bad_time",
        "01/01/2024 02:00;a;CO;1.000,5": "bad_value",
        "01/01/2024 02:00;a;CO;Sin Dato": "bad_value",
        "01/01/2024 02:00;a;CO": "bad_fields",
    }
    source = save_table(
        tmp_path,
        "csv_lines",
        [
            ("export.csv", *numbered_line)
            for numbered_line in enumerate(expected_by_line, start=1)
        ],
    )
    loaded_dir = str(tmp_path / "loaded")
    output = str(tmp_path / "output")
    ingest.load_raw_csv(spark, source, loaded_dir)
    for _ in range(2):
        ingest.recover_rejected_lines(spark, source, output, loaded_dir)
    expected_readings = [
        outcome for outcome in expected_by_line.values() if isinstance(outcome, tuple)
    ]
    assert (
        sorted_tuples(read_table(spark, loaded_dir, "readings").drop("received_at"))
        == expected_readings
    )
    still_rejected = {
        row["line"]: row["reason"]
        for row in load_table(output, "unrecovered_lines").to_pylist()
    }
    assert still_rejected == {
        line: reason
        for line, reason in expected_by_line.items()
        if isinstance(reason, str)
    }
    assert sorted_tuples(load_table(output, "recovery_counts")) == [
        ("export.csv", 4, 8)
    ]


def test_csv_header_not_matching_schema_is_rejected(spark, tmp_path):
    write_csv(
        create_local_df(spark, [(1.0, 2.0)], "co double, no double"),
        str(tmp_path),
        "rows",
    )
    stored_df = read_csv(spark, str(tmp_path), "rows", "co double, no double")
    assert (stored_df.count(), sorted_tuples(stored_df.select("no"))) == (1, [(2.0,)])
    with pytest.raises(Exception, match="rows.csv"):
        read_csv(spark, str(tmp_path), "rows", "no double, co double").collect()


def test_external_csv_columns_are_read_by_position(spark, tmp_path):
    lines = [
        EXPORT_HEADER,
        "2024-01-01T01:00:00,a,CO,1.5",
        "never,a,CO,",
        "2024-01-01 02:00:00,,CO,x",
    ]
    (tmp_path / "readings.csv").write_bytes("\r\n".join(lines).encode())
    assert sorted_tuples(
        read_table(spark, str(tmp_path), "readings").drop("received_at")
    ) == [
        (None, "a", "CO", None),
        (ts_at(1), "a", "CO", 1.5),
        (ts_at(2), None, "CO", None),
    ]


TEXT_STRATEGY = (
    st.none()
    | st.text(st.sampled_from(list(" ,\"'\\#\t\r\naN\0é")), max_size=6)
    | st.text(max_size=20)
)
TIMESTAMP_STRATEGY = st.none() | st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1)
)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            TIMESTAMP_STRATEGY,
            TEXT_STRATEGY,
            TEXT_STRATEGY,
            st.none() | st.floats(allow_nan=False),
        ),
        min_size=40,
        max_size=80,
    )
)
def test_csv_round_trip_is_exact(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv"))
    assert write_csv(create_local_df(spark, rows, RAW_READINGS), folder, "rows") == len(
        rows
    )
    assert sorted_tuples(
        read_csv(spark, folder, "rows", RAW_READINGS)
    ) == sorted_tuples(to_arrow_table(rows, RAW_READINGS))


def test_filtering_by_status_splits_each_line_only_once(spark, awkward_tables):
    valid_df = validate_lines(read_table(spark, awkward_tables, "csv_lines")).where(
        "status = 'ok'"
    )
    assert executed_plan(valid_df).count("split(") == 1


def test_rejected_lines_keep_their_text_and_reason(spark, awkward_tables, tmp_path):
    statuses = [
        row.status
        for row in ingest.load_raw_csv(spark, awkward_tables, str(tmp_path)).collect()
    ]
    n_ok = statuses.count("ok")
    rejected = {
        row["line"]: row["reason"]
        for row in load_table(tmp_path, "rejected_lines").to_pylist()
    }
    assert rejected["2024-03-10T02:30:00,east,CO,7,25"] == "bad_fields"
    assert rejected["2024-03-10T24:00:00,,CO,x"] == "bad_time"
    assert rejected['2024-03-10T02:30:00,"",CO,x'] == "no_name"
    assert rejected["2024-03-10T02:30:00,east,CO,1e999"] == "bad_value"
    assert len(load_table(tmp_path, "readings")) == n_ok
    assert sorted_tuples(load_table(tmp_path, "file_counts")) == [
        ("export.csv", n_ok, len(statuses) - n_ok)
    ]


def test_archive_contains_each_source_row_once_after_rerun(
    spark, awkward_tables, tmp_path
):
    def finite_or_none(value):
        return value if math.isfinite(value or 0) else None

    pages = load_table(awkward_tables, "report_pages")["html"].to_pylist()
    rows_by_source = {
        "table": [
            row[:4] for row in sorted_tuples(load_table(awkward_tables, "readings"))
        ],
        "pages": [reading for html in pages for reading in parse_page(html)[0]],
        "csv": [
            row[3:]
            for row in ingest.load_raw_csv(spark, awkward_tables).collect()
            if row.status == "ok"
        ],
    }
    expected = [
        (
            name,
            ts and date(ts.year, ts.month, 1),
            ts,
            station or None,
            pollutant or None,
            finite_or_none(value),
        )
        for name, rows in rows_by_source.items()
        for ts, station, pollutant, value in rows
    ]
    ingest.combine_reading_sources(spark, awkward_tables, str(tmp_path))
    archive_df = ingest.combine_reading_sources(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        archive_df,
        to_arrow_table(expected, f"source string, month date, {RAW_READINGS}"),
        0,
    )
    assert list(tmp_path.glob("archive.csv/month=2024-03-01/*.csv.gz"))
