"""Test flat payload parsing against Spark's JSON parser. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import html
import random

from pyspark.sql import functions as F

from hazeline.functions.numbers import parse_decimal
from hazeline.sources import report_pages
from hazeline.sources.small import create_local_df
from tests.helpers import sorted_tuples

KEYS = [
    "DATE_TIME",
    "DATE_TIME",
    "CO",
    "PM2.5",
    "STATUS",
    "STATUS1",
    "",
    " ñ ",
    "[x]",
    "null",
]
VALUES = [
    '"2024-01-01T01:00:00"',
    "null",
    '"null"',
    '""',
    "true",
    "0",
    "-7",
    "1.50",
    "-0.0",
    '" 3"',
    '"4.5"',
    '":a]"',
]
OTHER_VALUES = [
    "1e3",
    "-0",
    "01",
    "1.",
    "NaN",
    '"a,b"',
    r'"\u0031"',
    '{"CO":1}',
    "[1]",
    '"}]"',
    '"&quot;"',
    "\n1",
]


def random_payload(rng: random.Random, values: list[str]) -> str:
    comma, colon = rng.choice([(",", ":"), (", ", ": "), (" , ", " : ")])

    def random_entry() -> str:
        pairs = (
            f'"{rng.choice(KEYS)}"{colon}{rng.choice(values)}'
            for _ in range(rng.randint(1, 4))
        )
        return "{" + comma.join(pairs) + "}"

    return "[" + comma.join(random_entry() for _ in range(rng.randint(1, 3))) + "]"


def make_pages_df(spark, payloads):
    markup = (
        f'<table id="talbe_a"><tr><td><input onclick="plot({html.escape(payload)})"></td></tr>'
        for payload in payloads
    )
    return create_local_df(spark, enumerate(markup), "page_id int, html string")


def test_page_scan_splits_only_flat_payloads_into_fields(spark):
    pages_df = make_pages_df(
        spark,
        ['[{"STATUS":1,"CO":1.5,"DATE_TIME":"noon"}, {"NO": null}]', '[{"CO":[1]}]'],
    )
    flat, nested = (
        row.inputs[0]
        for row in sorted(report_pages.scan_pages(pages_df, cut_flat=True).collect())
    )
    assert (flat.onclick, flat.fields) == (
        None,
        [("CO", "1.5", "noon"), ("NO", None, None)],
    )
    assert (nested.onclick, nested.fields) == ('plot([{"CO":[1]}])', None)


def test_extracted_entries_match_spark_json_parser(spark):
    rng = random.Random(4)
    pages_df = make_pages_df(
        spark,
        [
            random_payload(rng, values)
            for values in (VALUES, VALUES + OTHER_VALUES) * 1500
        ],
    )
    entries_df = report_pages._with_payloads(
        report_pages.scan_pages(pages_df)
    ).withColumn("entry", F.explode("entries"))
    entry = F.col("entry")
    key = report_pages._measure_key(entry)
    value = parse_decimal(report_pages._get_field(entry, key))
    time_text = report_pages._get_field(entry, "DATE_TIME")
    expected = sorted_tuples(
        entries_df.filter(key.isNotNull()).select("page_id", key, value, time_text)
    )
    result_df = report_pages.extract_entries(pages_df).select(
        "page_id", "pollutant", "value", "time_text"
    )
    assert sorted_tuples(result_df) == expected and len(expected) > 3000
