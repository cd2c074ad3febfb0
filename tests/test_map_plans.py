"""Check the live map's query plans for unnecessary shuffles. The test pages are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from hazeline.schemas import TABLES
from hazeline.sources.report_pages import extract_readings
from hazeline.sources.small import create_local_df
from hazeline.sources.store import Store
from hazeline.updates import station_map
from hazeline.updates.reports import get_latest_usable_fetches
from tests.helpers import ts_at, executed_plan, sorted_tuples
from tests.test_ingest import INPUT_TAG, PAGE_CASES, wrap_in_station_table


def test_latest_fetches_do_not_explode_and_regroup_readings(spark):
    fetches = [
        (page_id, "city", name, ts_at(0), html)
        for page_id, (name, (html, _)) in enumerate(PAGE_CASES.items())
    ]
    pages_df = create_local_df(spark, fetches, TABLES["report_pages"])
    latest_df = get_latest_usable_fetches(pages_df)
    assert "collect_list" not in executed_plan(latest_df)
    assert sorted_tuples(latest_df.select("url")) == sorted(
        (name,) for name, (_, readings) in PAGE_CASES.items() if readings
    )
    assert sorted_tuples(
        latest_df.select("url", F.inline("readings"))
    ) == sorted_tuples(extract_readings(pages_df.select("url", "html")))


def test_page_contributions_are_merged_and_aggregated_in_one_shuffle(spark, tmp_path):
    fetches = [
        (page_id, "city", url, ts_at(0), wrap_in_station_table(INPUT_TAG))
        for page_id, url in enumerate("ab")
    ]
    store = Store(spark, str(tmp_path))
    store.apply(
        station_map.update_map, create_local_df(spark, fetches, TABLES["report_pages"])
    )
    station_days_df = create_local_df(
        spark, [("north", ts_at(0).date())], "station string, day date"
    )
    concentrations_df = station_map._compute_concentrations(store, station_days_df)
    assert executed_plan(concentrations_df).count("Exchange hashpartitioning") == 1
    assert sorted_tuples(concentrations_df.select("ts", "co")) == [(ts_at(1), 9.0)]
