"""Incremental and streaming jobs: results are independent of batch boundaries, arrival order, interruptions and reruns."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazeline.models.ensemble import load_model
from hazeline.plans import incremental, incremental_sql, index
from hazeline.schemas import TABLES
from hazeline.sources.filesystem import Journal
from hazeline.sources.small import create_local_df
from hazeline.sources.store import Store
from hazeline.streaming import jobs, jobs_sql
from hazeline.updates import (
    alerts,
    corrections,
    model_refresh,
    reports,
    station_hours,
    station_map,
)
from tests.awkward import make_labelled_row
from tests.brute_force import parse_page
from tests.helpers import (
    to_arrow_table,
    assert_same_rows,
    ts_at,
    connect_duckdb,
    load_table,
    save_table,
    sorted_tuples,
)
from tests.test_jobs_against_sql import SQL_BY_JOB
from tests.test_store import Stop


@pytest.fixture
def stop_once(monkeypatch):
    """Let a job publish a given number of batches, then interrupt it once, just before or after the next commit."""

    def inject_interruption(published: int, after_publishing: bool) -> None:
        original_append, calls = Journal.append, []

        def append_or_interrupt(journal, state):
            calls.append(state)
            if len(calls) != published + 1 or after_publishing:
                original_append(journal, state)
            if len(calls) == published + 1:
                raise Stop

        monkeypatch.setattr(Journal, "append", append_or_interrupt)

    return inject_interruption


def parse_readings_by_page(folder):
    pages = load_table(folder, "report_pages").to_pylist()
    return {page["page_id"]: (page, parse_page(page["html"])[0]) for page in pages}


def expected_page_readings(folder):
    rows = [
        (page_id, *reading)
        for page_id, (_, readings) in parse_readings_by_page(folder).items()
        for reading in readings
    ]
    return to_arrow_table(rows, reports.PAGE_READINGS.schema)


def test_backfill_processes_each_page_in_exactly_one_run(spark, medium_tables):
    expected = []
    for page_id, (page, readings) in sorted(
        parse_readings_by_page(medium_tables).items()
    ):
        timestamps = [reading[0] for reading in readings]
        run_no = 1 if page["fetched_at"] < datetime(2025, 1, 1) else 2
        expected.append(
            (
                page_id,
                run_no,
                len(timestamps),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    assert (
        sorted_tuples(incremental.resume_report_backfill(spark, medium_tables))
        == expected
    )


def test_backfill_recovers_from_interrupted_write(
    spark, small_tables, tmp_path, stop_once
):
    uninterrupted_df = incremental.resume_report_backfill(spark, small_tables)
    stop_once(published=1, after_publishing=False)
    with pytest.raises(Stop):
        incremental.resume_report_backfill(spark, small_tables, str(tmp_path))
    assert_same_rows(
        incremental.resume_report_backfill(spark, small_tables, str(tmp_path)),
        uninterrupted_df,
    )
    store = Store.of_job(spark, str(tmp_path), "resume_report_backfill")
    assert_same_rows(
        store.read(reports.PAGE_READINGS), expected_page_readings(small_tables), 0
    )


def expected_current_readings(folder):
    usable_fetches = [
        (page, readings)
        for page, readings in parse_readings_by_page(folder).values()
        if readings
    ]
    usable_fetches.sort(key=lambda fetch: (fetch[0]["fetched_at"], fetch[0]["page_id"]))
    latest_by_url = {
        page["url"]: (page["page_id"], readings) for page, readings in usable_fetches
    }
    assert len(latest_by_url) < len(usable_fetches)
    expected = [
        (url, page_id, *reading)
        for url, (page_id, readings) in latest_by_url.items()
        for reading in readings
    ]
    return to_arrow_table(expected, f"url string, {reports.PAGE_READINGS.schema}")


def write_input_file(folder, table, name, rows):
    (input_dir := folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, TABLES[table]) if isinstance(rows, list) else rows,
        input_dir / f"{name}.parquet",
    )
    return str(folder)


def test_upsert_replaces_report_with_latest_usable_fetch(
    spark, medium_tables, tmp_path
):
    expected = expected_current_readings(medium_tables)
    for cutoffs in (["2024-03-05", "2024-11-03"], []):
        assert_same_rows(
            incremental.upsert_refetched_reports(
                spark, medium_tables, str(tmp_path), cutoffs
            ),
            expected,
            0,
        )


def test_merging_corrections_is_idempotent(spark, awkward_tables, tmp_path):
    conn = connect_duckdb(awkward_tables)
    null_key_count = conn.sql(
        "SELECT count(*) FROM readings WHERE ts IS NULL OR station IS NULL OR pollutant IS NULL"
    )
    for cutoffs in (["2024-03-11", "2025-01-01"], []):
        merged_df = incremental.merge_reading_corrections(
            spark, awkward_tables, str(tmp_path), cutoffs
        )
        assert_same_rows(
            merged_df, conn.sql(incremental_sql.CURRENT_READINGS).to_arrow_table(), 0
        )
        quarantined_df = Store.of_job(
            spark, str(tmp_path), "merge_reading_corrections"
        ).read(corrections.NULL_KEY_READINGS)
        assert (
            sorted_tuples(quarantined_df.groupBy().sum("copies"))
            == null_key_count.fetchall()
        )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_refresh_after_interruption_does_not_double_count(
    spark, awkward_tables, tmp_path, stop_once, after_publishing
):
    stop_once(1, after_publishing)
    with pytest.raises(Stop):
        incremental.refresh_aqi_incrementally(spark, awkward_tables, str(tmp_path))
    expected = (
        connect_duckdb(awkward_tables)
        .sql(incremental_sql.INDEX_BEFORE_AND_AFTER)
        .to_arrow_table()
    )
    assert_same_rows(
        incremental.refresh_aqi_incrementally(spark, awkward_tables, str(tmp_path)),
        expected,
    )


@pytest.mark.parametrize(
    ("cut", "previous"), [("2023-01-01", (None, None)), ("2030-01-01", (50.0, 0))]
)
def test_refresh_with_all_readings_on_one_side_of_cutoff(
    spark, tmp_path, cut, previous
):
    source = save_table(tmp_path, "readings", [(ts_at(0), "a", "PM10", 54.0, ts_at(1))])
    assert sorted_tuples(
        incremental.refresh_aqi_incrementally(spark, source, cuts=[cut])
    ) == [(ts_at(0), "a", 50, 0, *previous)]


def test_refresh_ingests_new_files_regardless_of_received_at(spark, tmp_path):
    input_files = [
        (
            "first",
            [
                (ts_at(0), "a", "PM10", 10.0, ts_at(50)),
                (ts_at(2), "a", "PM10", 20.0, ts_at(50)),
            ],
        ),
        (
            "equal [1]",
            [
                (ts_at(1), "a", "PM10", 600.0, ts_at(50)),
                (ts_at(2), "a", "PM10", 20.0, ts_at(50)),
            ],
        ),
        (
            "older",
            [
                (ts_at(3), "a", "PM10", 300.0, ts_at(4)),
                (ts_at(2), "a", "PM10", 80.0, None),
            ],
        ),
        (
            "first",
            [(ts_at(hour), "a", "PM10", 10.0 * hour, ts_at(50)) for hour in (0, 5, 6)],
        ),
    ]
    for name, rows in input_files:
        source = write_input_file(tmp_path, "readings", name, rows)
        stored_df = incremental.refresh_aqi_incrementally(
            spark, source, f"{source}/output"
        )
        columns = "ts", "station", "aqi", "category"
        assert_same_rows(
            stored_df.select(*columns),
            index.compute_aqi(spark, source).select(*columns),
        )


@pytest.mark.parametrize("name", incremental.__all__)
def test_rerun_without_new_input_writes_nothing(spark, small_tables, tmp_path, name):
    getattr(incremental, name)(spark, small_tables, str(tmp_path))
    files = set(tmp_path.rglob("*"))
    getattr(incremental, name)(spark, small_tables, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("resume_report_backfill", "report_pages"),
        ("upsert_refetched_reports", "report_pages"),
        ("merge_reading_corrections", "readings"),
    ],
)
def test_rows_redelivered_in_another_file_are_deduplicated(
    spark, small_tables, tmp_path, name, table
):
    def ingest_file(file_name):
        source = write_input_file(
            tmp_path, table, file_name, load_table(small_tables, table)
        )
        return getattr(incremental, name)(
            spark, source, f"{source}/output", cuts=[]
        ).toArrow()

    assert_same_rows(ingest_file("once"), ingest_file("twice"), 0)
    assert Store.of_job(spark, f"{tmp_path}/output", name).next_batch == 2


def test_late_reading_scans_only_nearby_partitions_of_its_bucket(
    spark, tmp_path, monkeypatch, station_buckets
):
    hours = [
        24 * day + hour
        for day in (10, 40, 70, 71, 72, 73, 74, 75)
        for hour in range(24)
    ]
    history = [
        (ts_at(hour), station, "PM10", 10.0, ts_at(9000))
        for hour in hours
        for station in "abcdef"
    ]
    store = Store(spark, str(tmp_path))
    scanned_files = set()
    original_scan = Store._scan
    store.apply(
        station_hours.update_index, create_local_df(spark, history, TABLES["readings"])
    )

    def scan_spy(self, table, pieces):
        scanned_files.update((df := original_scan(self, table, pieces)).inputFiles())
        return df

    monkeypatch.setattr(Store, "_scan", scan_spy)
    late_rows = [(ts_at(24 * 72), "a", "PM10", 600.0, ts_at(9001))]
    store.apply(
        station_hours.update_index,
        create_local_df(spark, late_rows, TABLES["readings"]),
    )
    dates, buckets = zip(
        *(file.split("part=")[1].split("/")[0].split("_") for file in scanned_files)
    )
    assert set(dates) == {
        "2024-02-01",
        "2024-03-01",
        "2024-03-12",
        "2024-03-13",
        "2024-03-14",
    }
    assert (
        len(set(buckets))
        == 1
        < len({name[-1] for name in store.partitions(station_hours.HOUR_TOTALS)})
    )


def test_late_reading_rewrites_only_its_own_and_the_next_23_rows(spark, tmp_path):
    history = [
        (ts_at(100 * step), station, "PM10", 10.0 + step, ts_at(9000))
        for step in range(80)
        for station in "ab"
    ]
    late_rows = [(ts_at(3050), "a", "PM10", 600.0, ts_at(9001))]
    store = Store(spark, str(tmp_path / "store"))
    for rows in (history, late_rows):
        store.apply(
            station_hours.update_index, create_local_df(spark, rows, TABLES["readings"])
        )

    stored_df = store.read(station_hours.INDEX)
    revised_timestamps = [ts_at(3050), *(ts_at(100 * step) for step in range(31, 54))]
    assert sorted_tuples(stored_df.filter("revision = 1").select("station", "ts")) == [
        ("a", ts) for ts in revised_timestamps
    ]
    expected = connect_duckdb(
        save_table(tmp_path, "readings", history + late_rows)
    ).sql(jobs_sql.CURRENT_INDEX)
    assert_same_rows(stored_df.drop("revision"), expected.to_arrow_table())


def test_late_rows_retract_and_create_alerts(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def update_and_read_alerts(*hour_aqi_pairs):
        rows = [
            make_labelled_row(ts_at(hour), "a", [0.0] * 7, aqi)
            for hour, aqi in hour_aqi_pairs
        ]
        store.apply(
            alerts.update_alerts, create_local_df(spark, rows, TABLES["labelled_hours"])
        )
        return sorted_tuples(
            alerts.read_alerts(store).select("ts", "previous_category")
        )

    assert update_and_read_alerts((0, 10.0), (5000, 120.0)) == [(ts_at(5000), 0)]
    assert update_and_read_alerts((2000, 170.0), (4000, None)) == [(ts_at(2000), 0)]
    assert update_and_read_alerts((3000, 60.0)) == [(ts_at(2000), 0), (ts_at(5000), 1)]


STREAMED_TABLES = {
    jobs.stream_ingest_reports: "report_pages",
    jobs.stream_station_hours: "readings",
    jobs.stream_daily_means: "readings",
    jobs.stream_sliding_exposures: "readings",
    jobs.stream_aqi: "readings",
    jobs.stream_station_status: "readings",
    jobs.stream_unhealthy_alerts: "labelled_hours",
    jobs.stream_scoring: "readings",
    jobs.stream_model_quality: "prediction_log",
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_input_and_interruption(
    spark, small_tables, tmp_path, stop_once, job
):
    """Rows arrive out of order in two files. The job is interrupted between the store's commit and Spark's."""
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    streamed_table = STREAMED_TABLES[job]
    for name in ("stations", "tree_nodes", "stored_scaler"):
        save_table(source, name, load_table(small_tables, name))
    (input_dir := source / f"{streamed_table}.parquet").mkdir()
    table = load_table(small_tables, streamed_table)
    early_indices, late_indices = np.array_split(
        np.random.default_rng(4).permutation(len(table)), 2
    )

    pq.write_table(table.take(early_indices), input_dir / "early.parquet")
    stop_once(published=0, after_publishing=True)
    with pytest.raises(StreamingQueryException):
        job(spark, str(source), output)
    pq.write_table(table.take(late_indices), input_dir / "late.parquet")

    sql = SQL_BY_JOB.get(job)
    expected = (
        connect_duckdb(small_tables).sql(sql).to_arrow_table()
        if sql
        else expected_page_readings(small_tables)
    )
    assert_same_rows(job(spark, str(source), output), expected)
    assert Store.of_job(spark, output, job.__name__).next_batch == 2


def test_single_file_is_replayed_exactly_once_in_multiple_batches(
    spark, small_tables, tmp_path
):
    for _ in range(2):
        stored_df = jobs.stream_ingest_reports(spark, small_tables, str(tmp_path))
        assert_same_rows(stored_df, expected_page_readings(small_tables), 0)
        assert (
            Store.of_job(spark, str(tmp_path), "stream_ingest_reports").next_batch == 3
        )
    quarantined_df = Store.of_job(spark, str(tmp_path), "stream_ingest_reports").read(
        reports.UNDATED_ENTRIES
    )
    pages = load_table(small_tables, "report_pages").to_pylist()
    undated_counts = sorted(
        (page["page_id"], n)
        for page in pages
        if (n := parse_page(page["html"])[1]["n_bad_time"])
    )
    assert (
        sorted_tuples(quarantined_df.groupBy("page_id").count()) == undated_counts != []
    )


def test_stream_picks_up_new_files_in_csv_folder(spark, tmp_path):
    (input_dir := tmp_path / "readings.csv").mkdir()
    for file_no in (1, 2):
        (input_dir / f"{file_no}.csv").write_text(
            f"ts,station,pollutant,value\n2024-01-01T01:00:00,a,CO,{file_no}\n"
        )
        means_df = jobs.stream_daily_means(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert sorted_tuples(means_df.select("n", "mean_value")) == [(2, 1.5)]


def test_stream_picks_up_new_html_files(spark, tmp_path):
    for network, day in ("city", 1), ("city", 2), ("coast", 3):
        (folder := tmp_path / "report_pages" / network).mkdir(
            parents=True, exist_ok=True
        )
        (folder / f"{day}.html").write_text(make_report_page(a={day: 5.0}))
        readings_df = jobs.stream_ingest_reports(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert sorted_tuples(readings_df.select("ts")) == [
        (ts_at(1),),
        (ts_at(2),),
        (ts_at(3),),
    ]


def test_stream_rejects_modified_single_file_source(spark, tmp_path):
    reading = (ts_at(1), "a", "CO", 1.0, ts_at(2))
    output = str(tmp_path / "output")
    jobs.stream_daily_means(spark, save_table(tmp_path, "readings", [reading]), output)
    with pytest.raises(ValueError, match="has changed"):
        jobs.stream_daily_means(
            spark, save_table(tmp_path, "readings", [reading] * 2), output
        )


def published(spark, output, job, name):
    folder = Path(Store.of_job(spark, output, job).published(name))
    return [
        json.loads(line)
        for part in folder.glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]


def test_status_json_is_published_only_when_its_batch_commits(
    spark, tmp_path, stop_once
):
    def read_published_values():
        return [
            (row["value"], row["n"])
            for row in published(
                spark, output, "stream_station_status", "station_status"
            )
        ]

    source = save_table(tmp_path, "stations", [("río", "city", 1.0, 2.0)])
    output = str(tmp_path / "output")
    write_input_file(
        tmp_path, "readings", "first", [(ts_at(1), "río", "CO", 1.0, ts_at(9))]
    )
    jobs.stream_station_status(spark, source, output)
    write_input_file(
        tmp_path, "readings", "second", [(ts_at(2), "río", "CO", 2.0, ts_at(9))]
    )
    stop_once(published=0, after_publishing=False)
    with pytest.raises(StreamingQueryException):
        jobs.stream_station_status(spark, source, output)
    assert read_published_values() == [(1.0, 1)]
    jobs.stream_station_status(spark, source, output)
    assert read_published_values() == [(2.0, 2)]


def make_report_page(**stations):
    """Build a synthetic report page with hourly PM2.5 values for each station."""
    tables = []
    for station, values in stations.items():
        entries = [
            {"DATE_TIME": ts_at(hour).isoformat(), "PM2.5": value}
            for hour, value in values.items()
        ]
        tables.append(
            f"<table id='talbe_{station}'><input onclick='plot({json.dumps(entries)})'></table>"
        )
    return "".join(tables)


def compute_expected_map(source, scratch_dir):
    """Compute the expected station map by running the batch SQL on the current readings."""
    for name in ("stations", "tree_nodes", "stored_scaler"):
        save_table(scratch_dir, name, load_table(source, name))
    conn = connect_duckdb(
        save_table(scratch_dir, "readings", expected_current_readings(source))
    )
    return conn.sql(
        f"""SELECT station, lat, lon, ts, aqi, prediction AS category, n_hours, mean_aqi FROM (
                SELECT *, count(*) OVER own AS n_hours, avg(aqi) OVER own AS mean_aqi FROM ({jobs_sql.CURRENT_INDEX})
                WINDOW own AS (PARTITION BY station) QUALIFY ts = max(ts) OVER own)
            JOIN ({jobs_sql.LIVE_PREDICTIONS}) USING (ts, station) JOIN stations USING (station)"""
    ).to_arrow_table()


def test_live_map_matches_batch_result_for_current_pages(
    spark, medium_tables, tmp_path
):
    actual_df = jobs.stream_map_refresh(spark, medium_tables, str(tmp_path))
    assert_same_rows(
        actual_df.drop("name", "category_name", "color"),
        compute_expected_map(medium_tables, tmp_path / "plain"),
    )
    records = published(spark, str(tmp_path), "stream_map_refresh", "station_map")
    assert sorted(
        (row["station"], row["name"], row["color"]) for row in records
    ) == sorted_tuples(actual_df.select("station", "name", "color"))


def test_live_map_retracts_readings_of_replaced_page(
    spark, small_tables, tmp_path, stop_once
):
    def make_page_row(page_id, day, html):
        return (
            page_id,
            "city",
            f"https://aire.example/city/horario?dia=2024-01-{day:02d}",
            ts_at(page_id),
            html,
        )

    source = tmp_path / "source"
    output = str(tmp_path / "output")
    save_table(source, "stations", [(station, "city", 1.0, 2.0) for station in "abc"])
    for name in ("tree_nodes", "stored_scaler"):
        save_table(source, name, load_table(small_tables, name))
    early_pages = [
        make_page_row(10, 1, make_report_page(a={hour: 5.0 for hour in range(24)})),
        make_page_row(
            11,
            3,
            make_report_page(a={48 + hour: 1e17 for hour in range(24)}, b={50: 9.0}),
        ),
        make_page_row(
            12,
            9,
            make_report_page(a={200 + hour: 8.0 for hour in range(30)}, c={200: 3.0}),
        ),
    ]
    late_pages = [
        make_page_row(20, 3, make_report_page(a={50: 11.0})),
        make_page_row(21, 1, None),
        make_page_row(1, 9, make_report_page(c={201: 400.0})),
    ]
    write_input_file(source, "report_pages", "early", early_pages)
    jobs.stream_map_refresh(spark, str(source), output)
    write_input_file(source, "report_pages", "late", late_pages)
    stop_once(published=0, after_publishing=False)
    with pytest.raises(StreamingQueryException):
        jobs.stream_map_refresh(spark, str(source), output)

    actual_df = jobs.stream_map_refresh(spark, str(source), output)
    assert sorted_tuples(actual_df.select("station", "n_hours")) == [
        ("a", 55),
        ("c", 1),
    ]
    assert_same_rows(
        actual_df.drop("name", "category_name", "color"),
        compute_expected_map(source, tmp_path / "plain"),
    )
    revised_df = (
        Store.of_job(spark, output, "stream_map_refresh")
        .read(station_map.STATION_HOURS)
        .filter("revision = 1")
    )
    assert sorted_tuples(revised_df.filter("present").select("ts")) == [
        (ts_at(hour),) for hour in (50, *range(200, 223))
    ]


def test_running_stream_picks_up_late_file_with_old_mtime(spark, tmp_path):
    def write_file_and_await_batch(file_no, mtime):
        pq.write_table(
            to_arrow_table(
                [(ts_at(1), "a", "CO", float(file_no), ts_at(2))], TABLES["readings"]
            ),
            tmp_path / "draft",
        )
        os.utime(tmp_path / "draft", (mtime, mtime))
        (tmp_path / "draft").rename(input_dir / f"{file_no}.parquet")
        deadline = time.monotonic() + 120
        while Store.of_job(spark, output, "stream_daily_means").next_batch < file_no:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    (input_dir := tmp_path / "readings.parquet").mkdir()
    output = str(tmp_path / "output")
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            jobs.stream_daily_means, spark, str(tmp_path), output, every="1 second"
        )
        try:
            write_file_and_await_batch(1, time.time())
            write_file_and_await_batch(2, time.time() - 60 * 86_400)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_tuples(stream_future.result().select("n", "mean_value")) == [(2, 1.5)]


def test_better_model_is_promoted_to_live_scoring(spark, small_tables, tmp_path):
    # The synthetic labels depend only on ozone, a relationship the stored forest has not learned.
    z_scores = np.random.default_rng(6).normal(size=(1500, 7)).tolist()
    rows = [
        make_labelled_row(ts_at(hour), "a", row, 120.0 if row[3] > 0 else 10.0)
        for hour, row in enumerate(z_scores)
    ]
    source = save_table(tmp_path, "labelled_hours", rows)
    save_table(source, "tree_nodes", load_table(small_tables, "tree_nodes"))

    decisions = sorted(
        jobs.stream_model_refresh(
            spark, source, f"{source}/output", trees=8, max_depth=6
        ).collect()
    )
    assert (decisions[0].live_model, decisions[0].promoted) == ("initial", True)
    for previous, current in zip(decisions, decisions[1:]):
        assert current.live_model == (
            previous.challenger if previous.promoted else previous.live_model
        )
        assert current.live_f1 > 0.9
    predictions_df = Store.of_job(
        spark, f"{source}/output", "stream_model_refresh"
    ).read(model_refresh.LIVE_PREDICTIONS)
    assert predictions_df.count() == len(rows)
    assert set(pc.unique(predictions_df.toArrow()["model"]).to_pylist()) == {
        decision.live_model for decision in decisions
    }


@pytest.mark.parametrize(
    ("min_growth", "small_batch_aqi", "challenger"),
    [(0.0, 120.0, True), (0.25, 120.0, False), (0.25, 10.0, True)],
)
def test_retraining_is_deferred_only_below_min_growth_without_drift(
    spark, small_tables, tmp_path, min_growth, small_batch_aqi, challenger
):
    retraining_config = model_refresh.Retraining(
        trees=1, max_depth=2, min_growth=min_growth
    )
    initial_model = load_model(spark, small_tables, "forest")
    update = partial(
        model_refresh.refresh_model, initial=initial_model, retraining=retraining_config
    )
    store = Store(spark, str(tmp_path))
    for hours, aqi in (
        (range(300), 120.0),
        (range(300, 330), small_batch_aqi),
        (range(330, 500), 120.0),
    ):
        rows = [make_labelled_row(ts_at(hour), "a", [0.0] * 7, aqi) for hour in hours]
        store.apply(update, create_local_df(spark, rows, TABLES["labelled_hours"]))
    assert sorted_tuples(
        store.read(model_refresh.DECISIONS).select(
            "batch_no", "live_model", "challenger", "promoted"
        )
    ) == [
        (0, "initial", "challenger_0", True),
        (1, "challenger_0", "challenger_1" if challenger else None, False),
        (2, "challenger_0", "challenger_2", False),
    ]
