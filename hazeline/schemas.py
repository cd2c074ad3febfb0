"""Explicit schemas for the input tables. The library never infers a schema from data."""

from __future__ import annotations

from collections.abc import Iterable

from hazeline.standards import CONCENTRATIONS, CYCLIC_FEATURES


def schema_fragment(column_names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema fragment in which every column has the same type."""
    return ", ".join(f"`{name}` {data_type}" for name in column_names)


RAW_READINGS = "ts timestamp_ntz, station string, pollutant string, value double"

FEATURE_ROWS = (
    f"ts timestamp_ntz, station string, {schema_fragment(CONCENTRATIONS, 'double')}, "
    f"hour int, month int, {schema_fragment(CYCLIC_FEATURES, 'double')}"
)

MODEL_NODES = (
    "tree_no bigint, node_no bigint, feature_no int, threshold double, "
    "left_no bigint, right_no bigint, cover bigint, scores array<double>"
)

REJECTED_LINES = "file_name string, line_no bigint, line string, reason string"

OUTLIER_BOUNDS = (
    "pollutant string, n bigint, q1 double, q3 double, lo double, hi double"
)

TABLES = {
    "readings": f"{RAW_READINGS}, received_at timestamp_ntz",
    "report_pages": "page_id bigint, network string, url string, fetched_at timestamp_ntz, html string",
    "csv_lines": "file_name string, line_no bigint, line string",
    "features": FEATURE_ROWS,
    "labelled_hours": f"{FEATURE_ROWS}, aqi double, category int",
    "prediction_log": "model string, ts timestamp_ntz, station string, label int, prediction int",
    "stations": "station string, network string, lat double, lon double",
    "tree_nodes": f"model string, {MODEL_NODES}",
    "stored_scaler": "pollutant string, centre double, spread double",
    "index_bands": (
        "scheme string, pollutant string, band_no bigint, c_lo double, c_hi double, i_lo double, i_hi double"
    ),
}
