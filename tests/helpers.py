"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.schemas import TABLES

START = datetime(2024, 1, 1)


def ts_at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after the start of 2024."""
    return START + timedelta(hours=hours)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def save_table(
    data_dir: Path | str, name: str, rows: Iterable[Sequence] | pa.Table
) -> str:
    """Write an input table as a single Parquet file and return its directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else to_arrow_table(rows, TABLES[name]),
        f"{data_dir}/{name}.parquet",
    )
    return str(data_dir)


def load_table(data_dir: Path | str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def load_report(report_dir: Path | str, job: str) -> dict:
    return json.loads(Path(report_dir, f"{job}.report.json").read_text())


def sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in the directory."""
    conn = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_nested(field.type)
    }
    float_cols = {
        name: pc.round(exact_cols.pop(name), 5)
        for name in list(exact_cols)
        if pa.types.is_floating(exact_cols[name].type)
    }
    sort_keys = pa.table(exact_cols | float_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
