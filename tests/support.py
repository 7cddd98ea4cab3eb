"""Helpers for comparing Spark results with DuckDB."""

from __future__ import annotations

import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return pa.table(connection.sql(sql).arrow())


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, converting NaNs to strings so that they compare equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *([_plain(value) for value in column.to_pylist()] for column in table.columns)
    )
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, isinstance(value, str), value) for value in row
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_same_rows(actual, expected)


def plan_of(result: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain(mode)
    return stdout.getvalue()


def get_downstream_operators(result: DataFrame, scan_pattern: str) -> list[list[str]]:
    """Return the downstream operators for each physical plan line that matches ``scan_pattern``."""
    paths, ancestors = [], []
    for line in plan_of(result, "simple").splitlines()[1:]:
        if operator := re.search(r"[A-Z]\w+", line):
            ancestors = [
                (depth, name) for depth, name in ancestors if depth < operator.start()
            ]
            if re.search(scan_pattern, line):
                paths.append([name for _, name in reversed(ancestors)])
            ancestors.append((operator.start(), operator[0]))
    return paths


def _plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
