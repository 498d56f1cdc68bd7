"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
import re
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.sources.archive import ARCHIVE_TABLES


def run_sql(archive_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ARCHIVE_TABLES:
            path = Path(archive_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ordered: bool = False,
    approx_columns: Collection[str] = (),
) -> None:
    """Assert equal column names, types and values, with a tolerance for ``approx_columns`` only."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual, expected = map(_strip_timezones, tables)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    exact_columns = [name for name in actual.column_names if name not in approx_columns]
    actual_rows = actual.to_pylist()
    expected_rows = expected.to_pylist()
    if not ordered:
        for rows in (actual_rows, expected_rows):
            rows.sort(
                key=lambda row: [
                    (row[name] is None, row[name]) for name in exact_columns
                ]
            )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name in approx_columns:
            if math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-12
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, ignoring the name and nullability of list elements."""
    return [
        (field.name, re.sub(r"\w+: | not null", "", str(field.type)))
        for field in table.schema
    ]


def _strip_timezones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)
