"""Helpers for comparing a Spark result with a reference DuckDB query over the same feeds."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fibreledger.sources.schemas import FEED_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in FEED_SCHEMAS:
            path = Path(data_dir, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    return actual.num_rows


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).replace("large_", "").replace("_view", "")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
