"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fundtally.definitions import build_definition_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    found, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (found, expected)
    )
    assert (
        found.column_names == expected.column_names
    ), f"{found.column_names} != {expected.column_names}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"found {found.num_rows} rows, expected {expected.num_rows}"


def assert_matches_reference_sql(
    found: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    assert_same_rows(found, run_sql(data_dir, build_definition_sql(query_name)))


def executed_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``rows``, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()
