"""Compare query results with reference SQL and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "app_logs",
    "song_catalog",
    "log_lines",
    "mobile_log_lines",
    "song_files",
    "path_files",
)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    result_df: DataFrame,
    data_dir: str,
    statement: str,
    ignored_columns: Iterable[str] = (),
) -> None:
    """Assert that ``result_df``, excluding ``ignored_columns``, has the same columns and rows as the SQL result."""
    expected_columns, expected_rows = run_sql(data_dir, statement)
    actual_df = result_df.drop(*ignored_columns) if ignored_columns else result_df
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return mine == theirs and type(mine) is type(theirs)
