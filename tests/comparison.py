"""Compare a DataFrame with the result of DuckDB SQL over the same table directory."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Return the column names and rows of ``sql``, with a view per ``NAME.parquet`` in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that columns and rows match the SQL result, with a tolerance for doubles only."""
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected, ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows are equal as lists if ``ordered``, otherwise as multisets."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list:
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key + [
        (1, value) if isinstance(value, float) else (0,) for value in row
    ]
