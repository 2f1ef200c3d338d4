"""Helpers for comparing a job's output with its SQL definition or with expected rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cellarscope.definitions import sql_definitions
from cellarscope.functions.clock import epoch_micros
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.schemas import INPUT_TABLES


def rows_of(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect the rows into a dictionary by unique key, using tuples for composite keys."""
    rows = rows_of(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def run_sql(sql: str, data_dir: str | Path) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            path = Path(data_dir, f"{spec.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {spec.name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table().to_pylist()


def defined_rows(
    name: str, data_dir: str | Path, as_of: datetime = DEFAULT_AS_OF
) -> list[dict]:
    """Run the named SQL definition against ``data_dir`` and return its rows."""
    return run_sql(sql_definitions(as_of)[name], data_dir)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the columns and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    sorted_actual, sorted_expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected, strict=False):
        assert _close(
            actual_row, expected_row
        ), f"{list(actual[0])}\ngot    {actual_row}\nwanted {expected_row}"
    assert len(sorted_actual) == len(sorted_expected)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return epoch_micros(value) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _close(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
