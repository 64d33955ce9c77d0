"""Helpers for comparing Spark results with expected rows computed in DuckDB or Python."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripfold.sources.dataset import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the dataset's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(
            got, wanted
        ), f"of {len(actual)} and {len(expected)} rows:\n{got}\n{wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _values_match(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _row_sort_key(row: dict) -> list[str]:
    """Build a sort key with floats last, since they only need to match approximately."""
    values = [row[name] for name in sorted(row)]
    return [
        _as_text(value) for value in sorted(values, key=lambda v: isinstance(v, float))
    ]


def _as_text(value) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6e}"
    if isinstance(value, datetime):
        return f"{value.timestamp():.6f}"
    return str(value) if isinstance(value, str | int | date | None) else ""
