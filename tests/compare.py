"""Assertions that compare a DataFrame with DuckDB SQL results or rows computed in plain Python."""

import math
import re
from pathlib import Path

import duckdb

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql, warehouse):
    """Run a DuckDB query on a warehouse directory; return (name, Spark type) pairs and rows."""
    with duckdb.connect() as db:
        for path in Path(warehouse).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                files = path / "*.parquet" if path.is_dir() else path
                # Load the table first: Parquet statistics omit NaN, so filter pushdown is unsafe.
                db.execute(f"CREATE TABLE {path.stem} AS SELECT * FROM '{files}'")
        result = db.execute(sql)
        duckdb_types = [(name, str(dtype)) for name, dtype, *_ in result.description]
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in duckdb_types
        ]
        return columns, result.fetchall()


def assert_matches_sql(df, sql, warehouse):
    columns, expected = run_sql(sql, warehouse)
    assert df.dtypes == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
