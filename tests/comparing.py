"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
import os
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstream import schemas


def data_folder(scale: str) -> str:
    """Return the path to the shared test tables for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            if os.path.exists(path := f"{folder}/{name}.parquet"):
                pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(pattern).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with structs as dictionaries and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
    *,
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two results contain the same rows, comparing doubles within ``tolerance``."""
    row_lists = [
        (
            collect_rows(result)
            if isinstance(result, DataFrame | pa.Table)
            else list(result)
        )
        for result in (actual, expected)
    ]
    actual_rows, expected_rows = (
        row_lists if ordered else (sorted(rows, key=_sort_key) for rows in row_lists)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        rows_match = row == expected_row or all(
            _is_close(*pair, tolerance) for pair in pairs
        )
        assert rows_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> int:
    """Assert that columns, types and rows match the SQL result, and return the row count.

    Row order is checked only if the statement ends with an ORDER BY.
    """
    actual = result.toArrow()
    expected = run_sql(statement, folder)
    assert _column_types(actual) == _column_types(expected)
    has_order_by = any(
        line.startswith("ORDER BY") for line in statement.splitlines()[-2:]
    )
    assert_rows(
        collect_rows(_cast_timestamps_to_int(actual)),
        _cast_timestamps_to_int(expected),
        ordered=has_order_by,
    )
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _cast_timestamps_to_int(table: pa.Table) -> pa.Table:
    """Cast timestamps to integers, which are much faster to convert and compare."""
    columns = [
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    non_floats = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(non_floats), [
        (v != v, v if v == v else 0.0) for v in row if type(v) is float
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
    )
