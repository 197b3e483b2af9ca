"""Helpers for comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from candlelake.sources.export import SCHEMAS


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return non_float_keys, [
            _float_sort_key(value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _float_sort_key(value: float | None) -> tuple[int, float]:
    return (0, 0.0) if value is None else (2, 0.0) if math.isnan(value) else (1, value)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _normalized_schema(table: pa.Table) -> list[tuple[str, object]]:
    """Return column names and types, ignoring the engine-specific field name of list elements."""
    types = (
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows, including duplicate counts."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"{_normalized_schema(actual)} != {_normalized_schema(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} among {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
