"""Assertion helpers for comparing DataFrames with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same column names, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, ignoring row order.

    Doubles use a tolerance because summation order affects rounding; other values match exactly.
    """
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return [list(row.values()) for row in sorted_table.to_pylist()]


def _values_match(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return found == wanted or (
            len(found) == len(wanted) and all(map(_values_match, found, wanted))
        )
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
