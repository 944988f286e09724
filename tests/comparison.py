"""Helpers for comparing a query's result against its reference SQL definition in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from viewtally.definitions import with_shared_ctes


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a self-contained SQL statement against the Parquet tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def select(query: str, folder: str | Path) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(query), folder).to_pylist()
    ]


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a 1e-9 tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if actual_col.equals(expected_col):
            continue
        for i, (left, right) in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist())
        ):
            if pa.types.is_floating(field.type) and right is not None:
                right = pytest.approx(right, rel=1e-9, abs=1e-12)
            assert left == right, (field.name, actual.slice(i, 1).to_pylist(), right)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list<{field.type.value_type}>"
                if field.type.num_fields
                else str(field.type)
            ),
        )
        for field in table.schema
    ]
