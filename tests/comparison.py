"""Helpers for comparing query results with DuckDB and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats use a relative and absolute tolerance."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            left, right = left.flatten(), right.flatten()
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            values = (column.to_numpy(zero_copy_only=False) for column in (left, right))
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} rows differ, first {mismatches[:3]}"


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
