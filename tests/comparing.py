"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.plans.sql import load_statement
from shelfcast.sources.schemas import ALL_TABLES


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `source` registered as views."""
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        connection.read_parquet(f"{source}/{spec.name}.parquet").create_view(spec.name)
    return connection


def run_reference_sql(name: str, source: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `source`."""
    return connect(source).sql(load_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats have a tolerance (1e-9)."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
