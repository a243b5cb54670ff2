"""Helpers for comparing Spark results with their reference SQL, ignoring row order."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwarden.definitions import get_result_sql
from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_reference_sql(result: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the schema and rows match those of ``<name>.sql`` and return the row count."""
    expected = run_sql(get_result_sql(name), data_dir)
    assert_same_table(result.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring row and column order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_table(actual.select(expected.columns).toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(right.type):
            tolerance = 1e-9 if right.type == pa.float64() else 2e-7
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=1e-9, err_msg=name
            )
        elif not left.equals(right):
            row_idx = pc.index(pc.not_equal(left, right), True).as_py()
            assert (
                actual.slice(row_idx, 1).to_pylist()
                == expected.slice(row_idx, 1).to_pylist()
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, floats last. List columns are joined into strings to be sortable."""
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_list(column.type):
            columns[f"{name}[]"] = pc.binary_join(
                column.cast(pa.list_(pa.string())), "|"
            )
        else:
            columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
