"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.schemas import SOURCE_SCHEMAS


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as sorted tuples."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> int:
    """Assert equal schemas and rows, with a tolerance for floats only; return the row count."""
    actual = df.toArrow()
    expected = run_sql(source_dir, sql)
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} differs from {wanted}"
    return actual.num_rows


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
