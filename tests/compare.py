"""Helpers for comparing a DataFrame with a DuckDB reference query over the same data."""

import io
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartcast.schema import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with one view per table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_reference_sql(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its columns, as (name, Spark type) pairs, and its rows."""
    with connect(data_dir) as conn:
        result = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(sql_type), str(sql_type)) for sql_type in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's column names, order and types, and its rows in any order."""
    expected_dtypes, expected_rows = run_reference_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), expected_rows)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
