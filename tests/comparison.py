"""Test helpers for comparing a job's output with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_path)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, tolerating floating-point summation error."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain` in formatted mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[tuple]:
    """Return (node, smallest node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-8)
    return value == other


def _sort_key(row: tuple) -> list:
    def normalize_value(value: object) -> tuple:
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return [normalize_value(value) for value in row]
