"""Helpers for comparing Spark results against DuckDB results and expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.specs import load_spec_sql, list_jobs_with_specs, with_shared_ctes

PACKAGE_BY_JOB = {
    job: package
    for package in ("plans", "quality", "analytics", "streaming")
    for job in list_jobs_with_specs(package)
}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. It may reference shared CTEs such as ``clean`` and ``sales``."""
    return create_duckdb_connection(data_dir).sql(with_shared_ctes(query)).fetchall()


def _sorted(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls last."""
    return _sorted((df.select(*columns) if columns else df).collect())


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    found = _sorted(found)
    expected = _sorted(expected)
    for left, right in zip(found, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} != {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def _arrow_to_rows(table: pa.Table):
    return zip(*[column.to_pylist() for column in table.columns])


def assert_matches_sql(found: pa.Table, query: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    expected = create_duckdb_connection(data_dir).sql(query).to_arrow_table()
    found_types, expected_types = (
        [(field.name, field.type) for field in table.schema]
        for table in (found, expected)
    )
    assert found_types == expected_types, f"{found_types} != {expected_types}"
    assert_same_rows(_arrow_to_rows(found), _arrow_to_rows(expected))


def assert_matches_spec(result_df: DataFrame, job: str, data_dir: str) -> None:
    assert_matches_sql(
        result_df.toArrow(), load_spec_sql(PACKAGE_BY_JOB[job], job), data_dir
    )
