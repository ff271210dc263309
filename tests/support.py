"""Helpers for comparing results."""

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tablework.sinks import tables

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(input_dir: str, table: str) -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(Path(input_dir) / f"{table}.parquet").to_pylist()


def cast_value(value, dtype: str):
    """Cast a literal to Decimal or datetime if the column type requires it."""
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    return (
        datetime.fromisoformat(value)
        if value is not None and dtype == "timestamp_ntz"
        else value
    )


def normalize_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all), converting decimals to floats and dates and timestamps to strings."""
    converters = {Decimal: float, date: str, datetime: str}
    return [
        tuple(converters.get(type(value), lambda x: x)(value) for value in row)
        for row in rows.select(*columns or "*").collect()
    ]


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `input_dir`."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that `result_df` matches the columns, types and rows that DuckDB returns for `sql`."""
    with connect_duckdb(input_dir) as connection:
        cursor = connection.execute(sql)
        columns = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
        assert result_df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
        ]
        assert_rows_equal(result_df, cursor.fetchall())


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""
