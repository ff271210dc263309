"""Shared fixtures: a local Spark session, DataFrame factories, and dirty and empty copies of the sample tables."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablework.plans.retail import BUSINESS_TABLES
from tablework.session import settings, start_session
from tablework.sinks.tables import Table
from tests.rough_tables import write_empty_copy, write_dirty_copy
from tests.support import data_dir, cast_value

# Disable auto-broadcast joins and partition coalescing so that small inputs use the same plans as
# large tables. The time zone observes daylight saving time, which must not affect any result.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 4,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    """Start a session whose Python workers cannot import from the working directory.

    This simulates executors that do not have the package installed.
    """
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("PYTHONSAFEPATH", "1")
        return start_session(local_cores=8)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a schema and rows, given as tuples or as dictionaries that may omit columns."""

    def create_df(schema, rows):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def like_sample(spark, frame):
    """Build a DataFrame with the schema of a sample table."""
    return lambda table_name, rows: frame(
        spark.read.parquet(f"{data_dir('sf0.001')}/{table_name}.parquet").schema, rows
    )


@pytest.fixture(scope="session")
def shop(like_sample):
    """Build tables from column names and rows. Decimals may be given as numbers, and timestamps as strings."""

    def create_tables(**table_data):
        tables = {
            name: like_sample(name, [])
            for name in (*BUSINESS_TABLES, "lookups", "upload_files")
        }
        for name, (header, *rows) in table_data.items():
            dtypes = dict(tables[name].dtypes)
            records = [
                {
                    column: cast_value(value, dtypes[column])
                    for column, value in zip(header.split(), row, strict=True)
                }
                for row in rows
            ]
            tables[name] = like_sample(
                name, [{"delete_flag": 0} | record for record in records]
            )
        return tables

    return create_tables


@pytest.fixture
def table(spark, tmp_path):
    """Build a `Table` that points to a path in the test's temporary directory."""
    return lambda name="table": Table(spark, str(tmp_path / name))


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_copy(data_dir("sf0.01"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_copy(data_dir("sf0.001"), tmp_path_factory.mktemp("empty"))
