"""Databases as read-only mappings from table name to DataFrame."""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablework import folders
from tablework.functions.names import quoted
from tablework.operators.sql import run_sql
from tablework.sinks.tables import Table

Tables = Mapping[str, DataFrame]


class Database(Mapping[str, DataFrame]):
    """Base class for a collection of named tables. The table listing is refreshed on each iteration."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a Spark SQL query against these tables, binding `:name` parameters."""
        return run_sql(self.spark, sql, self, parameters)

    def row_count(self, name: str) -> DataFrame:
        """Return a single-row DataFrame with the table's exact `row_count`."""
        return self[name].selectExpr("count(*) AS row_count")

    def declared_widths(self) -> DataFrame:
        """Return `table_name`, `column_name` and `declared_bytes` for every varchar column in the database."""
        schema = "table_name string, column_name string, declared_bytes bigint"
        return self.spark.createDataFrame(list(self._varchar_columns()), schema)

    def _varchar_columns(self) -> Iterator[tuple[str, str, int]]:
        raise ValueError("this kind of database declares no column widths")

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return any(name == table_name for table_name in self)


class FolderDatabase(Database):
    """A folder of versioned tables and plain Parquet datasets named `<name>.parquet` or `<name>`.

    `only` is an allowlist of table names, for folders shared by several databases.
    """

    def __init__(
        self, spark: SparkSession, folder: str, only: Iterable[str] | None = None
    ):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.only = None if only is None else frozenset(only)

    def table(self, name: str) -> Table:
        """Return a handle for writing to the named table, which need not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}")

    def writable(self, name: str, schema: StructType | None = None) -> Table:
        """Return the named table for writing, creating it with `schema` if it does not exist.

        Plain Parquet data is never modified: it is copied into a versioned table, which then takes precedence.
        """
        table = self.table(name)
        return (
            table.create(self[name])
            if schema is None or name in self
            else table.create_empty(schema)
        )

    def _shows(self, name: str) -> bool:
        return self.only is None or name in self.only

    def _is_plain_folder(self, name: str) -> bool:
        return folders.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")

    def __getitem__(self, name: str) -> DataFrame:
        if self._shows(name):
            if self.table(name).exists():
                return self.table(name).read()
            if folders.exists(self.spark, f"{self.folder}/{name}.parquet"):
                return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
            if self._is_plain_folder(name):
                return self.spark.read.parquet(f"{self.folder}/{name}")
        raise KeyError(f"{self.folder} has no table {name}")

    def __iter__(self) -> Iterator[str]:
        table_names = {
            entry.removesuffix(".parquet")
            for entry in folders.list_names(self.spark, self.folder)
            if entry.endswith(".parquet")
            or self.table(entry).exists()
            or self._is_plain_folder(entry)
        }
        return iter(sorted(filter(self._shows, table_names)))


class CatalogDatabase(Database):
    """A namespace in the session catalog. Varchar lengths are converted to bytes using `bytes_per_character`."""

    def __init__(
        self, spark: SparkSession, namespace: str, bytes_per_character: int = 3
    ):
        super().__init__(spark)
        self.namespace = namespace
        self.bytes_per_character = bytes_per_character

    def __getitem__(self, name: str) -> DataFrame:
        qualified_name = f"{self.namespace}.{quoted(name)}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise KeyError(f"{self.namespace} has no table {name}")
        return self.spark.table(qualified_name)

    def __iter__(self) -> Iterator[str]:
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.namespace}").filter(
            "NOT isTemporary"
        )
        return iter(sorted(row.tableName for row in tables_df.collect()))

    def _varchar_columns(self) -> Iterator[tuple[str, str, int]]:
        for name in self:
            schema_rows = self.spark.sql(
                f"DESCRIBE TABLE {self.namespace}.{quoted(name)}"
            ).collect()
            for column_name, data_type in {
                row.col_name: row.data_type for row in schema_rows
            }.items():
                if varchar_match := re.fullmatch(r"varchar\((\d+)\)", data_type):
                    yield name, column_name, int(
                        varchar_match[1]
                    ) * self.bytes_per_character


class NamedQuery(NamedTuple):
    """A query on one database whose result is exposed to other queries as the table `name`."""

    name: str
    database: Database
    sql: str


def run_federated_query(
    spark: SparkSession,
    sources: Iterable[NamedQuery],
    final_sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run `final_sql` over the results of named queries, which may come from different databases.

    For duplicate names, the last query is used. All queries form one lazy plan, so nothing is fetched up front.
    """
    sources_by_name = {source.name: source for source in sources}
    results = {
        name: source.database.query(source.sql, parameters)
        for name, source in sources_by_name.items()
    }
    return run_sql(spark, final_sql, results, parameters)
