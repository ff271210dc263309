"""Versioned Parquet tables with atomic overwrite, append and partition overwrite."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tablework import folders
from tablework.errors import RowCountMismatchError, SchemaMismatchError
from tablework.operators.columns import conform_to_schema
from tablework.operators.sql import run_sql
from tablework.sinks.versions import (
    Version,
    get_current_version,
    is_run_name,
    publish_version,
    get_published_content,
    generate_run_name,
)
from tablework.workspace import work_folder

_PARTITION_COLUMN = "partition_key"
# Appended parts are compacted into one folder once this many are eligible.
COMPACTION_PARTS = 8


class Batch(NamedTuple):
    """Identifies an idempotent write. A table skips batch numbers already committed by the same writer.

    `position` is a writer-defined offset, committed atomically with the rows.
    """

    writer: str
    number: int
    position: str | None = None


def _is_batch_committed(version: Version, batch: Batch | None) -> bool:
    return (
        batch is not None
        and version.content.get("batches", {}).get(batch.writer, -1) >= batch.number
    )


def _count_parts_to_compact(sizes: list[int]) -> int:
    """Count the trailing parts to compact, starting at the oldest that is no larger than all later parts combined.

    This keeps the part count low while rewriting a row only when its part at least doubles in size.
    """
    num_eligible = next(
        (
            len(sizes) - index
            for index, size in enumerate(sizes)
            if size <= sum(sizes[index + 1 :])
        ),
        0,
    )
    return num_eligible if num_eligible >= COMPACTION_PARTS else 0


def _apply_merge(df: DataFrame, merge_sql: str | None) -> DataFrame:
    return run_sql(df.sparkSession, merge_sql, {"changes": df}) if merge_sql else df


class Table:
    """A versioned table stored in a folder. Data files are immutable, so a write may read from the same table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._version().number > 0

    def has_taken(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return _is_batch_committed(self._version(), batch)

    def last_batch(self, writer: str) -> Batch | None:
        """Return the last batch committed by `writer`, if any."""
        metadata = self._version().content
        batch_id = metadata.get("batches", {}).get(writer)
        return (
            None
            if batch_id is None
            else Batch(writer, batch_id, metadata.get("positions", {}).get(writer))
        )

    def partitions(self) -> set[str]:
        """Return the names of the committed partitions, including empty ones."""
        return set(self._version().content.get("parts", {}))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        metadata = get_published_content(self.spark, self.path)
        return self._read_parts(
            metadata, metadata["parts"] if partitions is None else map(str, partitions)
        )

    def _read_parts(self, metadata: dict, part_names: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.path}/{part}"
            for part in map(metadata["parts"].get, part_names)
            if part
        ]
        df = self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )
        return _apply_merge(df, metadata.get("merge")) if len(paths) > 1 else df

    def create(self, df: DataFrame) -> "Table":
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self.replace(df)
        return self

    def create_empty(self, schema: StructType) -> "Table":
        """Create an empty table with `schema` if it does not exist."""
        version = self._version()
        if not version.number:
            self._publish(version, schema, {}, None)
        return self

    def create_merging(self, df: DataFrame, merge_sql: str) -> "Table":
        """Create a merge-on-read table from `df` if it does not exist. Write changes to it with `append`.

        `merge_sql` is a query that reduces `changes` to one row per key. It must accept its own
        output as input, since it runs on append, compaction and read. Write cost then scales with
        the size of the change, not the size of the table.
        """
        version = self._version()
        if not version.number:
            part_name, written_df = self._write(_apply_merge(df, merge_sql))
            self._publish(
                version,
                written_df.schema,
                {part_name: part_name},
                None,
                merge=merge_sql,
            )
        return self

    def replace(
        self,
        df: DataFrame,
        notes: Sequence[str] = (),
        batch: Batch | None = None,
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage.

        `notes` lists audit columns for this write. They are stored and returned, but excluded from
        the table schema. The write is not committed if its row count differs from `expected_rows`.
        """
        version = self._version()
        if _is_batch_committed(version, batch):
            return self.read()
        part_name, written_df = self._write(df)
        if (
            expected_rows is not None
            and (actual_rows := written_df.count()) != expected_rows
        ):
            raise RowCountMismatchError(
                f"{self.path} got {actual_rows} rows instead of {expected_rows}"
            )
        schema = StructType([field for field in df.schema if field.name not in notes])
        self._publish(version, schema, {part_name: part_name}, batch)
        return written_df

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append `df`, matching columns by name, and return the appended rows, read back from storage.

        Creates the table if needed. Missing columns are filled with nulls and extra columns are rejected.
        """
        version = self._version()
        if _is_batch_committed(version, batch):
            return self.read(partitions=[])
        part_name, written_df = self._write(
            self._fitted(_apply_merge(df, version.content.get("merge")), version)
        )
        self._add_part(version, part_name, written_df.schema, batch)
        return written_df

    def append_folder(
        self, folder: str, schema: StructType, batch: Batch | None = None
    ) -> None:
        """Append a folder of Parquet files. Folders under the table path are registered in place where possible."""
        version = self._version()
        df = self.spark.read.schema(schema).parquet(folder)
        needs_rewrite = self._fitted(df, version) is not df or version.content.get(
            "merge"
        )
        if needs_rewrite or not folder.startswith(f"{self.path}/"):
            self.append(df, batch)
        elif not _is_batch_committed(version, batch):
            self._add_part(version, folder.removeprefix(f"{self.path}/"), schema, batch)

    def _add_part(
        self, version: Version, part_name: str, schema: StructType, batch: Batch | None
    ) -> None:
        parts, cached_sizes = version.content.get("parts", {}) | {
            part_name: part_name
        }, version.content.get("sizes", {})
        sizes = {
            part: cached_sizes.get(part)
            or folders.get_folder_size(self.spark, f"{self.path}/{part}")
            for part in parts
        }
        if num_to_compact := _count_parts_to_compact(list(sizes.values())):
            retained_parts = list(parts)[:-num_to_compact]
            parts_to_compact = list(parts)[-num_to_compact:]
            part_name, _ = self._write(
                self._read_parts(
                    version.content | {"parts": parts}, parts_to_compact
                ).hint("rebalance")
            )
            parts, sizes = {part: part for part in [*retained_parts, part_name]}, {
                part: sizes[part] for part in retained_parts
            }
        self._publish(
            version,
            schema,
            parts,
            batch,
            merge=version.content.get("merge"),
            sizes=sizes,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        covers: Iterable[object] = (),
        batch: Batch | None = None,
    ) -> None:
        """Overwrite only the partitions present in `df`, one folder per value of the SQL expression `partition_by`.

        Partitions listed in `covers` are also overwritten, and become empty if `df` has no rows for them.
        Rows are rebalanced before writing to avoid small files and split large partitions.
        """
        version = self._version()
        if _is_batch_committed(version, batch):
            return
        df = self._fitted(df, version, partition_by)
        run_name = generate_run_name()
        partitioned_df = df.withColumn(_PARTITION_COLUMN, expr(partition_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.parquet(
            f"{self.path}/{run_name}", partitionBy=_PARTITION_COLUMN
        )
        written_parts = {
            unquote(
                subfolder.removeprefix(f"{_PARTITION_COLUMN}=")
            ): f"{run_name}/{subfolder}"
            for subfolder in folders.list_names(self.spark, f"{self.path}/{run_name}")
        }
        parts = (
            version.content.get("parts", {})
            | dict.fromkeys(map(str, covers))
            | written_parts
        )
        self._publish(version, df.schema, parts, batch, partition_by)

    def unused_folders(self) -> list[str]:
        """List the subfolders of superseded or aborted writes. They are safe to delete while no job uses the table."""
        active_runs = {
            part.split("/")[0]
            for part in self._version().content.get("parts", {}).values()
            if part
        }
        run_names = filter(is_run_name, folders.list_names(self.spark, self.path))
        return [f"{self.path}/{name}" for name in run_names if name not in active_runs]

    def _write(self, df: DataFrame) -> tuple[str, DataFrame]:
        part_name = generate_run_name()
        df.write.parquet(f"{self.path}/{part_name}")
        return part_name, self.spark.read.schema(df.schema).parquet(
            f"{self.path}/{part_name}"
        )

    def _version(self) -> Version:
        return get_current_version(self.spark, self.path)

    @staticmethod
    def _fitted(
        df: DataFrame, version: Version, partition_by: str | None = None
    ) -> DataFrame:
        if not version.number:
            return df
        if version.content["parts"] and version.content["by"] != partition_by:
            raise SchemaMismatchError(
                f"the table is partitioned by {version.content['by']}, not by {partition_by}"
            )
        schema = StructType.fromJson(version.content["schema"])
        return (
            df
            if df.schema.simpleString() == schema.simpleString()
            else conform_to_schema(df, schema)
        )

    def _publish(
        self,
        previous: Version,
        schema: StructType,
        parts: dict,
        batch: Batch | None,
        partition_by: str | None = None,
        **extra_metadata,
    ) -> None:
        batches, positions = (
            dict(previous.content.get(key, {})) for key in ("batches", "positions")
        )
        if batch:
            batches[batch.writer], positions[batch.writer] = (
                batch.number,
                batch.position,
            )
        metadata = {
            "schema": schema.jsonValue(),
            "by": partition_by,
            "parts": parts,
            "batches": batches,
            "positions": positions,
        }
        publish_version(self.spark, self.path, previous, metadata | extra_metadata)


def create_work_table(spark: SparkSession, purpose: str) -> Table:
    """Return a table handle for a new path in the shared work folder. Nothing is written yet."""
    return Table(spark, work_folder(spark, purpose))
