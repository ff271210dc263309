"""Export one set of workbooks per cohort (a named list of keys), using a single join for all cohorts."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, xxhash64

from tablework import folders
from tablework.errors import IncompleteExportError
from tablework.functions.measures import unit_total
from tablework.functions.names import quoted
from tablework.functions.text import safe_file_name
from tablework.operators.joins import join_totals, join_lookup, join_many_to_many
from tablework.sinks.tables import Table
from tablework.sinks.versions import generate_run_name
from tablework.sinks.workbooks import (
    BOOK,
    has_oversized_text,
    read_workbooks,
    write_workbooks,
)
from tablework.sources.files import list_files, read_files
from tablework.sources.text import list_entries, scan_lines
from tablework.workspace import Scratch, stage, stage_with_count

LISTS_PER_STEP = 20_000


class CohortExport:
    """Resumable workbook export to `folder`. File names combine each cohort's name and unique integer ID.

    `manifest` has one row per cohort: the `run` subfolder and `book` prefix of its files, its
    `row_count`, and the `error` that prevented its export, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_column: str,
        name_column: str,
        lists_per_step: int = LISTS_PER_STEP,
    ):
        self.spark = spark
        self.folder = folder
        self.lists_per_step = lists_per_step
        self.id_column = id_column
        self.name_column = name_column
        self.manifest = Table(spark, f"{folder}/_manifest")

    def write(
        self,
        cohorts: DataFrame,
        memberships: DataFrame,
        df: DataFrame,
        join_key: str,
        columns: Sequence[str],
    ) -> DataFrame:
        """Export pending cohorts, then read back and return the rows of all exported cohorts.

        `memberships` has one row per cohort ID and `join_key` value. `df` is joined to all cohorts
        once. Workbooks are then written and recorded in the manifest in steps, so a restart skips
        completed steps. A string that exceeds the cell length limit fails only the cohorts containing
        it: the others are written before `IncompleteExportError` is raised.
        """
        pending, pending_count = stage_with_count(
            self._pending(cohorts, memberships, df, join_key)
        )
        num_steps = max(1, math.ceil(pending_count / self.lists_per_step))
        step_expr = pmod(xxhash64(self.id_column), lit(num_steps)).alias("_step")
        pending_memberships = stage(
            join_lookup(
                memberships, pending.filter("error IS NULL"), self.id_column, "inner"
            )
        )
        cohort_rows = join_many_to_many(
            df, pending_memberships, join_key, "inner"
        ).select(*map(quoted, columns), col("book").alias(BOOK), step_expr)
        with Scratch(self.spark) as scratch:
            staged = scratch.stage(
                cohort_rows.hint("rebalance", "_step"), partition_by="_step"
            )
            for step in range(num_steps):
                self._write_step(
                    pending.filter(step_expr == step),
                    staged.filter(f"_step = {step}").drop("_step"),
                    columns,
                )

        run_names, failure_count = (
            self.manifest.read().selectExpr("collect_set(run)", "count(error)").first()
        )
        if failure_count:
            raise IncompleteExportError(
                f"{failure_count} lists were not written; see {self.manifest.path}"
            )
        paths = [f"{self.folder}/{run_name}" for run_name in run_names]
        return read_workbooks(self.spark, paths, cohort_rows.drop(BOOK, "_step").schema)

    def _pending(
        self, cohorts: DataFrame, memberships: DataFrame, df: DataFrame, join_key: str
    ) -> DataFrame:
        """Return the cohorts not yet exported, each with its `book` prefix and any validation `error`."""
        id_column = self.id_column
        if self.manifest.exists():
            cohorts = cohorts.join(
                self.manifest.read().filter("error IS NULL"), id_column, "left_anti"
            )
        ascii_only = not folders.supports_unicode_names(self.spark, self.folder)
        file_prefix = concat_ws(
            ".", safe_file_name(col(self.name_column), ascii_only), id_column
        )
        invalid_keys = df.filter(has_oversized_text(df)).select(join_key).distinct()
        invalid_cohorts = (
            join_lookup(memberships, invalid_keys, join_key, "left_semi")
            .select(id_column)
            .distinct()
        )
        errors = invalid_cohorts.withColumn(
            "error", lit("a text is too long for a cell")
        )
        return cohorts.select(
            id_column, self.name_column, file_prefix.alias("book")
        ).join(errors, id_column, "left")

    def _write_step(
        self, cohorts: DataFrame, cohort_rows: DataFrame, columns: Sequence[str]
    ) -> None:
        run_name = generate_run_name()
        folders.create_folder(self.spark, f"{self.folder}/{run_name}")
        workbooks = write_workbooks(
            cohort_rows, f"{self.folder}/{run_name}", order_by=columns
        )
        row_counts = workbooks.groupBy("book").agg(unit_total("row_count"))
        manifest_entries = join_totals(cohorts, [row_counts], "book").withColumn(
            "run", lit(run_name)
        )
        if self.manifest.exists():
            self.manifest.append(manifest_entries)
        else:
            # Deduplicate by cohort ID so that a successful export supersedes earlier failures.
            dedup_sql = f"SELECT max_by(struct(*), error IS NULL) AS best FROM changes GROUP BY {quoted(self.id_column)}"
            self.manifest.create_merging(
                manifest_entries, f"SELECT best.* FROM ({dedup_sql})"
            )


def export_listed_rows(
    df: DataFrame, join_key: str, cohorts_folder: str, folder: str
) -> DataFrame:
    """Export `df` by cohort and return the manifest. Each cohort is a file with one `join_key` value per line."""
    spark = df.sparkSession
    cohort_id = expr("xxhash64(file) AS _list_id")
    cohort_name = expr(
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS _list_name"
    )
    files = list_files(spark, cohorts_folder)
    cohorts = files.select(cohort_id, cohort_name)
    lines = read_files(files, partial(scan_lines, spark.read))
    key_expr = col("entry").try_cast(df.schema[join_key].dataType).alias(join_key)
    memberships = stage(list_entries(lines).select(cohort_id, key_expr).distinct())
    export = CohortExport(spark, folder, "_list_id", "_list_name")
    export.write(cohorts, memberships, df, join_key, df.columns)
    return export.manifest.read()
