"""Copy a database and validate that a copy is complete and matches its source."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablework.operators.columns import set_constants, union_by_name
from tablework.operators.compare import (
    compute_checksums,
    compare_checksums,
    compare_counts,
    count_table_rows,
    diff_rows,
)
from tablework.operators.ordering import latest_per_key
from tablework.plans.retail import BUSINESS_TABLES, GOODS_COLUMNS
from tablework.sinks.delimited import export_csv
from tablework.sinks.scripts import export_repair_script
from tablework.sinks.tables import Batch
from tablework.sources.databases import Database, FolderDatabase, Tables
from tablework.workspace import stage, work_folder

logger = logging.getLogger(__name__)

SINGLE_SHOP_CONSTANTS = {
    "merchants": {"merchant_id": 1, "online_pay": 0, "msg_app_key": None},
    "guides": {"merchant_id": 1},
    "members": {"merchant_id": 1},
    "goods": {"supplier_id": 1},
}


def copy_database(
    source: Tables,
    target: FolderDatabase,
    overrides: Mapping[str, Mapping[str, object]],
) -> None:
    """Copy each table named in `overrides` in full, setting the given columns to constant values.

    All overrides are validated before anything is written. A table is published only if its row
    count matches the source, and a restart skips tables that are already published.
    """
    table_dfs = {
        name: set_constants(source[name], values) for name, values in overrides.items()
    }
    for name, df in table_dfs.items():
        table = target.table(name)
        batch = Batch("database copy", 0)
        if not table.has_taken(batch):
            table.replace(df, batch=batch, expected_rows=df.count())


def check_row_counts(
    databases: Mapping[str, Database], output_dir: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Compare the row counts of two databases, keyed by tag with the source first.

    Returns the report and exports it as CSV, sorted by table name and labelled with both tags.
    """
    if len(databases) != 2:
        raise ValueError("two databases with different tags are needed")
    excluded_tables = set(exclude)
    report_df = stage(
        compare_counts(
            *(
                count_table_rows(database, excluded_tables)
                for database in databases.values()
            )
        )
    )
    source_tag, target_tag = databases
    tagged_df = report_df.withColumns(
        {"source_tag": lit(source_tag), "target_tag": lit(target_tag)}
    )
    export_csv(tagged_df.orderBy("table_name"), output_dir)
    return report_df


def check_content(
    source_df: DataFrame,
    target_df: DataFrame,
    slice_by: Column,
    results_db: FolderDatabase,
) -> DataFrame:
    """Compare two copies of a table slice by slice, shuffling only counts and checksums.

    Writes `source_checksums`, `target_checksums` and the mismatched slices (`copy_again`) to `results_db`.
    """
    input_dfs = {"source_checksums": source_df, "target_checksums": target_df}
    report_df = compare_checksums(
        *(
            results_db.table(name).replace(compute_checksums(df, slice_by))
            for name, df in input_dfs.items()
        )
    )
    results_db.table("copy_again").replace(
        report_df.filter("verdict != 'ok'").select("slice", "verdict")
    )
    return report_df


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of every business table as a baseline for post-migration validation."""
    return count_table_rows(FolderDatabase(spark, data_dir, only=BUSINESS_TABLES))


def migration_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare products with their latest backup versions, and store those that need repair."""
    tables = FolderDatabase(spark, data_dir)
    backup_df = latest_per_key(tables["goods_bak"], "goods_id", "seq_no")
    diff_df = stage(
        diff_rows(
            tables["goods"],
            backup_df,
            "goods_id",
            GOODS_COLUMNS[1:],
            sides=("table", "backup"),
        )
    )
    results_db = FolderDatabase(spark, work_folder(spark, "goods_diff"))
    results_db.table("repairs").replace(diff_df.filter("verdict != 'same'"))
    counts_df = results_db.table("verdict_counts").replace(
        diff_df.groupBy("verdict").count()
    )
    logger.info("products by verdict: %s", dict(counts_df.collect()))
    return diff_df


def tenant_reset_and_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a single-shop database: reassign every row to shop 1 and clear payment settings and app keys."""
    shop_db = FolderDatabase(spark, work_folder(spark, "single_shop"))
    copy_database(FolderDatabase(spark, data_dir), shop_db, SINGLE_SHOP_CONSTANTS)

    def select_report_columns(
        table_name: str,
        row_id_expr: str,
        shop_id_col: str,
        name_col: str,
        *setting_cols: str,
    ) -> DataFrame:
        select_exprs = (
            f"'{table_name}' AS table_name",
            f"{row_id_expr} AS row_id",
            f"{shop_id_col} AS shop_id",
            f"{name_col} AS row_name",
        )
        return shop_db[table_name].selectExpr(
            *select_exprs, "delete_flag", *setting_cols
        )

    return union_by_name(
        [
            select_report_columns(
                "merchants",
                "bigint(NULL)",
                "merchant_id",
                "merchant_name",
                "online_pay",
                "msg_app_key",
            ),
            select_report_columns("guides", "guide_id", "merchant_id", "guide_name"),
            select_report_columns("members", "member_id", "merchant_id", "nick"),
            select_report_columns("goods", "goods_id", "supplier_id", "goods_name"),
        ]
    )


def migration_repair_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a SQL script that brings the migrated copy of the trades back in sync with the source."""
    tables = FolderDatabase(spark, data_dir)
    output_dir = work_folder(spark, "repair_script")
    return export_repair_script(
        tables["trades"], tables["trades_copy"], "trade_id", "trades_copy", output_dir
    )
