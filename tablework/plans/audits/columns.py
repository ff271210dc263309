"""Column profiling and compatibility checks against a stricter target database."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from tablework.functions.names import column
from tablework.functions.text import fold_key, has_supplementary_char
from tablework.operators.columns import rename_columns, union_by_name
from tablework.operators.profile import (
    measure_declared_columns,
    stack_columns,
    profile_columns,
)
from tablework.plans.retail import BUSINESS_TABLES
from tablework.sinks.tables import create_work_table
from tablework.sinks.workbooks import export_workbooks
from tablework.sources.databases import FolderDatabase, Tables
from tablework.workspace import stage, work_folder

BUSINESS_KEYS = (
    "merchants.account_no",
    "guides.guide_no",
    "goods.article_no",
    "trades.trade_no",
)
TARGET_WIDTHS = {
    "merchants.merchant_name": 60,
    "members.nick": 30,
    "goods.goods_name": 100,
    "trades.buyer_memo": 255,
}
PROFILED_TABLES = ("members", "goods", "trades", "settlements")

# Maps the length report's columns to the Chinese headers its readers expect.
LENGTH_REPORT_HEADERS = {
    "table_name": "表名",
    "column_name": "字段名",
    "declared_bytes": "定义长度",
    "actual_bytes": "实际长度",
    "actual_chars": "实际字符数",
}


def export_length_report(
    tables: Tables, catalog_df: DataFrame, output_dir: str
) -> DataFrame:
    """Measure the columns in `catalog_df` (`table_name`, `column_name`, `declared_bytes`) and export a workbook."""
    report_df = stage(measure_declared_columns(tables, catalog_df))
    export_df = report_df.select(*LENGTH_REPORT_HEADERS).orderBy(
        "table_name", "column_name"
    )
    export_workbooks(
        rename_columns(export_df, list(LENGTH_REPORT_HEADERS.values())), output_dir
    )
    return report_df


def _stack_with_row_id(tables: Tables, column_paths: Iterable[str]) -> DataFrame:
    return stack_columns(
        tables, column_paths, lambda df: column(df.columns[0]).alias("row_id")
    )


def find_collation_conflicts(tables: Tables, column_paths: Iterable[str]) -> DataFrame:
    """Find duplicate values in each `table.column`, ignoring case and trailing spaces."""
    keys_df = _stack_with_row_id(tables, column_paths).withColumnRenamed(
        "column_path", "key_column"
    )
    return (
        keys_df.groupBy("key_column", fold_key(col("value")).alias("folded_key"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT value) AS spellings"),
            expr("min(row_id) AS first_id"),
        )
        .filter("row_count > 1")
    )


def unfit_values(tables: Tables, max_lengths: Mapping[str, int]) -> DataFrame:
    """Find values that exceed their `table.column`'s character limit or contain four-byte UTF-8 characters."""
    findings_df = union_by_name(
        _stack_with_row_id(tables, [path]).select(
            expr("column_path AS text_column"),
            "row_id",
            expr("length(value) AS char_count"),
            expr("octet_length(value) AS byte_count"),
            (length("value") > max_length).alias("too_long"),
            has_supplementary_char(col("value")).alias("has_wide_char"),
        )
        for path, max_length in max_lengths.items()
    )
    return findings_df.filter("too_long OR has_wide_char")


def column_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared length of every varchar column with its longest stored value."""
    lookups_df = FolderDatabase(spark, data_dir)["lookups"].filter("kind = 'varchar'")
    catalog_df = lookups_df.selectExpr(
        "code", "main_name AS table_name", "sub_name AS column_name", "declared_bytes"
    )
    tables = FolderDatabase(spark, data_dir, only=BUSINESS_TABLES)
    return export_length_report(
        tables, catalog_df, work_folder(spark, "column_lengths")
    )


def collation_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that would conflict in a target whose unique indexes ignore case and trailing spaces."""
    return find_collation_conflicts(FolderDatabase(spark, data_dir), BUSINESS_KEYS)


def column_fit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the values that a target with length limits and a three-byte character set would truncate or reject."""
    findings_df = unfit_values(FolderDatabase(spark, data_dir), TARGET_WIDTHS)
    return create_work_table(spark, "unfit_values").replace(findings_df)


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the main tables, to help choose keys."""
    tables = FolderDatabase(spark, data_dir)
    return union_by_name(
        profile_columns(tables[name], name) for name in PROFILED_TABLES
    )
