"""Split uploaded SQL change scripts into statements and replay their price updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    regexp_extract,
    regexp_replace,
    trim,
)

from tablework.operators.joins import join_lookup
from tablework.operators.ordering import with_offsets
from tablework.plans.goods.master import create_working_copy
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.sources.files import list_files
from tablework.sources.text import read_lines, split_statements
from tablework.sources.uploads import Inbox
from tablework.workspace import stage, work_folder

PRICE_UPDATE_PATTERN = (
    r'\AUPDATE goods SET supplier_price=(\d{1,16}\.\d\d) WHERE goods_id="(\d+)";\z'
)


def read_uploaded_statements(uploads: DataFrame, terminator: str = ";") -> DataFrame:
    """Read the statements from all uploaded scripts, numbered within each `file_id`."""
    inbox = Inbox(uploads, work_folder(uploads.sparkSession, "inbox"), "sql")
    return split_statements(inbox.script_lines(), terminator).withColumnRenamed(
        "file", "file_id"
    )


def read_folder_statements(
    spark: SparkSession, folder: str, terminator: str = ";"
) -> DataFrame:
    """Read the statements from the scripts under `folder`, assigning `file_id` in path order."""
    statements = stage(split_statements(read_lines(spark, folder), terminator))
    return join_lookup(
        statements, with_offsets(list_files(spark, folder), ["file"], "file_id"), "file"
    )


def strip_comment_lines(statement: Column) -> Column:
    """Remove full-line `--` comments from the statement."""
    return regexp_replace(statement, r"(?md)^[^\S\n]*--.*", "")


def replay_price_updates(statements: DataFrame, master: Table, log: Table) -> DataFrame:
    """Apply the price updates in `statements` to `master`, with the same result as running them sequentially.

    Only the last update per product takes effect, so they are applied in a single join. Every statement is
    logged as 'applied', 'unmatched' or 'not understood'. Returns the table with each product's
    `update_count` and `last_file_id`.
    """
    normalized_sql = trim(
        regexp_replace(strip_comment_lines(col("statement_text")), r"\s+", " ")
    )
    parsed = statements.withColumns(
        {
            "price": regexp_extract(normalized_sql, PRICE_UPDATE_PATTERN, 1).try_cast(
                "decimal(18,2)"
            ),
            "goods_id": regexp_extract(
                normalized_sql, PRICE_UPDATE_PATTERN, 2
            ).try_cast("bigint"),
        }
    )
    parsed, goods = stage(parsed), master.read()

    joined = join_lookup(
        parsed, goods.selectExpr("goods_id", "true AS is_known"), "goods_id"
    )
    result_expr = "CASE WHEN goods_id IS NULL THEN 'not understood' WHEN is_known THEN 'applied' ELSE 'unmatched' END"
    log.replace(
        joined.selectExpr(
            "file_id", "statement_no", "statement_text", f"{result_expr} AS result"
        )
    )

    last_updates = parsed.groupBy("goods_id").agg(
        expr("max_by(price, struct(file_id, statement_no)) AS last_price"),
        expr("count(*) AS update_count"),
        expr("max(file_id) AS last_file_id"),
    )
    updated = goods.join(last_updates, "goods_id", "left").fillna(0, "update_count")
    updated = updated.withColumn(
        "supplier_price", coalesce("last_price", "supplier_price")
    )
    audit_columns = ["update_count", "last_file_id"]
    return master.replace(updated.select(*goods.columns, *audit_columns), audit_columns)


def script_statement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all uploaded scripts into statements, which may span multiple lines, and write them to a table."""
    statements = read_uploaded_statements(
        FolderDatabase(spark, data_dir)["upload_files"]
    )
    return create_work_table(spark, "statements").replace(statements)


def price_script_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploaded scripts' price updates against the product master. Other statements are only logged."""
    tables = FolderDatabase(spark, data_dir)
    log = create_work_table(spark, "replay_log")
    replayed = replay_price_updates(
        read_uploaded_statements(tables["upload_files"]),
        create_working_copy(tables["goods"]),
        log,
    )
    return replayed.select("goods_id", "supplier_price", "update_count", "last_file_id")
