"""Exports of query results. The queries return the contents of the exported files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, to_date, trim

from tablework.functions.dates import truncate_to_seconds
from tablework.functions.parsing import cast_if_matches
from tablework.operators.columns import fill_numeric_nulls, rename_columns
from tablework.operators.joins import enrich
from tablework.plans.retail import GOODS_COLUMNS, NOT_DELETED, ON_SALE
from tablework.sinks.delimited import export_csv, read_csv_export
from tablework.sinks.scripts import export_upsert_script, build_overwrite_clause
from tablework.sinks.tables import Table, create_work_table
from tablework.sinks.workbooks import export_workbooks, read_workbooks
from tablework.sources.databases import Database, FolderDatabase
from tablework.workspace import work_folder

RECRUITING_MERCHANTS_SQL = """
    SELECT merchant_id
    FROM (SELECT DISTINCT merchant_id FROM trades)
    JOIN (
        SELECT DISTINCT merchant_id FROM members
        WHERE client_info LIKE :pattern AND creation_time >= CAST(:since AS timestamp_ntz)
    ) USING (merchant_id)
"""


def export_query_csv(
    database: Database,
    sql: str,
    folder: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query with `:name` parameters, export the result as CSV and read it back."""
    result = database.query(sql, parameters)
    export_csv(result, folder)
    return read_csv_export(database.spark, folder, result.schema)


def write_by_shard(
    df: DataFrame,
    master: DataFrame,
    on: str,
    target: Table,
    where: str = "true",
    keep_unmatched: bool = True,
) -> DataFrame:
    """Enrich `df` with the `sharding_key` of master rows matching `where`, and write one partition per key.

    Rows without a sharding key go to the 'unrouted' partition.
    """
    routed = enrich(df, master, on, "sharding_key", where, keep_unmatched)
    target.replace_partitions(
        routed, "coalesce(string(sharding_key), 'unrouted')", covers=target.partitions()
    )
    return target.read()


def query_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trades with their merchant's name as lossless CSV."""
    tables = FolderDatabase(spark, data_dir)
    folder = work_folder(spark, "trades_csv")
    trades = tables["trades"].select(
        "trade_id", "trade_no", "merchant_id", "order_amount", "pay_time", "buyer_memo"
    )
    enriched = enrich(trades, tables["merchants"], "merchant_id", "merchant_name")
    result = enriched.select(
        "trade_id",
        "trade_no",
        "merchant_name",
        "order_amount",
        "pay_time",
        "buyer_memo",
    )
    export_csv(result, folder)
    return read_csv_export(spark, folder, result.schema)


def parameter_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export merchants that have trades and recently signed up a member on the iOS point-of-sale app."""
    parameters = {"pattern": "%iOS%Quillpos%", "since": "2018-05-27 00:00:00"}
    folder = work_folder(spark, "recruiting_merchants")
    return export_query_csv(
        FolderDatabase(spark, data_dir), RECRUITING_MERCHANTS_SQL, folder, parameters
    )


def query_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export non-deleted trades as workbooks. Rows whose memo exceeds the cell limit go to a reject table."""
    trades = FolderDatabase(spark, data_dir)["trades"].filter(NOT_DELETED)
    pay_time = truncate_to_seconds(col("pay_time")).alias("pay_time")
    result = trades.select(
        "trade_id", "trade_no", "channel", "order_amount", pay_time, "buyer_memo"
    )
    reject_table = create_work_table(spark, "oversized_trades")
    workbooks = export_workbooks(
        result, work_folder(spark, "trades_workbooks"), rejects=reject_table
    )
    return read_workbooks(spark, workbooks, result.schema)


def table_dump_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump products as multi-row upsert statements with escaped literals and timestamps truncated to seconds."""
    goods = FolderDatabase(spark, data_dir)["goods"].select(*GOODS_COLUMNS)
    goods = goods.withColumn("new_time", truncate_to_seconds(col("new_time")))
    folder = work_folder(spark, "goods_dump")
    exported = export_upsert_script(
        goods,
        folder,
        "goods",
        order_by="goods_id",
        on_duplicate=build_overwrite_clause(["new_time"]),
    )
    return exported.select("goods_id", "value_text", "statement_no")


def shard_routed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order line to its product's shard if the product is on sale, otherwise to 'unrouted'."""
    tables = FolderDatabase(spark, data_dir)
    lines = tables["trade_lines"].select(
        "line_id", "trade_id", "goods_id", "num", "line_fee"
    )
    sharded = write_by_shard(
        lines,
        tables["goods"],
        "goods_id",
        create_work_table(spark, "line_shards"),
        ON_SALE,
    )
    return sharded.withColumn("routed", isnotnull("sharding_key"))


def fill_and_retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast trade columns to match a target schema, and fill null amounts.

    The original list fee is kept in `list_fee_raw`, and non-integer codes are flagged in `cast_failed`.
    """
    trades = FolderDatabase(spark, data_dir)["trades"]
    selected = trades.select(
        "trade_id",
        "order_amount",
        "post_fee",
        "list_fee",
        "online_type",
        "buyer_memo",
        "pay_time",
    )
    renamed = rename_columns(
        selected,
        [
            "trade_id",
            "amount_cents",
            "postage",
            "list_fee",
            "online_code",
            "memo",
            "pay_day",
        ],
    )
    parsed_code = cast_if_matches(trim("online_code"), r"[+-]?\d{1,9}", "int")
    return fill_numeric_nulls(renamed, keep={"list_fee": "list_fee_raw"}).withColumns(
        {
            "amount_cents": expr("bigint(amount_cents * 100)"),
            "online_code": parsed_code,
            "pay_day": to_date("pay_day"),
            "cast_failed": isnotnull("online_code") & parsed_code.isNull(),
        }
    )
