"""Order workbooks and sales summaries for cohorts (named lists of merchant accounts)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablework.functions.dates import truncate_to_seconds
from tablework.functions.measures import money_total, row_count, unit_total
from tablework.operators.joins import join_totals, join_lookup, join_many_to_many
from tablework.plans.retail import VALID_SALE
from tablework.sinks.cohorts import CohortExport
from tablework.sinks.delimited import export_csv, read_csv_export
from tablework.sources.databases import FolderDatabase, Tables
from tablework.sources.uploads import Inbox
from tablework.workspace import stage, work_folder


def load_uploaded_cohorts(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the cohorts (`file_id`, `list_name`) and their entries (`file_id`, `account_no`, `merchant_id`).

    Each entry has one row per matching merchant, or a single row with a null `merchant_id` if unmatched.
    """
    uploads = tables["upload_files"]
    inbox = Inbox(uploads, work_folder(uploads.sparkSession, "inbox"), "ids")
    entries = inbox.list_entries().toDF("file_id", "account_no")
    matched = join_many_to_many(
        entries, tables["merchants"].select("account_no", "merchant_id"), "account_no"
    )
    return uploads.filter("file_type = 'ids'").selectExpr(
        "file_id", "file_name AS list_name"
    ), stage(matched)


def _aggregate_cohort_sales(
    cohort_merchants: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute the order count, sales amount and distinct buyer count per cohort.

    A merchant with many buyers may belong to many cohorts. To limit join fan-out, each cohort reuses its
    largest merchant's buyer count, and only the other merchants' buyers are joined and deduplicated.
    """
    merchant_ids = cohort_merchants.select("merchant_id").distinct()
    sales = trades.filter(VALID_SALE).select("merchant_id", "member_id", "order_amount")
    buyer_sales = join_lookup(sales, merchant_ids, "merchant_id", "left_semi").groupBy(
        "merchant_id", "member_id"
    )
    buyer_sales = stage(
        buyer_sales.agg(row_count("order_count"), money_total("amount", "order_amount"))
    )
    total_exprs = [unit_total("order_count"), money_total("amount")]

    per_merchant = buyer_sales.groupBy("merchant_id").agg(
        *total_exprs, expr("count(member_id) AS buyers")
    )
    per_cohort = join_lookup(
        cohort_merchants, per_merchant, "merchant_id", "inner"
    ).groupBy("file_id")
    per_cohort = stage(
        per_cohort.agg(
            *total_exprs,
            expr("max(buyers) AS buyers"),
            expr("max_by(merchant_id, buyers) AS largest")
        )
    )

    buyers = buyer_sales.select("merchant_id", "member_id").filter(
        "member_id IS NOT NULL"
    )
    with_largest = join_lookup(
        cohort_merchants, per_cohort.select("file_id", "largest"), "file_id", "inner"
    )
    candidates = join_many_to_many(
        buyers, with_largest.filter("merchant_id != largest"), "merchant_id", "inner"
    )
    candidates = candidates.select("file_id", "largest", "member_id").distinct()
    additional_buyers = candidates.join(
        buyers.toDF("largest", "member_id"), ["largest", "member_id"], "left_anti"
    )
    cohort_totals = join_totals(
        per_cohort,
        [additional_buyers.groupBy("file_id").agg(row_count("further"))],
        "file_id",
    )
    return cohort_totals.selectExpr(
        "file_id", "order_count", "amount", "buyers + further AS buyers"
    )


def summarise_cohorts(
    cohorts: DataFrame, entries: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each cohort's account match counts, order count, sales amount and distinct buyer count."""
    coverage = entries.groupBy("file_id").agg(
        expr("count(DISTINCT account_no) AS entry_count"),
        row_count("unknown_entries", "merchant_id IS NULL"),
        expr("count(merchant_id) AS merchant_count"),
    )
    sales = _aggregate_cohort_sales(
        entries.select("file_id", "merchant_id").dropna(), trades
    )
    return join_totals(cohorts, [coverage, sales], "file_id")


def cohort_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export coverage, orders, revenue and buyers for each uploaded cohort as CSV."""
    tables = FolderDatabase(spark, data_dir)
    folder = work_folder(spark, "list_summary")
    summary = summarise_cohorts(*load_uploaded_cohorts(tables), tables["trades"])
    export_csv(summary, folder)
    return read_csv_export(spark, folder, summary.schema)


def cohort_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders of each uploaded cohort's merchants to workbooks named after the cohort."""
    tables = FolderDatabase(spark, data_dir)
    cohorts, entries = load_uploaded_cohorts(tables)
    pay_time = truncate_to_seconds(col("pay_time")).alias("pay_time")
    trades = tables["trades"].select(
        "merchant_id", "trade_id", "trade_no", "order_amount", pay_time
    )
    columns = [
        "file_id",
        "trade_id",
        "list_name",
        "account_no",
        "trade_no",
        "order_amount",
        "pay_time",
    ]
    export = CohortExport(
        spark,
        work_folder(spark, "list_workbooks"),
        id_column="file_id",
        name_column="list_name",
    )
    return export.write(cohorts, entries, trades, "merchant_id", columns)
