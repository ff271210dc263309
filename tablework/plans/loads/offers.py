"""Load supplier price files into the product master in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from tablework.functions.parsing import cast_if_matches
from tablework.operators.columns import union_by_name
from tablework.operators.records import RAGGED, file_headers, in_slot, under_headers
from tablework.plans.goods.master import create_working_copy
from tablework.sinks.copies import copy_into
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.sources.uploads import Inbox
from tablework.workspace import stage, work_folder

OFFER_COLUMNS = ["goods_id", "supplier_price"]


def upsert_price_offers(
    records: DataFrame, master: Table, quarantine: Table
) -> DataFrame:
    """Upsert each product's latest offered price and its `file_id`, ordering offers by file, then position.

    A file is accepted if its header contains `goods_id` and `supplier_price` exactly once each.
    Extra columns are ignored.
    """
    records = stage(records)
    is_valid_header = " AND ".join(
        f"size(filter(header, name -> name = '{name}')) = 1" for name in OFFER_COLUMNS
    )
    header_error = expr(
        f"coalesce(problem, if({is_valid_header}, NULL, 'the header must name goods_id and supplier_price once'))"
    )
    headers = stage(file_headers(records).withColumn("problem", header_error))

    offers = under_headers(
        records, headers.filter("problem IS NULL"), OFFER_COLUMNS
    ).withColumns(
        {
            "goods_id": cast_if_matches(in_slot(0), r"\d+", "bigint"),
            "supplier_price": cast_if_matches(
                in_slot(1), r"\d{1,16}(\.\d{1,2})?", "decimal(18,2)"
            ),
        }
    )
    row_error = when(col("is_ragged"), RAGGED).when(
        isnull("goods_id"), "no valid goods_id"
    )
    offers = offers.withColumn(
        "problem", row_error.when(isnull("supplier_price"), "no valid supplier_price")
    )

    rejected = union_by_name(
        [
            offers.select("file", "position", "problem", "fields"),
            headers.select("file", "problem"),
        ]
    )
    quarantine.replace(
        rejected.filter("problem IS NOT NULL").withColumnRenamed("problem", "reason")
    )
    valid_offers = offers.filter("problem IS NULL").selectExpr(
        "goods_id", "supplier_price", "file AS file_id", "position"
    )
    return copy_into(
        master,
        valid_offers,
        "goods_id",
        ["supplier_price", "file_id"],
        order_by=["file_id", "position"],
    )


def csv_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the CSV uploads, and upsert the latest price per product into the master."""
    tables = FolderDatabase(spark, data_dir)
    inbox = Inbox(tables["upload_files"], work_folder(spark, "inbox"), "csv")
    master = create_working_copy(
        tables["goods"].selectExpr(
            "goods_id", "goods_name", "supplier_price", "bigint(NULL) AS file_id"
        )
    )
    return upsert_price_offers(
        inbox.csv_records(), master, create_work_table(spark, "rejected_offers")
    )
