"""Product price jobs: lowest-SKU-price updates, update scripts, a paginated price list and price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablework.operators.merge import OUTCOME
from tablework.operators.ordering import with_offsets
from tablework.operators.periods import build_validity_periods
from tablework.plans.goods.master import create_working_copy
from tablework.sinks.copies import update_table
from tablework.sinks.scripts import export_script, build_update_statement
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage, work_folder

PRICE_SORT_COLUMNS = ["lowest_price", "goods_id"]
PAGE_SIZE = 1000


def get_lowest_prices(skus: DataFrame) -> DataFrame:
    """Return each product's `lowest_price` across its SKUs, or null if none has a price."""
    return (
        skus.filter("goods_id IS NOT NULL")
        .groupBy("goods_id")
        .agg(expr("min(retail_price) AS lowest_price"))
    )


def write_price_list(
    skus: DataFrame, price_list: Table, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write products in ascending order of lowest price, adding `row_offset` and `page_no`."""
    numbered = with_offsets(get_lowest_prices(skus), PRICE_SORT_COLUMNS)
    paginated = numbered.withColumn("page_no", expr(f"row_offset div {page_size} + 1"))
    return price_list.replace(paginated.orderBy("row_offset"))


def read_price_list_page(
    price_list: Table, offset: int, limit: int = PAGE_SIZE
) -> DataFrame:
    """Read one page of a saved price list, scanning only the files that contain it."""
    return (
        price_list.read()
        .filter(col("row_offset").between(offset, offset + limit - 1))
        .orderBy("row_offset")
    )


def lowest_price_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each product's price to its lowest SKU price. Products without a SKU price are unchanged."""
    tables = FolderDatabase(spark, data_dir)
    prices = get_lowest_prices(tables["goods_skus"]).withColumnRenamed(
        "lowest_price", "supplier_price"
    )
    updated = update_table(create_working_copy(tables["goods"]), prices, "goods_id")
    return updated.withColumn("matched", col(OUTCOME) == "updated").drop(OUTCOME)


def lowest_price_update_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lowest-price update as one statement per product, for databases without UPDATE joins."""
    prices = stage(
        get_lowest_prices(
            FolderDatabase(spark, data_dir)["goods_skus"].filter(
                "retail_price IS NOT NULL"
            )
        )
    )
    statements = prices.select(
        "*",
        build_update_statement(
            prices, "goods", "goods_id", {"supplier_price": "lowest_price"}
        ),
    )
    export_script(statements, work_folder(spark, "price_script"))
    return statements


def price_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price list in a deterministic global order to support offset/limit pagination."""
    return write_price_list(
        FolderDatabase(spark, data_dir)["goods_skus"],
        create_work_table(spark, "price_list"),
    )


def goods_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history table with validity ranges from backed-up product versions."""
    versions = (
        FolderDatabase(spark, data_dir)["goods_bak"]
        .select("goods_id", "seq_no", "supplier_price")
        .distinct()
    )
    periods = build_validity_periods(
        versions, "goods_id", "seq_no", "supplier_price"
    ).selectExpr(
        "goods_id",
        "int(period_no) AS period_no",
        "supplier_price",
        "valid_from AS from_seq",
        "valid_to AS to_seq",
        "version_count",
        "valid_to IS NULL AS is_current",
    )
    return create_work_table(spark, "price_history").replace(periods)
