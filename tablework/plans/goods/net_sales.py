"""Net sales (units sold minus units returned) per product, and jobs that write them to the product master."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from tablework.functions.dates import time_range_predicate
from tablework.functions.measures import unit_total
from tablework.operators.joins import join_lookup
from tablework.operators.merge import OUTCOME
from tablework.plans.goods.master import create_working_copy
from tablework.plans.retail import COUNTS_AS_SOLD
from tablework.sinks.copies import copy_into, update_table
from tablework.sinks.scripts import export_upsert_script
from tablework.sources.databases import FolderDatabase, Tables
from tablework.workspace import stage, work_folder

# Defaults for the master's required columns when inserting a product that only has sales data.
PLACEHOLDER_TIME = datetime(1991, 1, 1)
PLACEHOLDERS = {
    "category_id": 0,
    "supplier_id": 0,
    "type_id": 0,
    "brand_id": 0,
    "goods_name": "",
    "new_time": PLACEHOLDER_TIME,
    "carriage_time": PLACEHOLDER_TIME,
    "article_no": "",
}
_SCRIPT_LITERALS = {0: "0", "": '""', PLACEHOLDER_TIME: f'"{PLACEHOLDER_TIME.date()}"'}


def net_units(
    tables: Tables,
    start: date | None = None,
    end: date | None = None,
    period: Column | None = None,
) -> DataFrame:
    """Return `sold_units`, `returned_units` and `net_units` per product for trades created in [`start`, `end`).

    `period` is an optional extra grouping expression over the trade columns. Returns are pre-aggregated
    per trade line so that a line with multiple returns does not fan out in the join and inflate sales.
    """
    period_columns = [] if period is None else [period]
    in_range = time_range_predicate("creation_time", start, end)
    trades = (
        tables["trades"]
        .filter(f"{COUNTS_AS_SOLD} AND {in_range}")
        .select("trade_id", *period_columns)
    )
    lines = (
        tables["trade_lines"]
        .filter("goods_id IS NOT NULL")
        .select("line_id", "trade_id", "goods_id", "num")
    )
    returns = tables["refunds"].groupBy("line_id").agg(unit_total("back_num"))
    sold_lines = join_lookup(lines, trades, "trade_id", "inner").join(
        returns, "line_id", "left"
    )
    totals = sold_lines.groupBy("goods_id", *trades.columns[1:]).agg(
        unit_total("sold_units", "num"), unit_total("returned_units", "back_num")
    )
    return totals.withColumn("net_units", expr("sold_units - returned_units"))


def sales_counters(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return net units per product, aliased to the product master's `real_sales_num` column."""
    return net_units(tables, start, end).selectExpr(
        "goods_id", "net_units AS real_sales_num"
    )


def rank_top_goods(tables: Tables, places: int = 10) -> DataFrame:
    """Return the top `places` products per week and category by net units, breaking ties by lowest ID.

    Spark limits each task to its top `places` rows per group before the shuffle for the ranking window.
    """
    week = expr("trunc(to_date(creation_time), 'week') AS week_start")
    weekly_sales = net_units(tables, period=week).filter("week_start IS NOT NULL")
    with_category = weekly_sales.join(
        tables["goods"].select("goods_id", "category_id"), "goods_id"
    )
    rank_window = Window.partitionBy("week_start", "category_id").orderBy(
        desc("net_units"), "goods_id"
    )
    ranked = with_category.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return ranked.select(
        "week_start",
        "goods_id",
        "category_id",
        "place",
        "sold_units",
        "returned_units",
        "net_units",
    )


def net_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product master's sales counter. Products without sales keep their old value."""
    tables = FolderDatabase(spark, data_dir)
    updated = update_table(
        create_working_copy(tables["goods"]), sales_counters(tables), "goods_id"
    )
    return updated.withColumn("refreshed", col(OUTCOME) == "updated").drop(OUTCOME)


def upsert_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales counter. Products missing from the master are inserted with placeholder values."""
    tables = FolderDatabase(spark, data_dir)
    target = create_working_copy(tables["goods"])
    return copy_into(
        target,
        sales_counters(tables),
        "goods_id",
        update_columns="real_sales_num",
        defaults=PLACEHOLDERS,
    )


def net_sales_upsert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales counters as a bulk upsert script, including the sharding key for proxy routing."""
    tables = FolderDatabase(spark, data_dir)
    counters = stage(
        sales_counters(tables).join(
            tables["goods"].select("goods_id", "sharding_key"), "goods_id"
        )
    )
    exported = export_upsert_script(
        counters,
        work_folder(spark, "net_sales_script"),
        table="goods",
        order_by="goods_id",
        on_duplicate="real_sales_num = VALUES(real_sales_num)",
        placeholders={
            name: _SCRIPT_LITERALS[value] for name, value in PLACEHOLDERS.items()
        },
    )
    return exported.withColumnRenamed("real_sales_num", "net_units")


def weekly_top_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and week, by units net of returns."""
    return rank_top_goods(FolderDatabase(spark, data_dir))
