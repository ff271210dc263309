"""Extracts that join or union tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablework.functions.measures import money_total, row_count
from tablework.operators.columns import union_by_name
from tablework.operators.joins import (
    JoinStep,
    join_totals,
    enrich,
    join_chain,
    anti_join,
)
from tablework.plans.retail import GOODS_COLUMNS, VALID_SALE, STORE_ORDER
from tablework.plans.views.shops import get_area_names, get_category_labels
from tablework.sources.databases import FolderDatabase


def lines_with_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the product name and article number, dropping unmatched lines."""
    tables = FolderDatabase(spark, data_dir)
    lines = tables["trade_lines"].select("line_id", "goods_id", "num")
    attributes = ["goods_name", "article_no"]
    return enrich(
        lines,
        tables["goods"],
        "goods_id",
        attributes,
        keep_unmatched=False,
        row_id="line_id",
    )


def trades_with_guides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trades with the guide's staff number and name, keeping unmatched trades."""
    tables = FolderDatabase(spark, data_dir)
    trades = tables["trades"].select("trade_id", "guide_id")
    return enrich(
        trades,
        tables["guides"],
        "guide_id",
        ["guide_no", "guide_name"],
        row_id="trade_id",
    )


def goods_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows referencing each product in each related table. Counts are null if there are none."""
    tables = FolderDatabase(spark, data_dir)
    count_aliases = {
        "goods_skus": "variants",
        "goods_bak": "versions",
        "trade_lines": "order_lines",
    }
    counts = (
        tables[table].groupBy("goods_id").agg(row_count(alias))
        for table, alias in count_aliases.items()
    )
    steps = (JoinStep(df, "goods_id", "left") for df in counts)
    return join_chain(tables["goods"].select("goods_id"), steps, row_id="goods_id")


def refunds_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund requests that match an order line, with the line's product and the trade's merchant."""
    tables = FolderDatabase(spark, data_dir)
    steps = [
        JoinStep(
            tables["trades"].select("trade_id", "merchant_id"), "trade_id", "left"
        ),
        JoinStep(
            tables["trade_lines"].select("line_id", "goods_id"), "line_id", "inner"
        ),
        JoinStep(tables["goods"].select("goods_id", "goods_name"), "goods_id", "left"),
    ]
    joined = join_chain(
        tables["refunds"].select("refund_id", "trade_id", "line_id", "back_num"),
        steps,
        "refund_id",
    )
    return joined.select(
        "refund_id", "back_num", "merchant_id", "goods_id", "goods_name"
    )


def buying_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with at least one valid purchase."""
    tables = FolderDatabase(spark, data_dir)
    buyers = tables["trades"].filter(VALID_SALE).select("member_id").distinct()
    return (
        tables["members"]
        .select("member_id", "nick")
        .join(buyers, "member_id", "left_semi")
    )


def guides_without_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guides with no assigned members. Guides with a null `guide_no` cannot be matched and are excluded."""
    tables = FolderDatabase(spark, data_dir)
    assigned_members = tables["members"].filter("guide_no IS NOT NULL")
    return anti_join(
        tables["guides"].select("guide_id", "guide_no"),
        assigned_members,
        "guide_no",
        row_id="guide_id",
    )


def guide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every guide with the count and total amount of their paid store orders."""
    tables = FolderDatabase(spark, data_dir)
    orders = tables["trades"].filter(STORE_ORDER).groupBy("guide_id")
    orders = orders.agg(row_count("order_num"), money_total("amount", "order_amount"))
    return join_totals(
        tables["guides"].select("guide_id", "guide_name"), [orders], "guide_id"
    )


def merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each merchant's category label by composite key, with the number of lookup rows defining it."""
    tables = FolderDatabase(spark, data_dir)
    join_keys = ["item_type", "sub_type"]
    merchants = tables["merchants"].select("merchant_id", *join_keys)
    labels = get_category_labels(tables["lookups"])
    return enrich(
        merchants,
        labels,
        join_keys,
        ["category_label", "definitions"],
        row_id="merchant_id",
    )


def merchant_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each merchant's province, city and district. The address is null if any part is unknown."""
    tables = FolderDatabase(spark, data_dir)
    lookups = tables["lookups"]
    steps = (
        JoinStep(get_area_names(lookups, level), f"{level}_code", "left")
        for level in ("province", "city", "district")
    )
    address_expr = (
        "province_name || '--' || city_name || '--' || district_name AS address"
    )
    return join_chain(tables["merchants"], steps, "merchant_id").selectExpr(
        "merchant_id", address_expr
    )


def all_goods_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and backup product rows, tagging each with its source table."""
    tables = FolderDatabase(spark, data_dir)
    return union_by_name(
        tables[name].select(lit(name).alias("origin"), *GOODS_COLUMNS)
        for name in ("goods", "goods_bak")
    )


def known_article_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct current and historical article numbers of each product."""
    return (
        all_goods_rows(spark, data_dir)
        .select("goods_id", "article_no")
        .dropna()
        .distinct()
    )
