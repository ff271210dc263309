"""Extracts that filter and project a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablework.functions.dates import time_range_predicate
from tablework.operators.columns import set_constants
from tablework.operators.ordering import paginate
from tablework.plans.goods.prices import (
    PAGE_SIZE,
    PRICE_SORT_COLUMNS,
    get_lowest_prices,
)
from tablework.plans.reports.overview import REPORT_HEADERS
from tablework.plans.retail import (
    CHANNEL_PAID,
    CLOSING_DAY,
    COUNTS_AS_SOLD,
    NOT_DELETED,
    MONTH_START,
    ON_SALE,
    SETTLED,
)
from tablework.sources.databases import FolderDatabase


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's id, account, promotion code and name, aliased to the staff-facing report headers."""
    columns = ("merchant_id", "account_no", "promo_code", "merchant_name")
    return FolderDatabase(spark, data_dir)["merchants"].select(
        *(col(name).alias(REPORT_HEADERS[name]) for name in columns)
    )


def merchant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a merchant snapshot for archiving, dated `CLOSING_DAY` and with messaging keys set to null."""
    merchants = set_constants(
        FolderDatabase(spark, data_dir)["merchants"], {"msg_app_key": None}
    )
    return merchants.withColumn("snapshot_day", lit(CLOSING_DAY))


def withheld_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsettled profit entries excluded from merchant reports because they are hidden or self-purchases."""
    unsettled_filter = (
        f"kind = 'profit' AND {NOT_DELETED} AND amount > 0 AND NOT {SETTLED}"
    )
    withheld = FolderDatabase(spark, data_dir)["settlements"].filter(
        f"{unsettled_filter} AND (is_show != 1 OR is_self != 0)"
    )
    return withheld.select(
        "entry_id", "merchant_id", "state", "amount", "is_show", "is_self"
    )


def payments_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades paid in the reporting month. Midnight on `CLOSING_DAY` belongs to the next month."""
    paid_trades = FolderDatabase(spark, data_dir)["trades"].filter(
        time_range_predicate("pay_time", MONTH_START, CLOSING_DAY)
    )
    return paid_trades.select("trade_id", "merchant_id", "pay_time", "order_amount")


def paid_channel_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid store, mall and agency trades whose order type counts towards product sales."""
    eligible_trades = FolderDatabase(spark, data_dir)["trades"].filter(
        f"{COUNTS_AS_SOLD} AND {CHANNEL_PAID}"
    )
    return eligible_trades.select("trade_id", "channel", "order_type", "channel_status")


def anonymous_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid trades with a null `member_id`, which are missing from all member reports."""
    anonymous_trades = FolderDatabase(spark, data_dir)["trades"].filter(
        "pay_time IS NOT NULL AND member_id IS NULL"
    )
    return anonymous_trades.select(
        "trade_id", "merchant_id", "pay_time", "order_amount"
    )


def ios_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who signed up on an iOS device, matching `client_info` case-insensitively."""
    members = FolderDatabase(spark, data_dir)["members"]
    return members.filter(col("client_info").ilike("%ios%")).select(
        "member_id", "client_info", "creation_time"
    )


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products on sale, sorted by article number."""
    goods = FolderDatabase(spark, data_dir)["goods"].filter(ON_SALE)
    return goods.select(
        "article_no", "goods_id", "goods_name", "supplier_price"
    ).orderBy("article_no", "goods_id")


def cheapest_goods_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list page at offset 50, cheapest first, without writing out the full list."""
    return paginate(
        get_lowest_prices(FolderDatabase(spark, data_dir)["goods_skus"]),
        PRICE_SORT_COLUMNS,
        offset=50,
        limit=PAGE_SIZE,
    )


def distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product variants with duplicate rows removed."""
    return FolderDatabase(spark, data_dir)["goods_skus"].distinct()
