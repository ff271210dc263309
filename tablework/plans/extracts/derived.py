"""Extracts that compute row-level derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, to_date

from tablework.functions.dates import days_since, format_timestamp
from tablework.functions.measures import cast_decimal_clamped
from tablework.plans.retail import CLOSING_DAY, VALID_STATUS
from tablework.sources.databases import FolderDatabase


def refund_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each refund request's status code to a label, and classify the request as a return or money only."""
    return FolderDatabase(spark, data_dir)["refunds"].selectExpr(
        "refund_id",
        "CASE status WHEN 0 THEN 'open' WHEN 1 THEN 'confirmed' WHEN 2 THEN 'refused' ELSE 'unknown' END AS state",
        "CASE WHEN back_num > 0 THEN 'return' WHEN back_money > 0 THEN 'money only' END AS request_kind",
    )


def trade_list_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's pre-discount price (defaulting to the order amount) and total refunded to date."""
    trades = FolderDatabase(spark, data_dir)["trades"]
    return trades.selectExpr(
        "trade_id",
        "ifnull(list_fee, order_amount) AS list_fee",
        "ifnull(total_back_money, 0) AS refunded",
    )


def trade_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trade's amount plus postage minus refunds, and its vouchers as a negative amount."""
    trades = FolderDatabase(spark, data_dir)["trades"].filter(VALID_STATUS)
    return trades.selectExpr(
        "trade_id",
        "order_amount + ifnull(post_fee, 0) - ifnull(total_back_money, 0) AS takings",
        "-(ifnull(silver_credit, 0) + ifnull(red_credit, 0)) AS vouchers",
    )


def commission_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commission entry with its payable amount, rounded to cents (half away from zero)."""
    commissions = FolderDatabase(spark, data_dir)["settlements"].filter(
        "kind = 'commission'"
    )
    return commissions.select(
        "entry_id", "commission", F.round("commission", 2).alias("payable")
    )


def narrow_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each trade's amount to decimal(10,2), clamping and flagging out-of-range values."""
    clamped_amount = cast_decimal_clamped(col("order_amount"), 10, 2)
    trades = FolderDatabase(spark, data_dir)["trades"]
    return trades.select(
        "trade_id",
        clamped_amount.alias("narrow_amount"),
        (clamped_amount != col("order_amount")).alias("is_capped"),
    )


def guide_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guide's badge text (merchant id, staff number and name), or null if any part is missing."""
    guides = FolderDatabase(spark, data_dir)["guides"]
    return guides.selectExpr(
        "guide_id", "concat(merchant_id, '--', guide_no, '--', guide_name) AS badge"
    )


def goods_name_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each product's name in bytes and in characters."""
    goods = FolderDatabase(spark, data_dir)["goods"]
    return goods.selectExpr(
        "goods_id",
        "octet_length(goods_name) AS name_bytes",
        "length(goods_name) AS name_chars",
    )


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of calendar days between creation and payment for each paid trade."""
    paid_trades = FolderDatabase(spark, data_dir)["trades"].filter(
        "pay_time IS NOT NULL"
    )
    return paid_trades.selectExpr(
        "trade_id", "datediff(to_date(pay_time), to_date(creation_time)) AS days_to_pay"
    )


def member_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each member's sign-up to `CLOSING_DAY`."""
    members = FolderDatabase(spark, data_dir)["members"]
    return members.select(
        "member_id", days_since(CLOSING_DAY, "creation_time").alias("member_days")
    )


def licence_expiry_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each merchant's licence expiry time as a string for use in notices."""
    merchants = FolderDatabase(spark, data_dir)["merchants"]
    return merchants.select(
        "merchant_id",
        "account_no",
        format_timestamp(col("expired_time")).alias("expires_at"),
    )


def licence_reminder_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licence's reminder date (the day before expiry) and the first day after expiry."""
    licensed_merchants = FolderDatabase(spark, data_dir)["merchants"].filter(
        "expired_time IS NOT NULL"
    )
    expiry_date = to_date("expired_time")
    return licensed_merchants.select(
        "merchant_id",
        date_sub(expiry_date, 1).alias("remind_on"),
        date_add(expiry_date, 1).alias("closed_from"),
    )
