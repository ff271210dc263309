"""Extracts that compute aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.dates import ONE_DAY, days_since, time_range_predicate
from tablework.functions.measures import money_total, row_count, unit_total
from tablework.operators.joins import join_totals
from tablework.operators.sql import run_sql
from tablework.plans.history.rollup import SETTLEMENT_FIGURES
from tablework.plans.retail import NOT_DELETED, PAYABLE, SALE_DAY, VALID_STATUS
from tablework.plans.views.trades import trade_listing, trade_net_fee
from tablework.sources.databases import FolderDatabase

DIRECT_EARNINGS_SQL = """
    SELECT merchant_id, listed_trades, finished_trades, earned
    FROM (SELECT merchant_id, count(*) AS listed_trades FROM trade_listing GROUP BY merchant_id) listed
    JOIN (
        SELECT merchant_id, count(*) AS finished_trades, sum(total_fee) AS earned
        FROM trade_net_fee GROUP BY merchant_id
    ) finished USING (merchant_id)
"""


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units and fees of all order lines per product."""
    lines = FolderDatabase(spark, data_dir)["trade_lines"]
    return lines.groupBy("goods_id").agg(
        unit_total("units", "num"), money_total("fees", "line_fee")
    )


def recruits_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-deleted members signed up by each merchant."""
    return (
        FolderDatabase(spark, data_dir)["members"]
        .filter(NOT_DELETED)
        .groupBy("merchant_id")
        .agg(row_count("members"))
    )


def lifetime_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's lifetime totals of the daily settlement metrics, which cover overlapping states."""
    payables = (
        FolderDatabase(spark, data_dir)["settlements"]
        .filter(PAYABLE)
        .groupBy("merchant_id")
    )
    return payables.agg(
        *(
            money_total(name, "amount", condition)
            for name, condition in SETTLEMENT_FIGURES.items()
        )
    )


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's non-deleted orders, and how many of them are paid, shipped or finished."""
    trades = FolderDatabase(spark, data_dir)["trades"].filter(NOT_DELETED)
    return trades.groupBy("merchant_id").agg(
        row_count("order_num"), row_count("valid_order_num", VALID_STATUS)
    )


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest variant price of each product."""
    variants = FolderDatabase(spark, data_dir)["goods_skus"].groupBy("goods_id")
    return variants.agg(
        F.min("retail_price").alias("lowest_price"),
        F.max("retail_price").alias("highest_price"),
    )


def trade_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count and the id and sync time high-water marks for the next incremental extraction."""
    trades = FolderDatabase(spark, data_dir)["trades"]
    return trades.selectExpr(
        "count(*) AS trade_count",
        "max(trade_id) AS last_trade_id",
        "max(sync_time) AS last_sync_time",
    )


def requested_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each direct trade with the count and total amount of its refund requests, regardless of status."""
    tables = FolderDatabase(spark, data_dir)
    direct_trades = (
        tables["trades"]
        .filter("channel = 'direct'")
        .select("trade_id", "trade_no", "order_amount")
    )
    refund_totals = (
        tables["refunds"]
        .groupBy("trade_id")
        .agg(row_count("requests"), money_total("requested", "back_money"))
    )
    return join_totals(direct_trades, [refund_totals], "trade_id")


def merchant_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each merchant's latest payment to `SALE_DAY`, using trades created on or before it."""
    tables = FolderDatabase(spark, data_dir)
    cutoff_filter = time_range_predicate("creation_time", end=SALE_DAY + ONE_DAY)
    recency = (
        tables["trades"]
        .filter(f"{NOT_DELETED} AND {cutoff_filter}")
        .groupBy("merchant_id")
    )
    recency = recency.agg(days_since(SALE_DAY, "max(pay_time)").alias("idle_days"))
    return (
        tables["merchants"]
        .filter(cutoff_filter)
        .select("merchant_id")
        .join(recency, "merchant_id", "left")
    )


def direct_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query two reporting views for each merchant's listed and finished direct trade counts and earnings."""
    views = {
        view.__name__: view(spark, data_dir) for view in (trade_listing, trade_net_fee)
    }
    return run_sql(spark, DIRECT_EARNINGS_SQL, views)
