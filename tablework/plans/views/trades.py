"""Views of direct trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tablework.functions.measures import money_total, cast_decimal_clamped
from tablework.operators.joins import join_totals
from tablework.operators.sql import register_view
from tablework.plans.retail import CONFIRMED_REFUND
from tablework.sources.databases import FolderDatabase


def list_direct_trades(trades: DataFrame) -> DataFrame:
    """Return direct trades with defaults filled in, excluding unpaid points trades."""
    visibility_predicate = (
        "coalesce(is_points_trade, 0) = 0 OR is_points_trade > 0 AND direct_status != 1"
    )
    return trades.filter(f"channel = 'direct' AND ({visibility_predicate})").selectExpr(
        "trade_id",
        "'1' AS trade_type",
        "trade_no",
        "merchant_id",
        "member_id",
        "guide_id",
        "direct_status",
        "creation_time",
        "pay_time",
        "end_time",
        "order_amount",
        "coalesce(total_back_money, 0) AS refund_fee",
        "post_fee",
        "coalesce(list_fee, order_amount) AS list_fee",
        "discount",
        "buyer_memo",
        "online_type",
        "0 AS commission_freeze_day",
        "coalesce(is_points_trade, 0) AS is_points_trade",
    )


def compute_net_fees(trades: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute order amount plus postage minus confirmed refunds for finished direct trades of online type 0.

    A refund with a null amount is ignored, including its postage.
    """
    finished_trades = trades.filter(
        "channel = 'direct' AND direct_status = 6 AND online_type = '0'"
    )
    refunds_by_trade = refunds.filter(CONFIRMED_REFUND).groupBy("trade_id")
    refund_totals = refunds_by_trade.agg(
        money_total("refunded", "back_money + coalesce(back_post_fee, 0)")
    )
    return join_totals(finished_trades, [refund_totals], "trade_id").select(
        "trade_id",
        "merchant_id",
        "member_id",
        "trade_no",
        cast_decimal_clamped(
            expr("order_amount + coalesce(post_fee, 0) - refunded"), 10, 2
        ).alias("total_fee"),
        "pay_time",
        "end_time",
        lit("1").alias("trade_type"),
    )


def trade_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of direct trades with defaults filled in, excluding unpaid points trades."""
    return register_view(
        list_direct_trades(FolderDatabase(spark, data_dir)["trades"]), "trade_listing"
    )


def trade_net_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each finished direct trade's amount, net of confirmed refunds."""
    tables = FolderDatabase(spark, data_dir)
    return register_view(
        compute_net_fees(tables["trades"], tables["refunds"]), "trade_net_fee"
    )
