"""Streaming aggregations of orders, settlements and buyers. Each job checkpoints to its table's directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.dates import days_since
from tablework.functions.measures import money_total, row_count, build_sum_query
from tablework.operators.columns import empty_like
from tablework.plans.retail import (
    CLOSING_DAY,
    NOT_DELETED,
    NEVER_ORDERED_DAYS,
    UNSETTLED,
    PAYABLE,
    SETTLED,
    STORE_ORDER,
    VALID_STATUS,
)
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.streaming.feeds import Feed, start_append_stream, replay

PAYMENT_SCHEMA = """
    trade_id bigint, merchant_id bigint, order_status int, delete_flag int, pay_time timestamp_ntz,
    order_amount decimal(18,2), pay_money decimal(18,2), discount decimal(18,2)
"""
SETTLEMENT_SCHEMA = """
    entry_id bigint, kind string, merchant_id bigint, state int, amount decimal(18,2),
    is_show int, is_self int, delete_flag int, pay_time timestamp_ntz
"""
ORDER_SCHEMA = """
    trade_id bigint, member_id bigint, channel string, channel_status string,
    order_amount decimal(18,2), creation_time timestamp_ntz
"""

_HAS_MERCHANT_AND_PAY_TIME = "merchant_id IS NOT NULL AND pay_time IS NOT NULL"
_LATEST_PROFILES_SQL = """
    SELECT newest.* FROM (SELECT max_by(struct(*), order_num) AS newest FROM changes GROUP BY member_id)
"""


def start_daily_orders_stream(
    trade_feed: Feed, daily_table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate order metrics by merchant and payment date."""
    valid_amount_columns = ["order_amount", "pay_money", "discount"]
    paid_df = trade_feed.stream(PAYMENT_SCHEMA).filter(
        f"{NOT_DELETED} AND {_HAS_MERCHANT_AND_PAY_TIME}"
    )
    metrics_df = paid_df.selectExpr(
        "merchant_id",
        "to_date(pay_time) AS report_day",
        "1 AS order_num",
        f"int({VALID_STATUS}) AS valid_order_num",
        "order_amount AS order_total_amount",
        *(
            f"if({VALID_STATUS}, {name}, NULL) AS {name}"
            for name in valid_amount_columns
        ),
    )
    merge_sql = build_sum_query(
        ["merchant_id", "report_day"],
        ["order_num", "valid_order_num"],
        ["order_total_amount", *valid_amount_columns],
    )
    return start_append_stream(
        metrics_df,
        daily_table.create_merging(empty_like(metrics_df), merge_sql),
        trigger_interval,
    )


def start_settlement_totals_stream(
    settlement_feed: Feed, totals_table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate payable entries by `entry_id` and aggregate them by merchant, payment date and settlement kind."""
    payable_df = settlement_feed.stream(SETTLEMENT_SCHEMA).filter(
        f"{PAYABLE} AND {_HAS_MERCHANT_AND_PAY_TIME}"
    )
    entries_df = payable_df.dropDuplicates(["entry_id"]).selectExpr(
        "entry_id",
        "merchant_id",
        "to_date(pay_time) AS report_day",
        "kind",
        "1 AS entry_count",
        "amount AS total_amount",
        f"if({UNSETTLED}, amount, NULL) AS open_amount",
        f"if({SETTLED}, amount, NULL) AS settled_amount",
    )
    merge_sql = build_sum_query(
        ["merchant_id", "report_day", "kind"],
        ["entry_count"],
        ["total_amount", "open_amount", "settled_amount"],
    )
    return start_append_stream(
        entries_df,
        totals_table.create_merging(empty_like(entries_df), merge_sql),
        trigger_interval,
    )


def start_buyer_profiles_stream(
    trade_feed: Feed, profiles_table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track each buyer's order count, spend and latest order. Each micro-batch appends the updated profiles."""
    orders_df = trade_feed.stream(ORDER_SCHEMA).filter(
        f"{STORE_ORDER} AND member_id IS NOT NULL"
    )
    totals_df = orders_df.groupBy("member_id").agg(
        row_count("order_num"),
        money_total("spend", "order_amount"),
        expr("max(struct(creation_time, trade_id)) AS latest"),
    )
    updates_df = totals_df.selectExpr(
        "member_id",
        "order_num",
        "spend",
        "latest.trade_id AS last_trade_id",
        "latest.creation_time AS last_order_time",
    )
    return start_append_stream(
        updates_df,
        profiles_table.create_merging(empty_like(updates_df), _LATEST_PROFILES_SQL),
        trigger_interval,
        "update",
    )


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades into daily order metrics per merchant. Late-arriving orders count towards their payment date."""
    daily_table = create_work_table(spark, "daily_orders")
    start_daily_orders_stream(
        replay(FolderDatabase(spark, data_dir)["trades"], PAYMENT_SCHEMA), daily_table
    ).awaitTermination()
    return daily_table.read()


def stream_settlement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream settlements into daily totals per merchant and kind, handling duplicate and late-arriving entries."""
    totals_table = create_work_table(spark, "settlement_totals")
    feed = replay(FolderDatabase(spark, data_dir)["settlements"], SETTLEMENT_SCHEMA)
    start_settlement_totals_stream(feed, totals_table).awaitTermination()
    return totals_table.read()


def stream_member_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades into buyer RFM profiles. Days since the last order are computed at read time."""
    profiles_table = create_work_table(spark, "buyer_profiles")
    start_buyer_profiles_stream(
        replay(FolderDatabase(spark, data_dir)["trades"], ORDER_SCHEMA), profiles_table
    ).awaitTermination()
    recency_days = coalesce(
        days_since(CLOSING_DAY, "last_order_time"), lit(NEVER_ORDERED_DAYS)
    )
    return profiles_table.read().withColumn("no_order_days", recency_days)
