"""Ledgers that union transactions from several tables, and the statements derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablework.functions.dates import format_timestamp
from tablework.functions.measures import MONEY_TOTAL_TYPE, money_total
from tablework.operators.calendar import running_balance
from tablework.operators.columns import union_by_name
from tablework.operators.joins import join_lookup
from tablework.operators.sql import register_view
from tablework.plans.retail import (
    CONFIRMED_REFUND,
    DIRECT_PAYMENT,
    REFUNDED_LINE,
    STORE_PAYMENT,
)
from tablework.sinks.tables import create_work_table
from tablework.sources.databases import FolderDatabase, Tables

# Chinese ledger labels for "order paid" and "order refunded".
PAID_REASON = "订单成交"
REFUNDED_REASON = "订单退款"


def build_commission_ledger(tables: Tables) -> DataFrame:
    """Build a signed ledger of guides' commission per store trade, reversals per refunded line, and income.

    Commission is summed at four decimal places and rounded to cents once per trade or line.
    """
    trades = tables["trades"]
    settlements = tables["settlements"]
    commission_entries = settlements.filter("kind = 'commission' AND entry_type != 3")
    commission_total = money_total("commission")

    earnings = trades.filter(STORE_PAYMENT).join(
        commission_entries.groupBy("trade_id").agg(commission_total), "trade_id"
    )
    earnings = earnings.selectExpr(
        "'1' AS order_type",
        "0 AS entry_type",
        "trade_id",
        "bigint(NULL) AS line_id",
        "guide_id",
        "0L AS refund_id",
        "pay_time AS created",
        "int(channel_status = 'TRADE_FINISHED') AS commission_status",
        "commission AS amount",
    )
    refunded_lines = (
        tables["trade_lines"]
        .filter(REFUNDED_LINE)
        .select("line_id", "trade_id", "refund_time")
    )
    line_commissions = refunded_lines.join(
        commission_entries.groupBy("line_id").agg(commission_total), "line_id"
    )
    trade_guides = trades.select("trade_id", "guide_id")
    reversals = join_lookup(
        line_commissions,
        trade_guides,
        "trade_id",
        profile=refunded_lines,
        row_id="line_id",
    ).selectExpr(
        "'1' AS order_type",
        "1 AS entry_type",
        "trade_id",
        "line_id",
        "guide_id",
        "0L AS refund_id",
        "refund_time AS created",
        "0 AS commission_status",
        "-commission AS amount",
    )
    income = settlements.filter("kind = 'income'").selectExpr(
        "'2' AS order_type",
        "entry_type",
        "trade_id",
        "line_id",
        "guide_id",
        "refund_id",
        "pay_time AS created",
        "state AS commission_status",
        f"CAST(amount AS {MONEY_TOTAL_TYPE}) AS amount",
    )
    return union_by_name([earnings, reversals, income])


def _build_refund_entries(tables: Tables, trades: DataFrame) -> DataFrame:
    """Join confirmed refunds and refunded lines to their trades. A line's postage is refunded only before shipping."""
    direct_refunds = tables["refunds"].filter(CONFIRMED_REFUND)
    direct_refunds = direct_refunds.selectExpr(
        "'1' AS order_type",
        "refund_id AS payback_id",
        "trade_id",
        "trade_no",
        "back_money AS trade_fee",
        "back_post_fee",
        "confirm_time AS booked_at",
    )
    store_refunds = tables["trade_lines"].filter(REFUNDED_LINE)
    store_refunds = store_refunds.selectExpr(
        "'2' AS order_type",
        "line_id AS payback_id",
        "trade_id",
        "line_fee AS trade_fee",
        "line_status IN ('WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED') AS shipped",
        "refund_time AS booked_at",
    )
    trade_headers = trades.selectExpr(
        "trade_id",
        "struct(trade_id, trade_no, merchant_id, guide_id, post_fee, channel) AS trade",
    )
    return join_lookup(
        union_by_name([direct_refunds, store_refunds]),
        trade_headers,
        "trade_id",
        row_id=["order_type", "payback_id"],
    ).selectExpr(
        "order_type",
        "'2' AS trade_type",
        f"'{REFUNDED_REASON}' AS reason",
        "trade.trade_id",
        "if(order_type = '1', trade_no, trade.trade_no) AS trade_no",
        "trade.merchant_id",
        "trade.guide_id",
        "trade_fee",
        "CASE WHEN order_type = '1' THEN back_post_fee WHEN shipped THEN 0 ELSE trade.post_fee END AS post_fee",
        "booked_at",
        "trade.channel",
    )


def build_payment_ledger(tables: Tables) -> DataFrame:
    """Union payments (`trade_type` '1') and refunds ('2') for the direct (`order_type` '1') and store channels.

    Refund amounts are not negated.
    """
    trades = tables["trades"]
    payments = trades.filter(f"{DIRECT_PAYMENT} OR {STORE_PAYMENT}").selectExpr(
        "if(channel = 'direct', '1', '2') AS order_type",
        "'1' AS trade_type",
        f"'{PAID_REASON}' AS reason",
        "trade_id",
        "trade_no",
        "merchant_id",
        "guide_id",
        "order_amount AS trade_fee",
        "post_fee",
        "pay_time AS booked_at",
        "channel",
    )
    return union_by_name([payments, _build_refund_entries(tables, trades)])


def build_monthly_statements(ledger: DataFrame) -> DataFrame:
    """Aggregate the commission ledger by guide and month, with a running balance."""
    valid_entries = ledger.dropna(subset=["guide_id", "created"])
    monthly_totals = valid_entries.groupBy(
        "guide_id", expr("trunc(to_date(created), 'month') AS book_month")
    ).agg(
        money_total("earned", "amount", where="order_type = '1' AND entry_type = 0"),
        money_total("reversed", "-amount", where="order_type = '1' AND entry_type = 1"),
        money_total("direct", "amount", where="order_type = '2'"),
        money_total("net", "amount"),
    )
    return monthly_totals.withColumn(
        "balance", running_balance("net", "guide_id", "book_month")
    )


def compute_cash_balances(ledger: DataFrame) -> DataFrame:
    """Aggregate the payment ledger by merchant and day, with a running balance."""
    valid_entries = ledger.filter(
        "channel IN ('direct', 'store') AND merchant_id IS NOT NULL AND booked_at IS NOT NULL"
    )
    daily_totals = valid_entries.groupBy(
        "merchant_id", expr("to_date(booked_at) AS book_day")
    ).agg(
        money_total("paid", "trade_fee", where="trade_type = '1'"),
        money_total("refunded", "trade_fee", where="trade_type = '2'"),
    )
    return daily_totals.withColumn(
        "balance", running_balance("paid - refunded", "merchant_id", "book_day")
    )


def commission_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of guides' earned commission, refund reversals and direct income."""
    return register_view(
        build_commission_ledger(FolderDatabase(spark, data_dir)), "commission_ledger"
    )


def payment_refund_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of payments and refunds for the direct and store channels."""
    entries = build_payment_ledger(FolderDatabase(spark, data_dir)).drop("channel")
    return register_view(
        entries.withColumn("booked_at", format_timestamp(col("booked_at"))),
        "payment_refund_ledger",
    )


def guide_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each guide's monthly commission statement to a table partitioned by month."""
    statements = build_monthly_statements(
        build_commission_ledger(FolderDatabase(spark, data_dir))
    )
    table = create_work_table(spark, "guide_statements")
    table.replace_partitions(statements, "book_month")
    return table.read()


def merchant_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payments and refunds per merchant, with a running balance."""
    return compute_cash_balances(build_payment_ledger(FolderDatabase(spark, data_dir)))
