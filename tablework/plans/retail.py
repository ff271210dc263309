"""Shared business rules, expressed as SQL predicates, and reporting dates."""

from datetime import date

# Reporting dates used by the queries. The underlying functions accept arbitrary dates.
MONTH_START = date(2018, 6, 1)
SALE_DAY = date(2018, 6, 18)
CLOSING_DAY = date(2018, 7, 1)

BUSINESS_TABLES = (
    "merchants",
    "guides",
    "members",
    "goods",
    "goods_skus",
    "goods_bak",
    "trades",
    "trade_lines",
    "refunds",
    "settlements",
)
# Product columns included in backups and supplier files.
GOODS_COLUMNS = ["goods_id", "goods_name", "article_no", "supplier_price", "new_time"]
GOODS_SCHEMA = "goods_id bigint, goods_name string, article_no string, supplier_price decimal(18,2), new_time timestamp_ntz"

NOT_DELETED = "delete_flag = 0"
ON_SALE = f"enabled = 1 AND {NOT_DELETED}"

# Trades. Statuses 1, 3 and 4 are paid, shipped and finished.
VALID_STATUS = "order_status IN (1, 3, 4)"
VALID_SALE = f"{NOT_DELETED} AND {VALID_STATUS} AND pay_time IS NOT NULL"
COUNTS_AS_SOLD = "order_type IN (2, 3, 4, 5, 7)"
_PAID_STATUSES = (
    "'WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED'"
)
CHANNEL_PAID = f"channel_status IN ({_PAID_STATUSES})"
STORE_ORDER = f"channel = 'store' AND {CHANNEL_PAID}"
# Closed trades were previously paid, so the ledgers record the payment and the refund as separate entries.
STORE_PAYMENT = (
    f"channel = 'store' AND channel_status IN ({_PAID_STATUSES}, 'TRADE_CLOSED')"
)
DIRECT_PAYMENT = (
    "channel = 'direct' AND direct_status BETWEEN 2 AND 9 AND pay_time IS NOT NULL"
)

CONFIRMED_REFUND = "status = 1"
REFUNDED_LINE = "refund_status = 'SUCCESS'"

# Settlements: the three kinds of merchant payables, and the states in which they are still outstanding.
PAYABLE = f"{NOT_DELETED} AND is_show = 1 AND (kind IN ('cost', 'subsidy') OR kind = 'profit' AND is_self = 0)"
UNSETTLED = "if(kind = 'cost', state IN (1, 3, 4), state IN (2, 4, 6, 7))"
SETTLED = "state = 5"

# Sentinel value for days since the last order when a member has no orders.
NEVER_ORDERED_DAYS = 9999
