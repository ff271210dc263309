"""Tests for the reporting views, using small inputs with manually computed expected results."""

from datetime import date

import pytest

from tablework.plans.views.ledgers import (
    compute_cash_balances,
    build_commission_ledger,
    build_monthly_statements,
    build_payment_ledger,
)
from tablework.plans.views.members import prefer_app_accounts, compute_rfm
from tablework.plans.views.shops import score_shops
from tablework.plans.views.trades import list_direct_trades, compute_net_fees
from tests.support import assert_rows_equal, normalize_rows

FINISHED = "TRADE_FINISHED"
CLOSED = "TRADE_CLOSED"
UNSENT = "WAIT_SELLER_SEND_GOODS"


def test_list_direct_trades_excludes_unpaid_points_trades_and_fills_defaults(shop):
    trades = [
        "trade_id channel is_points_trade direct_status order_amount list_fee total_back_money",
        (1, "direct", None, 1, 5, None, None),
        (2, "direct", 2, 6, 5, 9, 1),
        (3, "direct", 0, None, None, None, None),
        (4, "direct", 2, 1, 5, 9, 1),
        (5, "direct", 2, None, 5, 9, 1),
        (6, "direct", -1, 6, 5, 9, 1),
        (7, "Direct", 0, 6, 5, 9, 1),
    ]
    actual = normalize_rows(
        list_direct_trades(shop(trades=trades)["trades"]),
        "trade_id",
        "is_points_trade",
        "list_fee",
        "refund_fee",
    )
    assert_rows_equal(actual, [(1, 0, 5, 0), (2, 2, 9, 1), (3, 0, None, 0)])


def test_net_fee_subtracts_confirmed_refunds_and_is_capped(shop):
    amounts = [(1, 100, 8), (2, 1, None), (3, None, 8), (4, 200_000_000, 0)]
    tables = shop(
        trades=[
            "trade_id order_amount post_fee channel direct_status online_type",
            *((*row, "direct", 6, "0") for row in amounts),
            (5, 1, 1, "direct", 5, "0"),
            (6, 1, 1, "direct", 6, "0 "),
        ],
        refunds=[
            "trade_id status back_money back_post_fee",
            (1, 1, 10, 2),
            (1, 1, None, 50),
            (1, 2, 70, 0),
            (2, 1, 3, None),
        ],
    )
    fees = normalize_rows(
        compute_net_fees(tables["trades"], tables["refunds"]), "trade_id", "total_fee"
    )
    assert_rows_equal(fees, [(1, 96), (2, -2), (3, None), (4, 99_999_999.99)])


@pytest.mark.parametrize(
    ("app_phones", "kept"),
    [([], [1, 2, 3, 4]), (["555", "555"], [2, 3, 10, 11]), (["555", None], [10, 11])],
)
def test_non_app_accounts_are_filtered_by_null_aware_anti_join_on_phone(
    shop, app_phones, kept
):
    non_app_accounts = [
        (1, 0, "555"),
        (2, 0, "555 "),
        (3, 0, ""),
        (4, 0, None),
        (5, -1, "777"),
        (6, None, "888"),
    ]
    members = [
        "member_id app_shop_no phone",
        *non_app_accounts,
        *((10 + n, 3, phone) for n, phone in enumerate(app_phones)),
    ]
    assert (
        sorted(
            row.member_id
            for row in prefer_app_accounts(shop(members=members)["members"]).collect()
        )
        == kept
    )


def test_rfm_has_one_row_per_member_and_guide_and_counts_only_paid_store_orders(shop):
    tables = shop(
        members=["member_id guide_no", (1, "g1"), (2, "G1"), (3, None)],
        guides=["guide_id guide_no", (7, "g1"), (8, "g1"), (9, None)],
        trades=[
            "member_id channel channel_status order_amount creation_time",
            (1, "store", FINISHED, 4, "2018-06-29 23:59:59"),
            (1, "store", UNSENT, None, None),
            (1, "store", CLOSED, 50, "2018-06-30"),
            (2, "mall", FINISHED, 50, "2018-06-30"),
            (3, "store", FINISHED, None, "2018-07-03"),
        ],
    )
    profiles = compute_rfm(tables, date(2018, 7, 1)).drop("vip_status")
    expected = [
        (1, 7, 2, 4, 2, 2),
        (1, 8, 2, 4, 2, 2),
        (2, None, 0, 0, 9999, 9999),
        (3, None, 1, 0, -2, -2),
    ]
    assert_rows_equal(normalize_rows(profiles), expected)


def test_commission_is_rounded_once_reversed_per_line_and_carried_forward(shop):
    tables = shop(
        trades=[
            "trade_id guide_id channel channel_status pay_time",
            (1, 7, "store", FINISHED, "2018-05-31"),
        ],
        trade_lines=[
            "line_id trade_id refund_status refund_time",
            (11, 1, "SUCCESS", "2018-06-02"),
            (12, 404, "SUCCESS", "2018-06-02"),
        ],
        settlements=[
            "kind trade_id line_id entry_type commission guide_id amount state pay_time",
            *[("commission", 1, 11, 1, 0.0025, None, None, None, None)] * 2,
            ("commission", 1, 13, 2, 2, None, None, None, None),
            ("commission", 1, 11, 3, 50, None, None, None, None),
            ("commission", 1, 11, None, 50, None, None, None, None),
            ("commission", 404, 12, 1, None, None, None, None, None),
            ("income", 2, None, 1, None, 7, -3, 1, "2018-06-30"),
        ],
    )
    ledger = build_commission_ledger(tables)
    assert_rows_equal(
        normalize_rows(
            ledger,
            "order_type",
            "entry_type",
            "line_id",
            "guide_id",
            "commission_status",
            "amount",
        ),
        [
            ("1", 0, None, 7, 1, 2.01),
            ("1", 1, 11, 7, 0, -0.01),
            ("1", 1, 12, None, 0, 0),
            ("2", 1, None, 7, 1, -3),
        ],
    )
    expected_statements = [
        (7, "2018-05-01", 2.01, 0, 0, 2.01, 2.01),
        (7, "2018-06-01", 0, 0.01, -3, -3.01, -1),
    ]
    assert_rows_equal(
        normalize_rows(build_monthly_statements(ledger)), expected_statements
    )


def test_ledger_unions_payments_and_refunds_and_cash_balances_exclude_unmatched_refunds(
    shop,
):
    tables = shop(
        trades=[
            "trade_id trade_no merchant_id channel direct_status channel_status order_amount post_fee pay_time",
            (1, "a", 5, "direct", 9, None, 10, 1, "2018-06-01"),
            (2, "b", 5, "store", None, CLOSED, 20, 2, "2018-06-01"),
            (3, "c", 5, "direct", 10, None, 40, 4, "2018-06-01"),
            (4, "d", 5, "direct", 6, None, 80, 8, None),
        ],
        refunds=[
            "trade_id trade_no status back_money back_post_fee confirm_time",
            (404, "own", 1, 3, None, "2018-06-02"),
            (1, "a", 0, 9, 9, "2018-06-02"),
        ],
        trade_lines=[
            "trade_id refund_status line_status line_fee refund_time",
            (2, "SUCCESS", FINISHED, 30, "2018-06-02"),
            (2, "SUCCESS", UNSENT, 6, "2018-06-02"),
            (2, "success", UNSENT, 7, "2018-06-02"),
        ],
    )
    ledger = build_payment_ledger(tables)
    assert_rows_equal(
        normalize_rows(
            ledger,
            "order_type",
            "trade_type",
            "trade_id",
            "trade_no",
            "trade_fee",
            "post_fee",
        ),
        [
            ("1", "1", 1, "a", 10, 1),
            ("2", "1", 2, "b", 20, 2),
            ("1", "2", None, "own", 3, None),
            ("2", "2", 2, "b", 30, 0),
            ("2", "2", 2, "b", 6, 2),
        ],
    )
    assert_rows_equal(
        normalize_rows(compute_cash_balances(ledger)),
        [(5, "2018-06-01", 30, 0, 30), (5, "2018-06-02", 0, 36, -6)],
    )


def test_scorecard_labels_and_counts(shop):
    tables = shop(
        merchants=[
            "merchant_id item_type sub_type province_code city_code expired_time",
            (1, 1, 2, 10, 11, "2019-01-02 03:04:05.9"),
            (2, 1, None, 10, 404, None),
        ],
        lookups=[
            "code kind item_type sub_type main_name sub_name",
            (3, "category", 1, 2, "late", "twin"),
            (2, "category", 1, 2, "food", "tea"),
            (4, "category", 1, None, "no", "key"),
            (10, "area", None, None, "north", None),
            (11, "area", None, None, "port", None),
        ],
        trades=[
            "merchant_id channel channel_status order_amount",
            (1, "mall", FINISHED, 5),
            (1, "mall", UNSENT, None),
            (1, "agency", CLOSED, 9),
            (1, "store", FINISHED, 2),
        ],
        members=[
            "merchant_id group_code delete_flag",
            (1, 4, 1),
            (1, 0, 0),
            (1, None, 0),
        ],
        goods=["supplier_id enabled delete_flag", (1, 1, 0), (1, 1, 1), (1, 0, 0)],
        guides=["merchant_id delete_flag", (1, 0), (1, 0), (1, 1)],
    )
    assert_rows_equal(
        normalize_rows(score_shops(tables).drop("merchant_name")),
        [
            (
                1,
                "food--tea",
                "north--port",
                2,
                5,
                0,
                0,
                1,
                2,
                3,
                1,
                1,
                2,
                "2019-01-02 03:04:05",
            ),
            (2, None, None, *[0] * 10, None),
        ],
    )
