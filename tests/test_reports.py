"""Tests for reports and ledger audits, using small inputs with manually computed expected results."""

from datetime import date
from unittest.mock import patch

import pytest

from tablework.errors import IncompleteExportError
from tablework.plans.audits.books import (
    audit_foreign_keys,
    find_cost_ledger_gaps,
    find_mismatched_trades,
)
from tablework.plans.audits.uploads import duplicate_upload_audit
from tablework.plans.exports.cohorts import summarise_cohorts
from tablework.plans.goods.net_sales import rank_top_goods
from tablework.plans.loads.scripts import replay_price_updates
from tablework.plans.reports.members import (
    add_quantile_scores,
    compute_signup_retention,
)
from tablework.plans.reports.merchants import (
    compute_settlement_aging,
    find_inactive_periods,
    aggregate_sales_by_area,
    compute_trailing_sales,
)
from tablework.plans.reports.overview import export_overview
from tablework.sources.databases import FolderDatabase
from tests.plain_readers import read_sheet_records
from tests.support import assert_rows_equal, normalize_rows

TODAY = date(2018, 7, 1)
SALES_COLUMNS = "merchant_id member_id order_amount pay_time order_status"


def test_sales_by_area_counts_distinct_buyers_at_each_grain(shop):
    tables = shop(
        merchants=["merchant_id province_code city_code", (1, 10, 11), (2, 10, 12)],
        lookups=["code kind main_name", (10, "area", "north"), (11, "area", "port")],
        trades=[
            SALES_COLUMNS,
            (1, 7, 1, "2018-06-01", 1),
            (2, 7, 2, "2018-06-30", 4),
            (404, None, None, "2018-06-09", 3),
            (1, 8, 9, "2018-06-01", 2),
        ],
    )
    assert_rows_equal(
        normalize_rows(aggregate_sales_by_area(tables).drop("sale_month")),
        [
            ("city", 10, 11, "port", 1, 1, 1, 1),
            ("city", 10, 12, None, 1, 2, 1, 1),
            ("city", None, None, None, 1, 0, 1, 0),
            ("province", 10, None, "north", 2, 3, 2, 1),
            ("province", None, None, None, 1, 0, 1, 0),
            ("all", None, None, None, 3, 3, 3, 1),
        ],
    )


def test_trailing_sales_window_boundaries(shop):
    trades = shop(
        trades=[
            SALES_COLUMNS,
            (1, 7, 1, "2018-03-01", 1),
            (1, 7, 2, "2018-03-07", 1),
            (1, 8, 4, "2018-03-01", 1),
        ]
    )["trades"]
    metrics_by_day = {
        day: metrics
        for _, day, *metrics in normalize_rows(compute_trailing_sales(trades))
    }
    assert (len(metrics_by_day), max(metrics_by_day)) == (36, "2018-04-05")
    assert metrics_by_day["2018-03-07"] == [2, 7, 7, 3, 2] and metrics_by_day[
        "2018-03-08"
    ] == [0, 2, 7, 3, 2]
    assert metrics_by_day["2018-03-30"] == [0, 0, 7, 3, 2] and metrics_by_day[
        "2018-03-31"
    ] == [0, 0, 2, 1, 1]


def test_inactive_period_requires_fourteen_days_without_sales_before_today(shop):
    pay_times = [
        "2018-05-01",
        "2018-05-15",
        "2018-05-30",
        "2018-05-30 23:00",
        "2018-07-01",
    ]
    trades = shop(
        trades=[
            "merchant_id pay_time",
            *((1, pay_time) for pay_time in pay_times),
            (2, None),
        ]
    )["trades"]
    expected = [
        (1, "2018-05-16", "2018-05-29", 14, False),
        (1, "2018-05-31", "2018-06-30", 31, True),
    ]
    assert_rows_equal(normalize_rows(find_inactive_periods(trades, TODAY)), expected)


def test_settlement_aging_buckets_open_entries(shop):
    days = [
        "2018-06-24",
        "2018-06-23",
        "2018-06-01",
        "2018-05-31",
        "2018-04-02",
        "2018-04-01",
        "2018-07-01",
    ]
    entries = [(n, "cost", 1, 2**n, day, 1, 1) for n, day in enumerate(days)]
    closed = [(8, "cost", 5, 500, days[0], 1, 1), (9, "subsidy", 1, 500, days[0], 1, 1)]
    settlements = [
        "entry_id kind state amount pay_time merchant_id is_show",
        *entries,
        entries[0],
        *closed,
    ]
    assert normalize_rows(
        compute_settlement_aging(shop(settlements=settlements)["settlements"], TODAY)
    ) == [(1, "cost", 6, 63, 1, 6, 24, 32, 91)]


def test_tied_values_get_equal_quantile_scores(frame):
    df = frame("spend int", [(spend,) for spend in [1, 1, 1, 2, 3, 4, 4, 4, 9, 10]])
    assert_rows_equal(
        add_quantile_scores(df, {"score": "spend"}).distinct(),
        [(1, 1), (2, 2), (3, 3), (4, 3), (9, 5), (10, 5)],
    )


def test_retention_counts_months_since_signup(shop):
    tables = shop(
        members=[
            "member_id creation_time",
            (1, "2017-12-31"),
            (2, "2017-12-01"),
            (3, None),
        ],
        trades=[
            SALES_COLUMNS,
            *(
                (1, member_id, 2, day, 1)
                for member_id, day in [
                    (1, "2018-01-01"),
                    (1, "2018-01-31"),
                    (2, "2017-11-30"),
                    (3, "2018-01-01"),
                ]
            ),
        ],
    )
    assert normalize_rows(
        compute_signup_retention(tables["members"], tables["trades"])
    ) == [("2017-12-01", 1, 2, 1, 4, 0.5)]


def test_top_goods_are_ranked_net_of_returns(shop):
    tables = shop(
        goods=["goods_id", (1,), (2,), (3,)],
        trades=[
            "trade_id order_type creation_time",
            (1, 2, "2018-06-17 23:00"),
            (2, 1, "2018-06-17"),
        ],
        trade_lines=[
            "line_id trade_id goods_id num",
            (1, 1, 1, 9),
            (2, 1, 2, 5),
            (3, 1, 3, 5),
            (4, 2, 1, 50),
            (5, 1, 404, 50),
        ],
        refunds=["line_id back_num", (1, 3), (1, 3)],
    )
    assert_rows_equal(
        normalize_rows(rank_top_goods(tables, places=2)),
        [("2018-06-11", 2, None, 1, 5, 0, 5), ("2018-06-11", 3, None, 2, 5, 0, 5)],
    )


def test_cohort_summary_counts_distinct_buyers_across_merchants(shop, frame):
    cohorts = frame("file_id bigint, list_name string", [(1, "both"), (2, "empty")])
    entries = frame(
        "file_id bigint, account_no string, merchant_id bigint",
        [(1, "a", 1), (1, "a", 2), (1, "?", None)],
    )
    purchases = [(1, 7), (1, 8), (2, 7), (2, 9), (2, None), (3, 6)]
    trades = shop(
        trades=[SALES_COLUMNS, *((*pair, 1, "2018-06-01", 1) for pair in purchases)]
    )["trades"]
    assert_rows_equal(
        normalize_rows(summarise_cohorts(cohorts, entries, trades)),
        [(1, "both", 2, 1, 2, 5, 5, 3), (2, "empty", *[0] * 6)],
    )


def test_replay_keeps_latest_price_and_logs_every_statement(shop, frame, table):
    format_update = 'UPDATE goods SET supplier_price={} WHERE goods_id="{}";'.format
    statements = [
        (2, 1, "-- newest\n" + format_update("3.00", 1)),
        (1, 9, format_update("2.00", 1)),
        (1, 2, format_update("2.00", 404)),
        (1, 3, "COMMIT;"),
    ]
    goods_table = table().create(
        shop(goods=["goods_id supplier_price", (1, 1), (2, 1)])["goods"]
    )
    replayed = replay_price_updates(
        frame("file_id long, statement_no long, statement_text string", statements),
        goods_table,
        table("log"),
    )
    assert_rows_equal(
        normalize_rows(
            replayed, "goods_id", "supplier_price", "update_count", "last_file_id"
        ),
        [(1, 3, 2, 2), (2, 1, 0, None)],
    )
    assert_rows_equal(
        table("log").read().groupBy("result").count(),
        [("applied", 2), ("unmatched", 1), ("not understood", 1)],
    )


def test_audits_detect_mismatched_trades_ledger_gaps_and_orphan_keys(shop, table):
    tables = shop(
        trades=[
            "trade_id order_amount total_back_money order_status pay_time",
            *((key, 5, None, 1, "2018-06-01") for key in (1, 2, 3)),
        ],
        trade_lines=[
            "trade_id line_fee",
            (1, 2),
            (1, 3),
            (2, 4.99),
            (404, 1),
            (404, 1),
            (None, 1),
        ],
        refunds=["trade_id status back_money", (1, 0, 9), (2, 1, 6)],
        settlements=[
            "entry_id kind trade_id amount",
            *(
                (entry_id, "cost", trade_id, 1)
                for entry_id, trade_id in [(1, 1), (1, 1), (2, 2), (3, 2), (4, 404)]
            ),
        ],
    )
    assert_rows_equal(
        normalize_rows(find_mismatched_trades(tables)),
        [
            (2, 5, 1, 4.99, 6, False, True, True, True),
            (3, 5, 0, 0, 0, True, False, False, False),
        ],
    )
    gaps = find_cost_ledger_gaps(tables["trades"], tables["settlements"]).drop(
        "merchant_id"
    )
    assert_rows_equal(
        normalize_rows(gaps),
        [(2, "double", 2, 2), (3, "missing", 0, 0), (404, "unexpected", 1, 1)],
    )
    assert normalize_rows(
        audit_foreign_keys(tables, {"trade_lines.trade_id": "trades"}, table())
    ) == [("trade_lines.trade_id", 6, 1, 2, 1)]


def test_overview_export_is_sorted_keeps_null_metrics_and_fails_if_incomplete(
    spark, shop, tmp_path
):
    database = FolderDatabase(spark, tmp_path / "shop")
    merchants = [
        "merchant_id referrer_id creation_time merchant_name",
        (2, 1, "2018-06-01", "b"),
        (1, None, None, "a"),
    ]
    payments = [(1, "2018-06-30"), (2, "2018-07-01 23:59"), (4, "2018-07-02")]
    tables = shop(
        merchants=merchants,
        trades=[SALES_COLUMNS, *((1, None, *payment, 1) for payment in payments)],
    )
    for name in ("merchants", "trades", "members", "lookups"):
        database.table(name).replace(tables[name])
    report = export_overview(database, str(tmp_path / "out"), TODAY)
    metrics = normalize_rows(
        report,
        "merchant_id",
        "referred_count",
        "yesterday_amount",
        "today_amount",
        "order_count",
    )
    assert_rows_equal(metrics, [(1, 1, 1, 2, 2), (2, None, None, None, None)])
    (sheet,) = (
        read_sheet_records(path.read_bytes()) for path in tmp_path.rglob("*.xlsx")
    )
    assert [cells["A"] for cells in sheet.values()] == ["商家编号", 1, 2]

    database.table("merchants").replace(
        shop(merchants=[*merchants, (3, None, None, "x" * 40_000)])["merchants"]
    )
    with pytest.raises(IncompleteExportError):
        export_overview(database, str(tmp_path / "out"), TODAY)


def test_duplicate_uploads_are_detected_by_byte_content_only(spark, shop, tmp_path):
    uploads = [
        "file_id body workbook upload_time",
        (1, "a", None, None),
        (2, "other", b"a", "2018-06-02"),
        (3, "﻿a", None, None),
        (4, "", None, None),
        (5, None, b"", None),
        (6, None, None, None),
        (7, None, None, None),
    ]
    FolderDatabase(spark, tmp_path).table("upload_files").replace(
        shop(upload_files=uploads)["upload_files"]
    )
    actual = normalize_rows(
        duplicate_upload_audit(spark, str(tmp_path)),
        "file_id",
        "byte_count",
        "copy_count",
        "first_file_id",
    )
    assert_rows_equal(
        actual,
        [
            (1, 1, 2, 2),
            (2, 1, 2, 2),
            (3, 4, 1, 3),
            (4, 0, 2, 4),
            (5, 0, 2, 4),
            (6, None, 1, 6),
            (7, None, 1, 7),
        ],
    )


def test_uploads_are_sharded_across_folders_without_driver_side_listing(
    spark, shop, tmp_path
):
    uploads = ["file_id body", *((file_id, str(file_id % 7)) for file_id in range(70))]
    FolderDatabase(spark, tmp_path).table("upload_files").replace(
        shop(upload_files=uploads)["upload_files"]
    )
    with (
        patch(
            "tablework.plans.audits.uploads.work_folder",
            return_value=str(tmp_path / "unpacked"),
        ),
        patch("tablework.plans.audits.uploads.FILES_PER_FOLDER", 10, create=True),
        patch(
            "tablework.folders.walk",
            side_effect=AssertionError("the application lists the files"),
        ),
    ):
        actual = normalize_rows(
            duplicate_upload_audit(spark, str(tmp_path)),
            "file_id",
            "copy_count",
            "first_file_id",
        )
    assert_rows_equal(actual, [(file_id, 10, file_id % 7) for file_id in range(70)])
    file_counts = [
        len(list(folder.iterdir())) for folder in (tmp_path / "unpacked").iterdir()
    ]
    assert sum(file_counts) == 70 and max(file_counts) <= 20
