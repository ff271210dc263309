from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from tablework.functions.dates import ONE_DAY
from tablework.operators.columns import union_by_name
from tablework.plans.goods.net_sales import net_units
from tablework.plans.history.restatement import restate_history, write_as_reported
from tablework.session import settings
from tests.support import assert_rows_equal, data_dir

DAY = date(2018, 6, 10)


def at(offset_days: float) -> datetime:
    return datetime(2018, 6, 10) + timedelta(days=offset_days)


def trade(created_offset, paid_offset, amount=1, merchant_id=1, **overrides):
    timestamps = {"creation_time": at(created_offset), "pay_time": at(paid_offset)}
    return (
        {"merchant_id": merchant_id, "delete_flag": 0, "order_amount": Decimal(amount)}
        | timestamps
        | overrides
    )


@pytest.fixture
def tables(like_sample):
    merchants = [
        {"merchant_id": key, "creation_time": at(offset)}
        for key, offset in [(1, -9), (2, 0.9), (3, -9), (4, 1)]
    ]
    trades = [
        trade(0, 0, 10, order_status=1),
        trade(0.5, 0.5, 5, order_status=2),
        trade(1, 1),
        trade(0, 2, merchant_id=3),
    ]
    rows_by_table = {
        "merchants": merchants,
        "trades": trades,
        "settlements": [],
        "members": [],
    }
    return {name: like_sample(name, rows) for name, rows in rows_by_table.items()}


def test_restatement_rewrites_only_stale_partitions_and_is_idempotent(
    like_sample, table
):
    trades_df = like_sample(
        "trades",
        [
            trade(0, 0, 1),
            trade(0, 0, 2, sync_time=at(3)),
            trade(1, 1, 4),
            trade(2, 2, 8, sync_time=at(3)),
        ],
    )
    history = table()
    write_as_reported(trades_df, history)
    unaffected_files = history.read([DAY + ONE_DAY]).inputFiles()

    assert_rows_equal(
        restate_history(trades_df, history),
        [(1, DAY, 1, 1, 2, 3, 3), (1, DAY + 2 * ONE_DAY, 0, 0, 1, 8, 1)],
    )
    assert_rows_equal(
        history.read().select("order_num", "order_amount"), [(2, 3), (1, 4), (1, 8)]
    )
    assert history.read([DAY + ONE_DAY]).inputFiles() == unaffected_files
    files_before_rerun = set(history.read().inputFiles())
    restate_history(trades_df, history)
    assert set(history.read().inputFiles()) == files_before_rerun


def test_net_units_counts_line_with_multiple_refunds_once_within_time_range(
    like_sample,
):
    rows_by_table = {
        "trades": [
            trade(0, 0, trade_id=1, order_type=2),
            trade(1, 1, trade_id=2, order_type=2),
        ],
        "trade_lines": [
            {"line_id": key, "trade_id": key, "goods_id": 9, "num": 5} for key in (1, 2)
        ],
        "refunds": [{"line_id": 1, "back_num": units} for units in (1, 2, None)],
    }
    tables = {name: like_sample(name, rows) for name, rows in rows_by_table.items()}
    assert_rows_equal(net_units(tables), [(9, 10, 3, 7)])
    assert_rows_equal(net_units(tables, at(0), at(1)), [(9, 5, 3, 2)])
