"""Tests for streaming queries with late, duplicate and out-of-order data, and restarts between writes."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablework.streaming.feeds import Feed, start_foreach_batch
from tablework.streaming.goods import start_goods_replica_stream
from tablework.streaming.joins import join_streams
from tablework.streaming.totals import start_daily_orders_stream
from tests.support import assert_rows_equal

MARCH = datetime(2018, 3, 10, 12)
JUNE = datetime(2018, 6, 1)


@pytest.fixture
def arrive(spark, like_sample, tmp_path):
    """Return a function that appends rows to a table's feed as one Parquet file and returns the feed."""

    def append_to_feed(name, *rows):
        like_sample(name, rows).coalesce(1).write.parquet(
            str(tmp_path / name), mode="append"
        )
        return Feed(spark, str(tmp_path / name), files_per_batch=1)

    return append_to_feed


def rows_written(table):
    """Return the total row count of all data files ever written to the table."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(table.path).glob("2*/*.parquet")
    )


def test_late_order_is_aggregated_by_event_date_without_a_rewrite(arrive, table):
    order = {
        "merchant_id": 1,
        "delete_flag": 0,
        "order_status": 1,
        "order_amount": Decimal(2),
    }
    for pay_times in ([MARCH, JUNE], [MARCH]):
        start_daily_orders_stream(
            arrive("trades", *(order | {"pay_time": ts} for ts in pay_times)), table()
        ).awaitTermination()
    assert_rows_equal(
        table().read().select("report_day", "order_num", "order_amount"),
        [(MARCH.date(), 2, 4), (JUNE.date(), 1, 2)],
    )
    assert rows_written(table()) == 3


def test_small_batch_is_written_incrementally_to_a_large_table(
    arrive, like_sample, table
):
    goods = like_sample("goods", [{"goods_id": key} for key in range(20_000)])
    version_feed = arrive(
        "goods_bak",
        *(
            {"goods_id": 2000 * n, "seq_no": n, "supplier_price": Decimal(1)}
            for n in range(10)
        ),
    )
    start_goods_replica_stream(goods, version_feed, table()).awaitTermination()
    assert rows_written(table()) == 20_000 + 10
    assert tuple(
        table().read().selectExpr("count(*)", "sum(supplier_price)").first()
    ) == (20_000, 10)


def test_out_of_order_versions_are_resolved_by_sequence_number(
    arrive, like_sample, table
):
    def make_version(goods_id, seq_no):
        return {
            "goods_id": goods_id,
            "seq_no": seq_no,
            "goods_name": f"v{seq_no}",
            "supplier_price": Decimal(seq_no),
        }

    goods = like_sample("goods", [{"goods_id": 1, "goods_name": "original"}])
    for versions in (
        [make_version(1, 8), make_version(2, 9)],
        [make_version(1, 3), make_version(2, 4)],
    ):
        start_goods_replica_stream(
            goods, arrive("goods_bak", *versions), table()
        ).awaitTermination()
    assert_rows_equal(
        table().read().select("goods_name", "supplier_price", "last_seq"),
        [("original", 8, 8), ("v4", 9, 9)],
    )


def test_stream_join_distributes_skewed_key_across_partitions(
    as_if_large, arrive, tmp_path
):
    joined_rows = []

    def collect_with_partition_ids(batch_df, _):
        joined_rows.extend(
            batch_df.selectExpr(
                "refund_id", "merchant_id", "spark_partition_id() AS task"
            ).collect()
        )

    def run_join(trade_ids, trade_id_by_refund):
        trades = arrive(
            "trades", *({"trade_id": key, "merchant_id": 50} for key in trade_ids)
        )
        refunds = arrive(
            "refunds",
            *(
                {"refund_id": key, "trade_id": trade_id}
                for key, trade_id in trade_id_by_refund.items()
            ),
        )
        streams = refunds.stream("refund_id long, trade_id long"), trades.stream(
            "trade_id long, merchant_id long"
        )
        joined_stream = join_streams(*streams, "trade_id", row_id="refund_id")
        start_foreach_batch(
            joined_stream, str(tmp_path / "checkpoint"), collect_with_partition_ids
        ).awaitTermination()

    run_join([8, None], dict.fromkeys(range(2000), 7) | {-1: None, -2: 404})
    run_join([7], dict.fromkeys(range(2000, 4000), 7))
    run_join([], dict.fromkeys(range(4000, 5999), 7) | {5999: 8})
    assert_rows_equal(
        [row[:2] for row in joined_rows], [(key, 50) for key in range(6000)]
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 6000 / 3
