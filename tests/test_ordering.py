import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc

from tablework.operators.ordering import (
    BLOCK_COLUMN,
    assign_blocks,
    latest_per_key,
    paginate,
    running_maxima,
    running_sums,
    with_offsets,
)
from tablework.operators.periods import build_validity_periods
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where about two thirds of the rows have key 0."""
    return spark.range(600).selectExpr(
        "if(id % 3 = 0, id % 7, 0) AS k", "id", "nullif(id * 37 % 11, 3) AS v"
    )


def test_hot_key_is_split_into_blocks(rows):
    assert (
        max(
            row["count"]
            for row in assign_blocks(rows, "k", "id")
            .groupBy(BLOCK_COLUMN)
            .count()
            .collect()
        )
        < 250
    )


def test_running_aggregates_match_window_functions(rows):
    sums_df = running_sums(assign_blocks(rows, "k", "id"), "k", "id", s="v")
    result_df = running_maxima(sums_df, "k", "id", backwards=True, m="v")
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = rows.selectExpr(
        "id",
        f"coalesce(sum(v) OVER (PARTITION BY k ORDER BY id {window_frame}), 0)",
        "sum(v) OVER (PARTITION BY k)",
        f"max(v) OVER (PARTITION BY k ORDER BY id DESC {window_frame})",
    )
    assert_rows_equal(
        result_df.select("id", "s_before", "s_overall", "m_before"), expected_df
    )


def test_offsets_and_pagination_match_global_sort_order(rows):
    order_by = [desc("v"), "id"]
    sorted_ids = [row.id for row in rows.orderBy(*order_by).collect()]
    assert_rows_equal(
        with_offsets(rows, order_by).select("row_offset", "id"), enumerate(sorted_ids)
    )
    for offset, limit in [(0, 5), (3, 10), (290, 40), (595, 10)]:
        assert [
            row.id for row in paginate(rows, order_by, offset, limit).collect()
        ] == sorted_ids[offset : offset + limit]


def test_paginate_requires_sort_order(rows):
    with pytest.raises(ValueError, match="order"):
        paginate(rows, [], 0, 10)


def test_latest_per_key_returns_entire_row(frame):
    orders_df = frame(
        "k int, t int, id int, note string",
        [(1, 5, 1, "a"), (1, 5, 2, None), (1, None, 3, "c"), (2, None, 4, "d")],
    )
    assert_rows_equal(
        latest_per_key(orders_df, "k", ["t", "id"]),
        [(1, 5, 2, None), (2, None, 4, "d")],
    )


def test_validity_periods_span_block_boundaries(frame):
    rng = random.Random(4)
    histories = {
        1: [5] * 300,
        2: [rng.choice([None, 1, 1, 2]) for _ in range(300)],
        3: [None],
        4: [1, 2, 1],
    }
    expected = []
    for key, values in histories.items():
        start = 0
        for period_no, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    period_no,
                    value,
                    start,
                    end if end < len(values) else None,
                    end - start,
                )
            )
            start = end
    versions = [
        (key, seq, value)
        for key, values in histories.items()
        for seq, value in enumerate(values)
    ]
    rng.shuffle(versions)
    assert_rows_equal(
        build_validity_periods(
            frame("id int, seq int, price int", versions), "id", "seq", "price"
        ),
        expected,
    )
