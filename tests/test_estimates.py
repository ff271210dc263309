"""Tests for estimates against exact results, on the sample tables and on inputs that exceed sketch capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from tablework.operators.sketches import approx_range_boundaries, approx_frequent_values
from tablework.plans.estimates import planning
from tablework.plans.estimates.buyers import approx_monthly_buyers
from tests.support import connect_duckdb, read_sample_rows


def read_sorted_values(input_dir, qualified_column):
    table, column = qualified_column.split(".")
    return sorted(
        row[column]
        for row in read_sample_rows(input_dir, table)
        if row[column] is not None
    )


def is_approx_quantile(value, sorted_values, probability, rank_error):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    return (
        lower_rank < upper_rank
        and lower_rank <= math.ceil((probability + rank_error) * len(sorted_values))
        and upper_rank >= int((probability - rank_error) * len(sorted_values))
    )


def test_hot_keys(spark, rough_dir):
    hot_keys = planning.approx_hot_keys(spark, rough_dir).collect()
    for key_column in planning.ROUTING_KEYS:
        counts = Counter(read_sorted_values(rough_dir, key_column))
        rows_by_key, total = {
            row.key_value: row for row in hot_keys if row.key_column == key_column
        }, counts.total()
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= set(rows_by_key)
        for value, row in rows_by_key.items():
            assert row.total_rows == total
            assert (
                abs(row.estimated_rows - counts[value]) <= total / 200 <= counts[value]
            )


def test_range_bounds_preserve_precision(spark, rough_dir):
    all_bounds = sorted(planning.approx_range_bounds(spark, rough_dir).collect())
    for key_column in planning.RANGE_KEYS:
        sorted_values, bounds = read_sorted_values(rough_dir, key_column), [
            row for row in all_bounds if row.key_column == key_column
        ]
        assert [(row.cut_no, row.total_rows) for row in bounds] == [
            (cut_no, len(sorted_values)) for cut_no in range(1, 10)
        ]
        assert all(
            is_approx_quantile(row.cut_value, sorted_values, row.cut_no / 10, 0.01)
            for row in bounds
        )


def test_length_quantiles(spark, rough_dir):
    for (
        table,
        column,
        count,
        max_length,
        *quantiles,
    ) in planning.approx_length_quantiles(spark, rough_dir).collect():
        lengths = sorted(
            len(text.encode())
            for text in read_sorted_values(rough_dir, f"{table}.{column}")
        )
        assert (count, max_length) == (len(lengths), lengths[-1])
        assert all(
            is_approx_quantile(value, lengths, probability, 0.005)
            for value, probability in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_key_overlap_is_exact_for_small_sets(spark, rough_dir):
    for left, right, *estimates in planning.approx_key_overlap(
        spark, rough_dir
    ).collect():
        left_keys, right_keys = (
            set(read_sorted_values(rough_dir, f"{table}.goods_id"))
            for table in (left, right)
        )
        assert estimates == [
            len(left_keys),
            len(right_keys),
            len(left_keys & right_keys),
        ]


def test_monthly_buyers(spark, rough_dir):
    cursor = connect_duckdb(rough_dir).execute("""
        SELECT merchant_id, date_trunc('month', pay_time)::DATE AS sale_month, count(*), count(DISTINCT member_id)
        FROM trades
        WHERE delete_flag = 0 AND order_status IN (1, 3, 4) AND pay_time IS NOT NULL
          AND merchant_id IS NOT NULL AND member_id IS NOT NULL
        GROUP BY GROUPING SETS ((merchant_id, sale_month), (sale_month))
    """)
    expected = {row[:2]: row[2:] for row in cursor.fetchall()}
    actual = {
        row[:2]: row[2:] for row in approx_monthly_buyers(spark, rough_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (order_count, buyer_count) in expected.items():
        assert actual[key][0] == order_count and abs(
            actual[key][1] - buyer_count
        ) <= max(1, buyer_count / 20)


def test_sketches_stay_within_error_bounds_beyond_capacity(spark, table):
    df = spark.range(600_000).selectExpr(
        "'all' AS g",
        "id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS v",
    )
    [hot_key] = approx_frequent_values(df, "g", "v").collect()
    assert hot_key.v == -1 and abs(hot_key.estimated_rows - 6000) <= 600
    assert all(
        abs(row.cut_value - row.cut_no * 60_000) <= 3000
        for row in approx_range_boundaries(df, "g", "id").collect()
    )

    tables = {"a": spark.range(300_000), "b": spark.range(200_000, 600_000)}
    [(_, _, *estimates)] = planning.estimate_key_overlaps(
        tables, ["a", "b"], "id", table()
    ).collect()
    assert all(
        abs(estimate - exact) <= 15_000
        for estimate, exact in zip(estimates, (300_000, 400_000, 100_000))
    )
    assert table().read().selectExpr("max(length(summary))").first()[0] < 300_000
