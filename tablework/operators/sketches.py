"""Approximate statistics from bounded-size sketches. Partial aggregation makes them insensitive to skew."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    theta_sketch_agg,
)

from tablework.functions.names import text_literal

# Distinct counts have a standard error of 1 / sqrt(2**14), about 0.8%.
PRECISION_BITS = 14
# Frequency estimates have an error below 0.1% of the row count.
TRACKED_VALUES = 4096
# Quantiles have a rank error of about 0.1% of the row count.
QUANTILE_SKETCH_SIZE = 2048


def approx_frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_share: float = 0.01
) -> DataFrame:
    """Find each group's frequent values in one pass, with `estimated_rows` and the group's `total_rows`.

    Returns every value with at least `min_share` of the rows, and none with less than half that share.
    """
    if not 0.004 <= min_share <= 1:
        raise ValueError("shares below 0.4% are within the sketch's error")
    threshold = min_share * 0.75
    top_k = expr(
        f"approx_top_k({value_col}, {int(1 / threshold) + 1}, {TRACKED_VALUES}) AS top"
    )
    top_k_df = df.groupBy(group_col).agg(top_k, count(value_col).alias("total_rows"))
    frequencies_df = top_k_df.selectExpr(
        group_col, f"inline(top) AS ({value_col}, estimated_rows)", "total_rows"
    )
    return frequencies_df.filter(
        f"{value_col} IS NOT NULL AND estimated_rows >= {threshold} * total_rows"
    )


def approx_range_boundaries(
    df: DataFrame, group_col: str, value_col: str, ranges: int = 10
) -> DataFrame:
    """Estimate the boundaries (`cut_value`) that split an integer column into equal-count ranges per group.

    Uses a KLL sketch because `percentile_approx` works in doubles and loses precision on large ids.
    """
    sketch = kll_sketch_agg_bigint(value_col, QUANTILE_SKETCH_SIZE)
    boundaries = kll_sketch_get_quantile_bigint(
        sketch, lit([index / ranges for index in range(1, ranges)])
    )
    boundaries_df = (
        df.dropna(subset=value_col)
        .groupBy(group_col)
        .agg(boundaries.alias("cuts"), count(value_col).alias("total_rows"))
    )
    exploded_df = boundaries_df.selectExpr(
        group_col, "posexplode(cuts) AS (cut_no, cut_value)", "total_rows"
    )
    return exploded_df.withColumn("cut_no", expr("cut_no + 1"))


def key_sketch_agg(key_col: str) -> Column:
    """Aggregate keys into a Theta sketch, which supports set intersection."""
    return theta_sketch_agg(key_col, PRECISION_BITS)


def estimate_overlaps(sketches_df: DataFrame, set_names: Sequence[str]) -> DataFrame:
    """Estimate the cardinalities and intersection size for each pair of named sets.

    `sketches_df` holds each set's `name` and its Theta sketch in `summary`.
    """
    pivoted_df = sketches_df.selectExpr(
        *(
            f"max(if(name = {text_literal(name)}, summary, NULL)) AS set_{index}"
            for index, name in enumerate(set_names)
        )
    )
    pairs = [
        f"{text_literal(left)}, {text_literal(right)}, set_{left_index}, set_{right_index}"
        for (left_index, left), (right_index, right) in combinations(
            enumerate(set_names), 2
        )
    ]
    pairs_df = pivoted_df.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (left_name, right_name, one, other)"
    )
    sketch_exprs = "one", "other", "theta_intersection(one, other)"
    left_count, right_count, shared_count = (
        f"coalesce(theta_sketch_estimate({sketch}), 0)" for sketch in sketch_exprs
    )
    return pairs_df.selectExpr(
        "left_name",
        "right_name",
        f"{left_count} AS left_keys",
        f"{right_count} AS right_keys",
        f"least({shared_count}, {left_count}, {right_count}) AS shared_keys",
    )


def distinct_sketch_agg(value_col: str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch for distinct counts."""
    return hll_sketch_agg(value_col, PRECISION_BITS)
