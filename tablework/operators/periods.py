"""Collapse consecutive versions with the same value into validity periods (gaps and islands)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablework.functions.names import quoted
from tablework.operators.ordering import (
    BLOCK_COLUMN,
    assign_blocks,
    running_maxima,
    running_sums,
)
from tablework.workspace import stage


def build_validity_periods(
    versions_df: DataFrame, key_col: str, order_by: str, value_col: str
) -> DataFrame:
    """Merge each key's consecutive versions with the same `value_col` into one period.

    Value comparison is null-safe, and `order_by` must be unique per key.

    Returns the key, `period_no` (from 1), the value, `valid_from`, `valid_to` (the next period's
    start, or null) and `version_count`.
    """
    history_df = versions_df.select(*map(quoted, (key_col, order_by, value_col))).toDF(
        "key", "turn", "value"
    )
    lagged_df = running_maxima(
        assign_blocks(history_df, "key", "turn"),
        "key",
        "turn",
        version="struct(turn, value)",
    )
    is_period_start = (
        "version_before IS NULL OR version_before.value IS DISTINCT FROM value"
    )
    flagged_df = stage(
        lagged_df.selectExpr(
            "key", BLOCK_COLUMN, "turn", "value", f"{is_period_start} AS starts"
        )
    )
    numbered_df = running_sums(flagged_df, "key", "turn", periods="int(starts)")

    # Duplicate each period's first version into the previous period to provide its `valid_to`.
    exploded_df = numbered_df.selectExpr(
        "*",
        "explode(if(starts AND periods_before > 0, array(true, false), array(true))) AS own",
    )
    periods_df = exploded_df.groupBy(
        "key", expr("periods_before + int(starts AND own) AS period_no")
    ).agg(
        expr("min(value) FILTER (WHERE own) AS value"),
        expr("min(turn) AS valid_from"),
        expr("min(turn) FILTER (WHERE NOT own) AS valid_to"),
        expr("count_if(own) AS version_count"),
    )
    return periods_df.toDF(
        key_col, "period_no", value_col, "valid_from", "valid_to", "version_count"
    )
