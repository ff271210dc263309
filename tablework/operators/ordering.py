"""Order-dependent operations that scale to arbitrarily large groups.

A window over a whole table, or over a skewed key holding a third of its rows, runs in a single
task. To avoid this, rows are first range-partitioned into ordered blocks of about one partition
each. Windows run within a block, and one summary row per block propagates totals across blocks.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tablework.functions.names import Names, as_list, quoted
from tablework.workspace import stage

BLOCK_COLUMN = "_block"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


def assign_blocks(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Range-partition the rows and add the block column. Staging keeps the sampled boundaries stable."""
    partitioned_df = df.repartitionByRange(
        *map(quoted, as_list(keys) + as_list(order_by))
    )
    return stage(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def _running_aggregate(
    blocks_df: DataFrame,
    keys: Names,
    order_by: Names,
    exprs: Mapping[str, str],
    agg_func: str,
    combine_template: str,
    direction: str,
) -> DataFrame:
    block_keys = [*as_list(keys), BLOCK_COLUMN]
    keys_sql = ", ".join(map(quoted, as_list(keys)))
    order_sql = ", ".join(f"{quoted(name)} {direction}" for name in as_list(order_by))
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_window = (
        f"PARTITION BY {keys_sql} ORDER BY {BLOCK_COLUMN} {direction} {preceding_frame}"
    )
    row_window = f"PARTITION BY {keys_sql}, {BLOCK_COLUMN} ORDER BY {order_sql} {preceding_frame}"

    block_totals_df = blocks_df.groupBy(*map(quoted, block_keys)).agg(
        *(F.expr(f"{agg_func}({expr}) AS {name}") for name, expr in exprs.items())
    )
    cumulative_df = block_totals_df.selectExpr(
        *map(quoted, block_keys),
        *(
            f"{agg_func}({name}) OVER ({block_window}) AS {name}_before"
            for name in exprs
        ),
        *(
            f"{agg_func}({name}) OVER (PARTITION BY {keys_sql}) AS {name}_overall"
            for name in exprs
        ),
    )
    before_exprs = {
        f"{name}_before": combine_template.format(
            f"{name}_before", f"{agg_func}({expr}) OVER ({row_window})"
        )
        for name, expr in exprs.items()
    }
    return blocks_df.join(cumulative_df, block_keys).withColumns(
        {name: F.expr(sql) for name, sql in before_exprs.items()}
    )


def running_sums(
    blocks_df: DataFrame, keys: Names, order_by: Names, **exprs: str
) -> DataFrame:
    """Compute running sums of SQL expressions within each group. Keys must not be null.

    For each expression, `<name>_before` sums the preceding rows and `<name>_overall` the whole group.
    """
    return _running_aggregate(
        blocks_df,
        keys,
        order_by,
        exprs,
        "sum",
        "coalesce({}, 0) + coalesce({}, 0)",
        "ASC",
    )


def running_maxima(
    blocks_df: DataFrame,
    keys: Names,
    order_by: Names,
    backwards: bool = False,
    **exprs: str,
) -> DataFrame:
    """Compute running maxima, analogous to `running_sums`. `<name>_before` is null in a group's first row."""
    return _running_aggregate(
        blocks_df,
        keys,
        order_by,
        exprs,
        "max",
        "greatest({}, {})",
        "DESC" if backwards else "ASC",
    )


def _require_order(order_by: Sequence[str | Column]) -> None:
    if not order_by:
        raise ValueError("rows have no stable position without an order")


def with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], offset_col: str = "row_offset"
) -> DataFrame:
    """Add a zero-based global row number, using a single range sort instead of a window."""
    _require_order(order_by)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged_df = stage(sorted_df.withColumn(offset_col, monotonically_increasing_id()))
    block_expr = f"int(shiftright({offset_col}, {ROW_BITS}))"
    block_sizes = dict(staged_df.groupBy(F.expr(block_expr)).count().collect())
    block_offsets = accumulate(
        (block_sizes.get(index, 0) for index in range(max(block_sizes, default=0))),
        initial=0,
    )
    block_offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in block_offsets)})[{block_expr}]"
    )
    return staged_df.withColumn(
        offset_col, F.expr(f"{block_offset_expr} + {offset_col} % {1 << ROW_BITS}")
    )


def paginate(
    df: DataFrame, order_by: Sequence[str | Column], offset: int, limit: int
) -> DataFrame:
    """Return up to `limit` rows starting at `offset`. Unlike `OFFSET`, no task collects the skipped rows."""
    _require_order(order_by)
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    numbered_df = with_offsets(df, order_by, "_offset")
    page_df = numbered_df.filter(f"_offset >= {offset} AND _offset < {offset + limit}")
    return page_df.orderBy("_offset").drop("_offset")


def latest_per_key(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Return the latest row for each key. Nulls sort lowest and the remaining columns break ties.

    Uses an aggregate instead of a window, so each task shuffles only its own latest row per key.
    """
    keys, order_cols = as_list(keys), as_list(order_by)
    fields = order_cols + [name for name in df.columns if name not in keys + order_cols]
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        F.max(struct(*map(quoted, fields))).alias("_row")
    )
    return latest_df.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )
