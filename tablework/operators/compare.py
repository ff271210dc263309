"""Reconciliation of two copies of a dataset using row counts, checksums and row-level diffs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from tablework.functions.names import Names, as_list, column, quoted
from tablework.operators.columns import union_by_name
from tablework.sources.databases import Database

MISSING_TABLE_COUNT = -1


def count_table_rows(database: Database, exclude: Iterable[str] = ()) -> DataFrame:
    """Return the `table_name` and exact `row_count` of each table, counted in parallel in a single query."""
    table_names = sorted(set(database) - set(exclude))
    count_dfs = [
        database.row_count(name).select(lit(name).alias("table_name"), "row_count")
        for name in table_names
    ]
    return union_by_name(
        count_dfs
        or [database.spark.createDataFrame([], "table_name string, row_count bigint")]
    )


def compare_counts(
    source_counts_df: DataFrame, target_counts_df: DataFrame
) -> DataFrame:
    """Return both row counts and an 'ok' or 'fail' `verdict` per table. A missing table has a count of -1."""
    source_df = source_counts_df.withColumnRenamed("row_count", "source_count")
    target_df = target_counts_df.withColumnRenamed("row_count", "target_count")
    comparison_df = source_df.join(target_df, "table_name", "full").fillna(
        MISSING_TABLE_COUNT
    )
    return comparison_df.withColumn(
        "verdict", expr("if(source_count = target_count, 'ok', 'fail')")
    )


def compute_checksums(df: DataFrame, slice_by: Column) -> DataFrame:
    """Compute the `row_count` and an order-independent 128-bit `checksum` of all columns per `slice`.

    Row hashes are summed rather than XORed so that duplicate rows do not cancel out. Spark's hash
    functions skip nulls, so each value is preceded by a null indicator.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, sorted(df.columns))
    )
    hash_sums = [
        f"string(sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(28,0))))"
        for seed in (1, 2)
    ]
    checksum_sql = f"md5(concat_ws(':', string(count(*)), {', '.join(hash_sums)}))"
    return df.groupBy(slice_by.alias("slice")).agg(
        expr("count(*) AS row_count"), expr(f"{checksum_sql} AS checksum")
    )


def compare_checksums(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare row counts and checksums per `slice`. `verdict` is 'ok' or the mismatch type: 'count' or 'content'."""
    combined_df = union_by_name(
        df.selectExpr(
            "slice", f"row_count AS {side}_count", f"checksum AS {side}_checksum"
        )
        for side, df in {"source": source_df, "target": target_df}.items()
    )
    comparison_df = combined_df.groupBy("slice").agg(
        *(
            expr(f"coalesce(max({name}), 0) AS {name}")
            for name in ("source_count", "target_count")
        ),
        *(
            expr(f"coalesce(max({name}), md5('0')) AS {name}")
            for name in ("source_checksum", "target_checksum")
        ),
    )
    verdict = """CASE WHEN source_count != target_count THEN 'count'
                      WHEN source_checksum != target_checksum THEN 'content' ELSE 'ok' END AS verdict"""
    return comparison_df.selectExpr(
        "slice",
        "source_count",
        "target_count",
        verdict,
        "source_checksum",
        "target_checksum",
    )


def diff_rows(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Names,
    compare_cols: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Diff two DataFrames with unique keys, comparing `compare_cols` with null-safe equality.

    `verdict` is 'same', 'changed', or 'only_<side>' if the key exists on only that side.
    `changed_columns` lists the columns that differ for keys present on both sides.
    """
    keys = as_list(keys)
    values = struct(*map(column, compare_cols))
    joined_df = left_df.select(*map(column, keys), values.alias("_left")).join(
        right_df.select(*map(column, keys), values.alias("_right")), keys, "full"
    )
    left_values = col("_left")
    right_values = col("_right")
    differences = concat_ws(
        ",",
        *(
            when(~left_values[name].eqNullSafe(right_values[name]), name)
            for name in compare_cols
        ),
    )
    verdict = (
        when(right_values.isNull(), f"only_{sides[0]}")
        .when(left_values.isNull(), f"only_{sides[1]}")
        .when(differences == "", "same")
        .otherwise("changed")
    )
    changed_columns = when(
        left_values.isNotNull() & right_values.isNotNull(), differences
    )
    return joined_df.select(
        *map(column, keys),
        verdict.alias("verdict"),
        changed_columns.alias("changed_columns"),
    )
