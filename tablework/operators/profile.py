"""Column profiling for whole databases. Each table is scanned once, regardless of its column count."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, get, lit

from tablework.functions.names import quoted, text_literal
from tablework.operators.columns import union_by_name, get_string_columns
from tablework.sources.databases import Tables

NOT_MEASURABLE = -1


def _aggregate_per_column(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    build_aggs: Callable[[str], str],
) -> DataFrame:
    """Return one row per column in `columns`, with the SQL aggregates generated by `build_aggs`."""
    struct_exprs = [
        f"struct({text_literal(table_name)} AS table_name, {text_literal(name)} AS column_name, {build_aggs(quoted(name))})"
        for name in columns
    ]
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def measure_declared_columns(tables: Tables, catalog_df: DataFrame) -> DataFrame:
    """Add each column's maximum stored length, as `actual_bytes` and `actual_chars`, to a column catalog.

    `catalog_df` has a `table_name` and `column_name` per column. Both lengths are null for a column
    with no non-null values, and -1 if the entry does not refer to a string column.
    """
    filtered_df = catalog_df.filter(col("table_name").isin(list(tables)))
    columns_by_table = (
        filtered_df.groupBy("table_name").agg(collect_set("column_name")).collect()
    )

    def build_max_length_aggs(name: str) -> str:
        return f"struct(bigint(max(octet_length({name}))) AS bytes, bigint(max(length({name}))) AS chars) AS actual"

    length_dfs = [
        catalog_df.selectExpr(
            "table_name", "column_name", "struct(0L AS bytes, 0L AS chars) AS actual"
        ).limit(0)
    ]
    for table_name, declared_columns in columns_by_table:
        df = tables[table_name]
        if columns := [
            name for name in get_string_columns(df) if name in declared_columns
        ]:
            length_dfs.append(
                _aggregate_per_column(df, table_name, columns, build_max_length_aggs)
            )
    return catalog_df.join(
        union_by_name(length_dfs), ["table_name", "column_name"], "left"
    ).selectExpr(
        *map(quoted, catalog_df.columns),
        *(
            f"if(actual IS NULL, {NOT_MEASURABLE}, actual.{unit}) AS actual_{unit}"
            for unit in ("bytes", "chars")
        ),
    )


def length_quantiles(
    tables: Tables,
    table_names: Iterable[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute the count, maximum and quantiles of byte lengths for each string column of the given tables.

    Each quantile is an observed length, with a rank error of at most 0.1% of the value count.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)

    def build_length_aggs(name: str) -> str:
        return (
            f"count({name}) AS value_count, bigint(max(octet_length({name}))) AS max_bytes, "
            f"percentile_approx(bigint(octet_length({name})), array({probabilities}), 1000) AS quantiles"
        )

    table_dfs = {name: tables[name] for name in table_names}
    stats_df = union_by_name(
        _aggregate_per_column(df, name, get_string_columns(df), build_length_aggs)
        for name, df in table_dfs.items()
        if get_string_columns(df)
    )
    quantile_cols = {
        f"p{percentile}_bytes": get("quantiles", index)
        for index, percentile in enumerate(percentiles)
    }
    return stats_df.withColumns(quantile_cols).drop("quantiles")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact null, distinct and most-frequent-value counts per column, and flag candidate keys."""
    values_sql = ", ".join(f"string({quoted(name)})" for name in df.columns)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({values_sql})) AS (column_no, value)"
    )
    frequencies_df = unpivoted_df.groupBy("column_no", "value").count()
    # Add a zero-count row per column so that the columns of an empty table are still reported.
    column_numbers_df = df.sparkSession.range(
        len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS column_no")
    stats_df = (
        union_by_name([frequencies_df, column_numbers_df.withColumn("count", lit(0))])
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
    )
    return stats_df.selectExpr(
        f"{text_literal(table_name)} AS table_name",
        f"array({', '.join(map(text_literal, df.columns))})[column_no] AS column_name",
        "* EXCEPT (column_no)",
        "row_count > 0 AND distinct_count = row_count AS is_key",
    )


def stack_columns(
    tables: Tables,
    column_paths: Iterable[str],
    *extra_selectors: Callable[[DataFrame], Column],
) -> DataFrame:
    """Unpivot the given `table.column` paths into `column_path` and `value` rows, dropping null values.

    Each of `extra_selectors` selects an additional column from every table.
    """
    exprs_by_table: dict[str, list[str]] = {}
    for path in column_paths:
        table_name, name = path.split(".", 1)
        exprs_by_table.setdefault(table_name, []).append(
            f"struct({text_literal(path)} AS column_path, {quoted(name)} AS value)"
        )
    unpivoted_dfs = []
    for table_name, exprs in exprs_by_table.items():
        df = tables[table_name]
        unpivoted_dfs.append(
            df.select(
                expr(f"inline(array({', '.join(exprs)}))"),
                *(selector(df) for selector in extra_selectors),
            )
        )
    return union_by_name(unpivoted_dfs).filter("value IS NOT NULL")
