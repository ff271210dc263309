"""Single-pass estimates for planning an extraction, a table copy or a new schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablework.operators.columns import union_by_name
from tablework.operators.profile import length_quantiles, stack_columns
from tablework.operators.sketches import (
    approx_range_boundaries,
    approx_frequent_values,
    key_sketch_agg,
    estimate_overlaps,
)
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase, Tables

ROUTING_KEYS = (
    "trade_lines.goods_id",
    "trades.merchant_id",
    "trades.member_id",
    "settlements.merchant_id",
    "goods.sharding_key",
)
RANGE_KEYS = (
    "trades.trade_id",
    "trades.merchant_id",
    "trade_lines.goods_id",
    "settlements.merchant_id",
)
TABLES_WITH_GOODS = ("goods", "goods_bak", "goods_skus", "trade_lines")
TABLES_WITH_TEXT = ("merchants", "members", "goods", "trades")


def estimate_key_overlaps(
    tables: Tables, table_names: Sequence[str], key: str, sketch_table: Table
) -> DataFrame:
    """Store a sketch of each table's `key` column and use the sketches to estimate pairwise key overlap."""
    sketches = union_by_name(
        tables[name].agg(lit(name).alias("name"), key_sketch_agg(key).alias("summary"))
        for name in table_names
    )
    overlaps = estimate_overlaps(sketch_table.replace(sketches), table_names)
    return overlaps.withColumnsRenamed(
        {"left_name": "left_table", "right_name": "right_table"}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: values in roughly 1% or more of a table's rows, which would skew a shard or range."""
    keys = stack_columns(FolderDatabase(spark, data_dir), ROUTING_KEYS).toDF(
        "key_column", "key_value"
    )
    return approx_frequent_values(keys, "key_column", "key_value", min_share=0.01)


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate boundaries that split skewed keys into ten ranges with roughly equal row counts."""
    keys = stack_columns(FolderDatabase(spark, data_dir), RANGE_KEYS).toDF(
        "key_column", "key_value"
    )
    return approx_range_boundaries(keys, "key_column", "key_value", ranges=10)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product id overlap for each pair of tables, to predict a copy's inserts and key conflicts."""
    sketch_table = create_work_table(spark, "key_summaries")
    return estimate_key_overlaps(
        FolderDatabase(spark, data_dir), TABLES_WITH_GOODS, "goods_id", sketch_table
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate byte-length quantiles of text columns, since the maximum is a poor guide to column width."""
    return length_quantiles(FolderDatabase(spark, data_dir), TABLES_WITH_TEXT)
