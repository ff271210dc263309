"""Helpers for reading document columns and joining per-document results back to the input."""

import uuid

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tablework.session import get_shuffle_partitions

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already configured.

    Executors and their Python workers hold several copies of each batch and retain that memory afterwards.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only the `doc_id` and `text` columns."""
    return docs.select(doc_id(), text_or_empty())


def row_key(*extra_columns: Column) -> Column:
    """Build a join key that distinguishes documents even when ids are duplicated or null.

    Rows with the same id, text and `extra_columns` share a key.
    """
    return struct(
        doc_id(), xxhash64(text_or_empty(), *extra_columns).alias("content")
    ).alias("key")


def join_results(
    docs: DataFrame, results: DataFrame, key: Column, how: str = "left"
) -> DataFrame:
    """Join `docs` to `results`, which has one row per `key`. Result columns replace same-named input columns."""
    key_col = temp_column_name()
    replaced = (
        []
        if how in ("left_semi", "left_anti")
        else [column for column in results.columns if column != "key"]
    )
    return (
        docs.withColumn(key_col, key)
        .drop(*replaced)
        .join(results.withColumnRenamed("key", key_col), key_col, how)
        .drop(key_col)
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def bounded_sample(df: DataFrame, limit: int, *hash_columns: str) -> DataFrame:
    """Deterministically sample at most `limit` rows by hashing `hash_columns`, for classifier training."""
    unit_hash = shiftrightunsigned(xxhash64(*hash_columns), 11) / float(1 << 53)
    # Pre-filter so that tasks do not each send `limit` rows to the global limit.
    return (
        df.filter(unit_hash < 2 * limit / max(df.count(), 1))
        .orderBy(unit_hash)
        .limit(limit)
    )


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by `group_col`, which holds the consecutive ids of equally sized groups.

    Groups are assigned to partitions round-robin, since hash partitioning would cause skew.
    """
    return df.repartitionById(
        min(num_groups, 4 * get_shuffle_partitions(df.sparkSession)), group_col
    ).groupBy(group_col)
