"""Salted stream-stream joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tablework.functions.names import column

# Streaming state is keyed by salt, so this value must not change for the lifetime of a checkpoint.
NUM_SALT_BUCKETS = 1024

_SALT_COLUMN = "_salt"


def join_streams(
    fact_df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: str
) -> DataFrame:
    """Inner join two streams on `join_key`. Either side may arrive first, with no limit on the delay.

    A stream cannot be sampled for hot keys in advance, so every fact row is salted by its `row_id`.
    Each lookup row is replicated only to the salt buckets that contain fact rows with its key: none
    for a key without fact rows, and at most `NUM_SALT_BUCKETS` for a hot key. Null keys never match.
    """
    salted_df = fact_df.filter(column(join_key).isNotNull()).withColumn(
        _SALT_COLUMN, pmod(xxhash64(column(row_id)), lit(NUM_SALT_BUCKETS))
    )
    salted_keys_df = salted_df.select(column(join_key), _SALT_COLUMN).dropDuplicates()
    return salted_df.join(
        salted_keys_df.join(lookup_df, join_key), [join_key, _SALT_COLUMN]
    ).drop(_SALT_COLUMN)
