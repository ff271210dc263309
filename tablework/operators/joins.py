"""Skew-aware joins that keep partitions balanced when one key accounts for a large share of the rows.

No broadcast is forced. Spark broadcasts a side whose size is below the session's threshold.
Above it, hot keys are detected by sampling and salted to spread them across tasks.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, first, lit, struct, when

from tablework.errors import AmbiguousLookupError, SchemaMismatchError
from tablework.functions.names import Names, as_list, column, quoted
from tablework.session import estimate_size_bytes, get_shuffle_partitions
from tablework.workspace import stage, stage_with_metrics

SAMPLE_FRACTION = 0.01
# A key is hot if it would fill half a partition and meets both of these minimums in the sample.
MIN_HOT_SHARE = 0.001
MIN_SAMPLED_ROWS = 5
MAX_SALTS = 1024
KEY_RANGES = 128

_SALT, _SHARE = "_salt", "_share"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def _needs_skew_handling(facts_df: DataFrame, lookup_df: DataFrame) -> bool:
    """Return False if Spark will broadcast `lookup_df`, or if `facts_df` is small enough for a single task."""
    threshold = facts_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        estimate_size_bytes(facts_df) > threshold / 10
        and estimate_size_bytes(lookup_df) > threshold
    )


def _key_hash_sql(keys: list[str], like: DataFrame) -> str:
    """Build SQL that hashes the join keys, cast to their types in `like` so that hashes match on both sides."""
    dtypes = dict(like.dtypes)
    return (
        "xxhash64("
        + ", ".join(f"try_cast({quoted(key)} AS {dtypes[key]})" for key in keys)
        + ")"
    )


def _salt_counts(df: DataFrame, key_hash_sql: str) -> str | None:
    """Build SQL for the number of salts per key, based on its sampled frequency. Return None if no key is hot."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_threshold = max(MIN_HOT_SHARE, 0.5 / num_partitions)
    sample_df = df.selectExpr(f"{key_hash_sql} AS key_hash").sample(
        fraction=SAMPLE_FRACTION, seed=1
    )
    key_counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .take(1 + int(1 / hot_threshold))
    )
    sample_size = key_counts.pop(None, 0)
    keys_by_salt_count = defaultdict(list)
    for key, count in key_counts.items():
        if count >= max(MIN_SAMPLED_ROWS, hot_threshold * sample_size):
            keys_by_salt_count[
                min(
                    MAX_SALTS,
                    2 ** math.ceil(math.log2(8 * num_partitions * count / sample_size)),
                )
            ].append(f"{key}L")
    cases = [
        f"WHEN {key_hash_sql} IN ({', '.join(keys)}) THEN {salt_count}L"
        for salt_count, keys in keys_by_salt_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1L END" if cases else None


def _row_hash_sql(cols: Names) -> str:
    return f"xxhash64({', '.join(map(quoted, as_list(cols)))})"


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    profile: DataFrame | None = None,
    row_id: Names = (),
) -> DataFrame:
    """Return the same rows as `facts_df.join(lookup_df, on, how)`, handling skew from hot or null join keys.

    Fact rows with a hot key are salted, with the number of salts scaled to the key's frequency.
    Only the lookup rows for those keys are replicated, once per salt.

    `row_id` names the columns that uniquely identify a fact row. Their hash is used as the salt, which
    preserves predicate pushdown, and a join on the row id itself skips sampling. Without `row_id`, the
    salt comes from the input partition id. Either way, salting is deterministic across task retries.

    Hot keys are sampled from `facts_df`. If it is expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as `profile`.
    """
    keys = as_list(on)
    if how not in _JOIN_TYPES:
        raise ValueError(f"the join type must be one of {', '.join(_JOIN_TYPES)}")
    conflicting_cols = set(facts_df.columns) & set(lookup_df.columns) - set(keys)
    if conflicting_cols and how in ("inner", "left"):
        raise SchemaMismatchError(
            f"both sides have the column {', '.join(sorted(conflicting_cols))}"
        )

    profile = facts_df if profile is None else profile
    is_unique = row_id and set(as_list(row_id)) <= set(keys)
    salt_count_sql = (
        not is_unique
        and _needs_skew_handling(profile, lookup_df)
        and _salt_counts(profile, _key_hash_sql(keys, like=facts_df))
    )
    if not salt_count_sql:
        return facts_df.join(lookup_df, keys, how)
    salted_df = facts_df.withColumn(
        _SALT,
        expr(
            f"pmod({_row_hash_sql(row_id) if row_id else 'spark_partition_id()'}, {salt_count_sql})"
        ),
    )
    replicated_df = lookup_df.withColumn(
        _SALT, expr(f"explode(sequence(0L, {salt_count_sql} - 1))")
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def join_many_to_many(
    facts_df: DataFrame,
    other_df: DataFrame,
    on: Names,
    how: str = "left",
    profile: DataFrame | None = None,
    row_id: Names = (),
) -> DataFrame:
    """Run an inner or left `join_lookup` that also handles hot keys in `other_df`.

    Rows for those keys are hashed into buckets, and a fact row joins each bucket in a different task.
    """
    keys = as_list(on)
    profile = facts_df if profile is None else profile
    if how not in ("inner", "left"):
        raise ValueError("the join type must be inner or left")
    bucket_count_sql = _needs_skew_handling(other_df, other_df) and _salt_counts(
        other_df.dropna(subset=keys), _key_hash_sql(keys, like=other_df)
    )
    if not bucket_count_sql:
        return join_lookup(facts_df, other_df, keys, how, profile, row_id)
    bucketed_df = other_df.withColumn(
        _SHARE, expr(f"pmod({_row_hash_sql(other_df.columns)}, {bucket_count_sql})")
    )
    replicated_df = join_lookup(
        facts_df,
        bucketed_df.select(*map(quoted, keys), _SHARE).distinct(),
        keys,
        how,
        profile,
        row_id,
    )
    return join_lookup(
        stage(replicated_df), bucketed_df, [*keys, _SHARE], how, row_id=row_id
    ).drop(_SHARE)


def join_scalar_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    strict: bool = True,
    row_id: Names = (),
) -> DataFrame:
    """Add `match_count` and the columns of the single matching `lookup_df` row, like a scalar subquery.

    The lookup columns are null if there is no match. Multiple matches raise `AmbiguousLookupError`,
    or yield nulls if `strict` is False; an arbitrary match is never chosen. Duplicate lookup keys
    that match no fact row are ignored.
    """
    keys = as_list(on)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    matches_df = lookup_df.groupBy(*map(quoted, keys)).agg(
        *(
            when(F.count("*") == 1, first(column(name))).alias(name)
            for name in value_cols
        ),
        F.count("*").alias("match_count"),
    )
    joined_df = join_lookup(facts_df, matches_df, keys, row_id=row_id).fillna(
        0, "match_count"
    )
    if not strict:
        return joined_df
    staged_df, metrics = stage_with_metrics(
        joined_df, ambiguous="count_if(match_count > 1)"
    )
    if metrics["ambiguous"]:
        raise AmbiguousLookupError(
            f"{metrics['ambiguous']} rows have several matches by {', '.join(keys)}"
        )
    return staged_df


def filter_by_key_ranges(
    lookup_df: DataFrame, facts_df: DataFrame, key: str
) -> DataFrame:
    """Prune `lookup_df` to the integer `key` ranges in a small `facts_df`, using a filter Spark can push down.

    The fact keys are covered by at most `KEY_RANGES` min/max ranges. If keys increase over time, the
    scan skips most files, and a late-arriving row adds only the files around its own key.
    """
    min_key, max_key = facts_df.agg(F.min(column(key)), F.max(column(key))).first()
    if min_key is None:
        return lookup_df.filter(lit(False))
    bucket = expr(f"{quoted(key)} DIV {(max_key - min_key) // (KEY_RANGES - 1) + 1}L")
    ranges = (
        facts_df.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(column(key)), F.max(column(key)))
        .collect()
    )
    return lookup_df.filter(
        " OR ".join(
            f"{quoted(key)} >= {min_key}L AND {quoted(key)} <= {max_key}L"
            for _, min_key, max_key in ranges
        )
    )


class JoinStep(NamedTuple):
    """One step of a join chain. With `null_safe`, null keys match each other."""

    rows: DataFrame
    on: Names
    how: str = "inner"
    null_safe: bool = False


def join_chain(
    base_df: DataFrame, steps: Iterable[JoinStep], row_id: Names = ()
) -> DataFrame:
    """Apply joins in sequence, each with its own join key and type. `row_id` identifies rows of `base_df`."""
    joined_df = base_df
    for right_df, on, how, null_safe in steps:
        keys = as_list(on)
        if null_safe:
            # Wrap the keys in a struct, since struct equality treats null fields as equal.
            key_struct = struct(
                *(column(key).alias(f"k{index}") for index, key in enumerate(keys))
            )
            keyed_df = right_df.withColumn("_key", key_struct).drop(*keys)
            joined_df = join_lookup(
                joined_df.withColumn("_key", key_struct),
                keyed_df,
                "_key",
                how,
                row_id=row_id,
            ).drop("_key")
        else:
            profile = base_df if set(keys) <= set(base_df.columns) else None
            joined_df = join_lookup(joined_df, right_df, keys, how, profile, row_id)
    return joined_df


def join_totals(
    base_df: DataFrame, totals_dfs: Iterable[DataFrame], on: Names
) -> DataFrame:
    """Left-join per-key counts and sums to `base_df`, which has one row per key. Missing totals default to 0."""
    joined_df = base_df
    for totals_df in totals_dfs:
        joined_df = joined_df.join(totals_df, as_list(on), "left")
    total_cols = [
        quoted(name) for name in joined_df.columns if name not in base_df.columns
    ]
    fill_exprs = [f"coalesce({name}, 0) AS {name}" for name in total_cols]
    return joined_df.selectExpr(*map(quoted, base_df.columns), *fill_exprs)


def enrich(
    facts_df: DataFrame,
    master_df: DataFrame,
    on: Names,
    attributes: Names,
    where: str = "true",
    keep_unmatched: bool = True,
    row_id: Names = (),
) -> DataFrame:
    """Add `attributes` from the rows of `master_df` that satisfy the SQL predicate `where`."""
    lookup_df = master_df.filter(where).select(
        *map(quoted, as_list(on) + as_list(attributes))
    )
    joined_df = join_lookup(
        facts_df, lookup_df, on, "left" if keep_unmatched else "inner", row_id=row_id
    )
    return joined_df.select(*map(quoted, facts_df.columns + as_list(attributes)))


def anti_join(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    null_aware: bool = True,
    row_id: Names = (),
) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`.

    With `null_aware`, this follows SQL `NOT IN` semantics: rows with a null key are dropped unless
    `other_df` is empty, and any null key in `other_df` drops every row. Spark would evaluate that by
    broadcasting all of `other_df`; this uses a regular anti join and a single scalar flag instead.
    """
    keys_df = other_df.select(column(key))
    unmatched_df = join_lookup(
        df, keys_df.distinct(), key, "left_anti", row_id=row_id
    ).select(*map(quoted, df.columns))
    if not null_aware:
        return unmatched_df
    is_null = column(key).isNull().cast("int")
    # The maximum is null if `other_df` is empty, in which case every row is kept.
    return unmatched_df.filter(
        coalesce(keys_df.agg(F.max(is_null)).scalar() + is_null, lit(0)) == 0
    )
