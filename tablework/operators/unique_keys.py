"""INSERT IGNORE semantics for a table with multiple unique keys.

With one key, the first row per key value is accepted. With several, a row rejected on one key does
not block rows on the others, so each outcome can depend on a chain of earlier ones. Two strategies
resolve these conflicts exactly:

* Accept each row that is the first pending row on all of its keys. This is an aggregation, and it
  resolves hot keys and short chains.
* When progress stalls, group the rows into chains (connected components over shared key values)
  and process the earliest rows of each chain, up to a fixed limit, sequentially within a task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, when

from tablework.functions.names import quoted
from tablework.operators.columns import require_columns, union_by_name
from tablework.operators.components import connected_components_by_key
from tablework.operators.joins import join_lookup
from tablework.operators.ordering import assign_blocks, running_sums
from tablework.tasks.claims import grant_in_order
from tablework.workspace import stage, stage_with_count

MAX_CHAIN_ROWS = 100_000


def _explode_key_values(pending_df: DataFrame, keys: list[str]) -> DataFrame:
    values_sql = ", ".join(f"string({key})" for key in keys)
    key_count_expr = " + ".join(f"int({key} IS NOT NULL)" for key in keys)
    key_values_df = pending_df.selectExpr(
        "turn",
        f"{key_count_expr} AS needed",
        f"posexplode(array({values_sql})) AS (key_no, value)",
    )
    return key_values_df.filter("value IS NOT NULL")


def _find_first_on_all_keys(pending_df: DataFrame, keys: list[str]) -> DataFrame:
    first_per_key = _explode_key_values(pending_df, keys).groupBy("key_no", "value")
    first_per_key = first_per_key.agg(
        F.min("turn").alias("turn"), min_by("needed", "turn").alias("needed")
    )
    return (
        first_per_key.groupBy("turn", "needed")
        .count()
        .filter("count = needed")
        .select("turn")
    )


def _resolve_conflict_chains(
    pending_df: DataFrame, keys: list[str], max_chain_rows: int
) -> DataFrame:
    components_df = connected_components_by_key(
        _explode_key_values(pending_df, keys).withColumnRenamed("turn", "node"),
        ["key_no", "value"],
    )
    chains_df = pending_df.join(
        components_df.withColumnRenamed("node", "turn"), "turn", "left"
    )
    chains_df = assign_blocks(
        chains_df.withColumn("label", coalesce("label", "turn")), "label", "turn"
    )
    earliest_df = running_sums(chains_df, "label", "turn", rows="1").filter(
        f"rows_before < {max_chain_rows}"
    )
    sorted_df = (
        earliest_df.select("label", "turn", *keys)
        .repartition("label")
        .sortWithinPartitions("label", "turn")
    )
    return sorted_df.mapInArrow(grant_in_order, "turn bigint")


def _drop_conflicting_rows(
    pending_df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    remaining_df = pending_df
    for key in keys:
        remaining_df = join_lookup(
            remaining_df,
            existing_df.select(key).distinct(),
            key,
            "left_anti",
            profile=pending_df,
        )
    return remaining_df.select(*pending_df.columns)


def _select_accepted_rows(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    keys: list[str],
    max_chain_rows: int,
) -> list[DataFrame]:
    pending_df, pending_count = stage_with_count(
        _drop_conflicting_rows(
            candidates_df.dropna("all", subset=keys), existing_df, keys
        )
    )
    accepted_dfs, stalled = [], False
    while pending_count:
        if stalled:
            accepted_ids_df = _resolve_conflict_chains(pending_df, keys, max_chain_rows)
        else:
            accepted_ids_df = _find_first_on_all_keys(pending_df, keys)
        accepted_dfs.append(
            stage(pending_df.join(accepted_ids_df, "turn", "left_semi"))
        )
        pending_df, remaining_count = stage_with_count(
            _drop_conflicting_rows(pending_df, accepted_dfs[-1], keys)
        )
        # Alternate strategies, since resolving the earliest rows of each chain may unblock many rows at once.
        stalled = not stalled and remaining_count > pending_count / 2
        pending_count = remaining_count
    return accepted_dfs


def check_insert_conflicts(
    target_df: DataFrame,
    source_df: DataFrame,
    unique_keys: Sequence[str],
    order_by: str,
    max_chain_rows: int = MAX_CHAIN_ROWS,
) -> DataFrame:
    """Simulate inserting the source rows one at a time, ordered by the unique integer column `order_by`.

    Returns the source rows with `blocked_by`: the first of the single-column `unique_keys` that the
    row would violate at insert time, or null if it is accepted. Null values never conflict.
    """
    require_columns(target_df.columns, unique_keys, "the target")
    require_columns(source_df.columns, [*unique_keys, order_by], "the source")
    aliases = {f"key_{index}": name for index, name in enumerate(unique_keys)}
    alias_exprs = [f"{quoted(name)} AS {alias}" for alias, name in aliases.items()]
    existing_df = target_df.selectExpr(*alias_exprs)
    candidates_df = source_df.selectExpr(
        f"bigint({quoted(order_by)}) AS turn", *alias_exprs
    )
    accepted_dfs = _select_accepted_rows(
        candidates_df, existing_df, list(aliases), max_chain_rows
    )
    all_keys_df = union_by_name(
        [existing_df.withColumn("turn", lit(None).cast("bigint")), *accepted_dfs]
    )

    result_df = source_df.withColumn("blocked_by", lit(None).cast("string"))
    for alias, name in aliases.items():
        first_insert_df = all_keys_df.groupBy(col(alias).alias(name)).agg(
            expr("struct(min(turn) AS since) AS _held")
        )
        has_conflict = expr(
            f"_held IS NOT NULL AND (_held.since IS NULL OR _held.since < {quoted(order_by)})"
        )
        result_df = join_lookup(result_df, first_insert_df, name, profile=source_df)
        result_df = result_df.withColumn(
            "blocked_by", coalesce("blocked_by", when(has_conflict, name))
        ).drop("_held")
    return result_df.select(*map(quoted, source_df.columns), "blocked_by")
