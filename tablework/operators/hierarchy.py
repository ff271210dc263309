"""Traversal of parent-child hierarchies that may be deep, wide or cyclic.

Pointer jumping doubles the distance traversed from each node in every iteration, so a depth of d
takes about log2(d) joins over one row per node. Ancestor lists are never materialised.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablework.operators.columns import union_by_name
from tablework.operators.joins import join_lookup
from tablework.operators.ordering import assign_blocks, running_maxima
from tablework.workspace import stage, stage_with_metrics


class Hierarchy(NamedTuple):
    """Pointer-jumping tables describing the walk from each node towards its root.

    `walks[k]` covers 2**k nodes starting at each `node`, or fewer if it reaches a root. The walk ends
    at `last` after `steps` hops, and `up` is the next ancestor, or null at a root. `low` is the
    minimum node visited, first reached after `low_steps` hops.

    `loops` holds the nodes on cycles, with the cycle's minimum node as `loop` and the `distance` to it.
    """

    walks: list[DataFrame]
    loops: DataFrame


def _double_walks(walks_df: DataFrame) -> DataFrame:
    ancestor_walks_df = walks_df.selectExpr("node AS up", "struct(*) AS onward")
    return join_lookup(walks_df, ancestor_walks_df, "up").selectExpr(
        "node",
        "coalesce(onward.last, last) AS last",
        "coalesce(steps + 1 + onward.steps, steps) AS steps",
        "onward.up AS up",
        "least(low, onward.low) AS low",
        "if(onward.low < low, steps + 1 + onward.low_steps, low_steps) AS low_steps",
    )


def _find_cycle_nodes(walks_df: DataFrame) -> DataFrame | None:
    """Return the nodes on cycles, or None if some non-terminating walks have not reached a cycle yet.

    All such walks have reached a cycle if and only if extending them just permutes their endpoints.
    """
    endpoints_df = walks_df.filter("up IS NOT NULL").selectExpr("up AS node").distinct()
    endpoint_walks_df = stage(walks_df.join(endpoints_df, "node", "left_semi"))
    if not endpoint_walks_df.selectExpr("count(*) = count(DISTINCT up)").first()[0]:
        return None
    return endpoint_walks_df.selectExpr("node", "low AS loop", "low_steps AS distance")


def build_hierarchy(edges_df: DataFrame) -> Hierarchy:
    """Build a hierarchy from one row per `node` with its `parent`. Nodes with a null or unknown parent are roots."""
    walks = [
        edges_df.selectExpr(
            "node",
            "node AS last",
            "0L AS steps",
            "parent AS up",
            "node AS low",
            "0L AS low_steps",
        )
    ]
    previous_metrics = None
    while True:
        doubled_df, metrics = stage_with_metrics(
            _double_walks(walks[-1]), open="count(up)", lows="sum(decimal(low_steps))"
        )
        walks.append(doubled_df)
        # If an iteration ends no walk and finds no new minimum, no later one will: the open walks never terminate.
        if (metrics == previous_metrics or not metrics["open"]) and (
            cycles_df := _find_cycle_nodes(doubled_df)
        ) is not None:
            return Hierarchy(walks, cycles_df)
        previous_metrics = metrics


def get_lineage(hierarchy: Hierarchy) -> DataFrame:
    """Return each `node` with its `root`, `depth` and `chain_state` ('rooted', 'in_loop' or 'below_loop')."""
    return (
        hierarchy.walks[-1]
        .join(hierarchy.loops, "node", "left")
        .selectExpr(
            "node",
            "if(up IS NULL, last, NULL) AS root",
            "if(up IS NULL, steps, NULL) AS depth",
            "CASE WHEN up IS NULL THEN 'rooted' WHEN loop IS NULL THEN 'below_loop' ELSE 'in_loop' END AS chain_state",
        )
    )


def _aggregate_subtrees(hierarchy: Hierarchy, values_df: DataFrame) -> DataFrame:
    """Compute the `size`, `total` and `height` of each node's subtree, ignoring cycle edges.

    After k iterations, a node's aggregates cover all descendants fewer than 2**k levels below it.
    They are then propagated to the ancestor 2**k levels above.
    """
    subtrees_df = values_df.selectExpr(
        "node", "1L AS size", "value AS total", "0L AS height"
    )
    cycle_nodes_df = hierarchy.loops.selectExpr("node AS last")
    for level, walks_df in enumerate(hierarchy.walks):
        # Exclude jumps whose last edge starts at a cycle node, since they leave their own tree.
        jumps_df = join_lookup(
            walks_df.filter("up IS NOT NULL").select("node", "last", "up"),
            cycle_nodes_df,
            "last",
            "left_anti",
        )
        propagated_df = subtrees_df.join(jumps_df, "node", "left").selectExpr(
            "posexplode(array(node, up)) AS (is_above, node)", "size", "total", "height"
        )
        subtrees_df = (
            propagated_df.filter("node IS NOT NULL")
            .groupBy("node")
            .agg(
                expr("sum(size) AS size"),
                expr("sum(total) AS total"),
                expr(f"max(height + is_above * {1 << level}L) AS height"),
            )
        )
    return stage(subtrees_df)


def _aggregate_cycles(subtrees_df: DataFrame, cycles_df: DataFrame) -> DataFrame:
    """Compute `size`, `total` and `height` for each cycle node over its whole cycle and the attached subtrees.

    A cycle node's subtree reaches another cycle node directly if its root is farther from the
    cycle's minimum node. Otherwise the path wraps around through the minimum node once.
    """
    members_df = assign_blocks(cycles_df.join(subtrees_df, "node"), "loop", "distance")
    cycle_totals_df = members_df.groupBy("loop").agg(
        expr("count(*) AS length"),
        expr("sum(size) AS size"),
        expr("sum(total) AS total"),
    )
    max_depths_df = running_maxima(
        members_df.drop("size", "total"), "loop", "distance", nearer="distance + height"
    )
    max_depths_df = running_maxima(
        max_depths_df, "loop", "distance", backwards=True, farther="distance + height"
    )
    return join_lookup(
        max_depths_df, cycle_totals_df, "loop", profile=members_df
    ).selectExpr(
        "node",
        "size",
        "total",
        "greatest(height, farther_before - distance, nearer_before + length - distance) AS height",
    )


def descendant_totals(hierarchy: Hierarchy, values_df: DataFrame) -> DataFrame:
    """Aggregate the descendants of each node. `values_df` has one row per `node` with a non-null `value`.

    Adds `descendants`, `descendant_total` and `descendant_depth`. A node on a cycle is not its own
    descendant, and no node is counted twice.
    """
    subtrees_df = _aggregate_subtrees(hierarchy, values_df)
    aggregates_df = union_by_name(
        [
            subtrees_df.join(hierarchy.loops, "node", "left_anti"),
            _aggregate_cycles(subtrees_df, hierarchy.loops),
        ]
    )
    summary_exprs = {
        "descendants": "size - 1",
        "descendant_total": "total - value",
        "descendant_depth": "height",
    }
    joined_df = values_df.join(aggregates_df, "node").withColumns(
        {name: expr(sql) for name, sql in summary_exprs.items()}
    )
    return joined_df.drop("size", "total", "height")
