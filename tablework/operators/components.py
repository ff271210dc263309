"""Connected components of rows linked, directly or transitively, by shared key values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablework.functions.names import Names, as_list
from tablework.operators.joins import join_lookup
from tablework.workspace import stage, stage_with_count


def _link_to_min_node(node_keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Link each node to the minimum node with the same key, producing n - 1 edges for n nodes instead of n * n."""
    bounds_df = node_keys_df.groupBy(*keys).agg(
        F.min("node").alias("other"), F.max("node").alias("highest")
    )
    joined_df = join_lookup(
        node_keys_df, bounds_df.filter("other < highest"), keys, "inner"
    )
    return joined_df.filter("node != other").select("node", "other")


def _merge_neighbours(adjacency_df: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `label` shared with nearby nodes, as in a contraction step of Boruvka's algorithm.

    Each node follows the minimum-weight edge for two hops, using symmetric pseudo-random weights.
    A star contracts in one iteration and a path shrinks to less than half its length.
    """
    weight_sql = f"xxhash64(least(node, other), greatest(node, other), {seed})"
    min_edges_df = stage(
        adjacency_df.groupBy("node").agg(expr(f"min_by(other, {weight_sql}) AS other"))
    )
    next_hop_df = min_edges_df.selectExpr("node AS other", "other AS onward")
    return join_lookup(min_edges_df, next_hop_df, "other").selectExpr(
        "node", "least(other, onward) AS label"
    )


def connected_components_by_key(node_keys_df: DataFrame, keys: Names) -> DataFrame:
    """Find connected components, linking the `node` values of rows with equal `keys`.

    Returns `node` and `label`, a representative node of its component. Isolated nodes are omitted.
    """
    return connected_components(_link_to_min_node(node_keys_df, as_list(keys)))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Like `connected_components_by_key`, but for a (`node`, `other`) edge list with no self-loops.

    Each iteration merges neighbours and keeps only the edges between different labels, so fully
    contracted components drop out and the graph shrinks geometrically.
    """
    edges_df, edge_count = stage_with_count(edges_df.select("node", "other"))
    label_dfs = []
    while edge_count:
        adjacency_df = edges_df.union(edges_df.select("other", "node"))
        labels_df = stage(_merge_neighbours(adjacency_df, len(label_dfs)))
        label_dfs.append(labels_df)
        other_labels_df = labels_df.toDF("other", "other_label")
        labelled_edges_df = join_lookup(
            join_lookup(edges_df, labels_df, "node"),
            other_labels_df,
            "other",
            profile=edges_df,
        )
        cross_edges_df = labelled_edges_df.filter("label != other_label")
        edges_df, edge_count = stage_with_count(
            cross_edges_df.selectExpr(
                "greatest(label, other_label) AS node",
                "least(label, other_label) AS other",
            ).distinct()
        )

    # Propagate labels from the last (smallest) iteration back to the first.
    components_df = label_dfs.pop() if label_dfs else edges_df.toDF("node", "label")
    for labels_df in reversed(label_dfs):
        relabelled_df = join_lookup(
            labels_df, components_df.toDF("label", "final"), "label"
        )
        components_df = relabelled_df.selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return components_df
