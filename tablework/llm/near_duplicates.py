"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification.

Identical texts are first collapsed into one node. Nodes whose signatures match in a band share a bucket.
Buckets are never capped or expanded into pairs. Instead:

1. Every node is compared with the most central node of each of its buckets. This connects most groups.
2. In a bucket that still contains several groups, the nodes outside its largest group are compared
   with all of its nodes.

Both passes run in tiles of bounded size, which emit only the spanning edges needed to connect their
matches. Any two similar texts that share a bucket therefore end up in the same group.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from tablework.llm.documents import (
    join_results,
    row_key,
    temp_column_name,
    configure_arrow_batch_size,
    text_or_empty,
)
from tablework.llm.kernels.arrays import hash_columns
from tablework.llm.kernels.darts import (
    dart_signatures,
    build_shingle_bags,
    spanning_edges,
    weighted_jaccard,
)
from tablework.llm.kernels.texts import row_slices
from tablework.operators.components import connected_components
from tablework.operators.joins import join_lookup
from tablework.tasks.files import iter_rows
from tablework.workspace import Scratch, stage

# Each node counts as at least 1 / _TILE_ROWS of a tile's side, which bounds the row count as well as the bytes.
_TILE_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts are compared by the weighted Jaccard similarity of their word shingles, with ASCII letters
    lowercased. A shingle that occurs n times has weight n ** `damping`, so 0 compares sets and 1 compares
    counts. The default bands detect a pair at the threshold with probability 0.9998. `tile_bytes` is the
    amount of text on one side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    damping: float = 0.5
    bands: int = 36
    band_rows: int = 7
    tile_bytes: int = 1 << 21

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.damping <= 1):
            raise ValueError("the threshold and the damping lie between 0 and 1")


def _compute_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, text `digest`, `load` as a fraction of a tile, and LSH `buckets`."""
    signature_length = likeness.bands * likeness.band_rows

    @arrow_udf("array<long>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        hashes = []
        for rows in row_slices(texts, 1 << 18, row_cost=16 * signature_length):
            bags = build_shingle_bags(texts[rows], likeness.shingle_words)
            bands = dart_signatures(bags, likeness.damping, signature_length).reshape(
                -1, likeness.band_rows
            )
            hashes.append(hash_columns(bands.T).view(np.int64))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * likeness.bands
        return pa.ListArray.from_arrays(offsets, np.concatenate(hashes))

    text = text_or_empty()
    load = least(lit(1.0), octet_length(text) / likeness.tile_bytes + 1 / _TILE_ROWS)
    return docs.select(row_key(), unhex(sha2(text, 256)), load, hash_bands(text)).toDF(
        "key", "digest", "load", "buckets"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and `bucket`, with the bucket's `size`, excluding singleton buckets."""
    entries = nodes.select("node", "load", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    return join_lookup(
        entries, bucket_sizes.filter("size > 1"), "bucket", "inner", row_id="node"
    )


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pair each bucket's `leader` with every other node in the bucket.

    The leader is the node whose buckets have the largest total size. Among many variants of one
    text this is the original, which they resemble even if they do not resemble each other.
    """
    centrality = members.groupBy("node").agg(F.sum("size").alias("company"))
    leaders = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(expr("max(struct(company, node)).node AS leader"))
    )
    return join_lookup(
        members.drop("size"), leaders, "bucket", "inner", row_id="node"
    ).filter("node != leader")


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with a leader on the left and the candidates from all of its buckets on the right."""
    candidates = members.select("leader", "node", "load").distinct()
    leaders = candidates.groupBy("leader").agg(
        ceil(F.sum(col("load").cast("decimal(9,8)"))).alias("parts")
    )
    right = join_lookup(
        candidates, leaders, "leader", "inner", profile=members, row_id="node"
    ).selectExpr(
        "xxhash64(leader, bigint(pmod(xxhash64(node), parts))) AS tile",
        "node",
        "false AS is_left",
        "true AS is_right",
    )
    left = leaders.selectExpr(
        "leader", "explode(sequence(0L, bigint(parts) - 1)) AS part"
    ).selectExpr(
        "xxhash64(leader, part) AS tile",
        "leader AS node",
        "true AS is_left",
        "false AS is_right",
    )
    return left.union(right).withColumn("label", col("node"))


def _build_remainder_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare the nodes outside each bucket's largest `label` group with all of its nodes."""
    groups = members.groupBy("bucket", "label").agg(
        F.sum(col("load").cast("decimal(9,8)")).alias("load")
    )
    grids = groups.groupBy("bucket").agg(
        expr("max(struct(load, label)).label AS largest"),
        expr("bigint(ceil(sum(load) - max(load))) AS height"),
        expr("bigint(ceil(sum(load))) AS width"),
    )
    grid_positions = join_lookup(
        members, grids.filter("height > 0"), "bucket", "inner", row_id="node"
    ).selectExpr(
        "*",
        "if(label = largest, -1, pmod(xxhash64(node), height)) AS own_row",
        "pmod(xxhash64(node), width) AS own_column",
    )
    cells_expr = """array_union(
        transform(sequence(0, height - 1), row -> row * width + own_column),
        if(own_row < 0, array(), sequence(own_row * width, own_row * width + width - 1)))"""
    return grid_positions.withColumn("cell", explode(expr(cells_expr))).selectExpr(
        "xxhash64(bucket, cell) AS tile",
        "node",
        "cell DIV width = own_row AS is_left",
        "cell % width = own_column AS is_right",
        "label",
    )


def _check(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_edges(tile: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
        _, is_left, is_right, labels, texts = zip(*tile)
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_right)
        labels = np.array(labels)
        bags = build_shingle_bags(
            pa.array(texts, pa.large_binary()), likeness.shingle_words
        )
        rows, columns = np.nonzero(
            weighted_jaccard(bags, likeness.damping, left, right)
            >= likeness.threshold - _ROUNDING_TOLERANCE
        )
        return spanning_edges(labels[left[rows]], labels[right[columns]])

    for edges in batched(
        (
            find_edges(tile)
            for _, tile in groupby(iter_rows(batches), key=lambda row: row[0])
        ),
        1000,
    ):
        yield pa.record_batch(list(map(np.concatenate, zip(*edges))), ["node", "other"])


def _groups_in(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each tile and map each matched label, as `node`, to its connected component's `label`."""
    tile_texts = join_lookup(tiles, texts, "node", "inner", row_id="tile")
    partitioned = tile_texts.select(
        "tile", "is_left", "is_right", "label", "text"
    ).repartition("tile")
    ordered = partitioned.sortWithinPartitions("tile")
    return connected_components(
        ordered.mapInArrow(
            partial(_check, likeness), "node long, other long"
        ).distinct()
    )


def _relabel(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(rows, label_mapping.toDF("label", "merged"), "label")
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def _assign_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Stage and return each distinct `key` with `keeper` (the key of its group's first row) and `group_size`."""
    configure_arrow_batch_size(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.stage(_compute_signatures(docs, likeness))
        deduplicated = signatures.groupBy("digest").agg(
            expr("min(struct(key.doc_id IS NULL AS is_last, key)) AS first"),
            count("*").alias("rows"),
            *(first(name).alias(name) for name in ("load", "buckets")),
        )
        nodes = scratch.stage(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        members = scratch.stage(
            _with_leaders(scratch.stage(_find_shared_buckets(nodes)))
        )

        candidates = nodes.join(
            members.select(explode(array("node", "leader")).alias("node")).distinct(),
            "node",
        )
        doc_texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
        texts = scratch.stage(
            doc_texts.join(candidates.select("first.key", "node"), "key")
            .dropDuplicates(["key"])
            .drop("key")
        )

        leader_groups = scratch.stage(
            _groups_in(_build_leader_tiles(members), texts, likeness)
        )
        labelled_members = scratch.stage(
            _relabel(members.withColumn("label", col("node")), leader_groups)
        )
        merged_groups = _groups_in(
            _build_remainder_tiles(labelled_members), texts, likeness
        )
        initial_labels = nodes.select(
            "digest", "first", "rows", col("node").alias("label")
        )
        final_labels = scratch.stage(
            _relabel(_relabel(initial_labels, leader_groups), merged_groups)
        )

        groups = final_labels.groupBy("label").agg(
            F.min("first").key.alias("keeper"), F.sum("rows").alias("group_size")
        )
        digest_groups = join_lookup(
            final_labels.select("digest", "label"), groups, "label", "inner"
        )
        rows = join_lookup(
            signatures.select("key", "digest").distinct(),
            digest_groups,
            "digest",
            "inner",
            profile=signatures,
        )
        return stage(rows.select("key", "keeper", "group_size"))


def mark_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `group_id` (the lowest `doc_id` among exact and near duplicates), `group_size` and `is_duplicate`.

    Groups are the connected components of the similarity graph. `is_duplicate` is false for a group's
    first row and for rows with the same ID and text as that row. Ties on ID are broken by text hash.
    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one group.
    """
    groups = _assign_groups(docs, likeness).selectExpr(
        "key",
        "keeper.doc_id AS group_id",
        "group_size",
        "key != keeper AS is_duplicate",
    )
    return join_results(docs, groups, row_key())


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the first row of each `mark_near_duplicates` group, breaking ties on both ID and text arbitrarily."""
    key_col = temp_column_name()
    canonical_keys = (
        _assign_groups(docs, likeness)
        .filter("key = keeper")
        .select(col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
