"""Weighted MinHash signatures using DartMinHash (Christiani, 2020), and exact weighted Jaccard similarity.

Each shingle's hash seeds a Poisson process of points ("darts") on a weight-by-rank plane, identical
for all documents. A document accepts the darts below its weight for that shingle. Each dart maps to
one signature coordinate, which stores the minimum accepted rank. The probability that two documents
match in a coordinate equals their weighted Jaccard similarity.
Only low-rank darts are generated: about k ln k for k coordinates, plus one per shingle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablework.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    argsort_hashes,
    mix64,
    offsets_of,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tablework.llm.kernels.texts import shingle_hashes

_EMPTY_RANK = np.iinfo(np.uint64).max
_MATRIX_CELLS = 1 << 21
# The cumulative distribution of the number of darts in a unit square.
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(num_darts) for num_darts in range(12)]
)


class ShingleBags(NamedTuple):
    """The distinct shingles of each text and their occurrence counts, ordered by text index."""

    shingles: np.ndarray
    counts: np.ndarray
    texts: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count the occurrences of each distinct shingle per text. Every text has at least one shingle."""
    shingles, shingles_per_text = shingle_hashes(texts, shingle_size)
    text_ids = segment_ids(shingles_per_text)
    group_keys = mix64(shingles + text_ids.view(np.uint64) * GOLDEN_RATIO_64)
    order = argsort_hashes(group_keys)
    run_starts, run_lengths = find_runs(group_keys[order])
    counts = np.zeros(len(shingles), np.int64)
    counts[order[run_starts]] = run_lengths
    unique_idx = np.flatnonzero(counts)
    return ShingleBags(shingles[unique_idx], counts[unique_idx], text_ids[unique_idx])


def _split_into_layers(
    bags: ShingleBags, layer_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Explode shingles into `layer_counts` layers. Return each layer's hash, zero-based level and row in `bags`."""
    levels = concat_ranges(0, layer_counts)
    rows = segment_ids(layer_counts)
    return (
        mix64(bags.shingles[rows] + levels.view(np.uint64) * GOLDEN_RATIO_64),
        levels,
        rows,
    )


def dart_signatures(bags: ShingleBags, damping: float, num_hashes: int) -> np.ndarray:
    """Return one signature of minimum ranks per text. A shingle that occurs n times has weight n ** `damping`."""
    weights = bags.counts**damping
    layer_hashes, levels, rows = _split_into_layers(
        bags, np.ceil(weights).astype(np.int64)
    )
    weight_limits = np.ceil(np.minimum(weights[rows] - levels, 1) * 0x10000).astype(
        np.uint64
    )
    signature_offsets = bags.texts[rows] * num_hashes
    total_weights = np.bincount(bags.texts, weights)
    layer_counts = np.bincount(bags.texts[rows])
    layer_offsets = offsets_of(layer_counts)
    thresholds = (_POISSON_CDF * 0x10000).round().astype(np.int64)
    poisson_lookup = np.repeat(
        np.arange(len(thresholds), dtype=np.uint8), np.diff(thresholds, prepend=0)
    )

    signatures = np.full((len(total_weights), num_hashes), _EMPTY_RANK)
    pending = np.arange(len(total_weights))
    next_rank = np.zeros(len(total_weights), np.int64)
    target_darts = num_hashes * max(1.0, math.log(num_hashes))
    while len(pending):
        # Sample the next unit squares along the rank axis. Once a signature is full, higher ranks cannot change it.
        rank_steps = np.ceil(target_darts / total_weights[pending]).astype(np.int64)
        steps_per_layer = np.repeat(rank_steps, layer_counts[pending])
        layer_idx = np.repeat(
            concat_ranges(layer_offsets[pending], layer_counts[pending]),
            steps_per_layer,
        )
        rank = concat_ranges(
            np.repeat(next_rank[pending], layer_counts[pending]), steps_per_layer
        ).view(np.uint64)
        darts = mix64(layer_hashes[layer_idx] + rank * GOLDEN_RATIO_64)
        remaining = poisson_lookup[darts.astype(np.uint16)]
        while len(active := np.flatnonzero(remaining > 0)):
            darts = mix64(darts[active])
            layer_idx = layer_idx[active]
            rank = rank[active]
            remaining = remaining[active] - 1
            dart_ranks = rank << 32 | darts >> 32
            dart_ranks[darts & 0xFFFF >= weight_limits[layer_idx]] = _EMPTY_RANK
            coordinate = ((darts >> 16 & 0xFFFF) * np.uint64(num_hashes) >> 16).view(
                np.int64
            )
            np.minimum.at(
                signatures.reshape(-1),
                signature_offsets[layer_idx] + coordinate,
                dart_ranks,
            )
        next_rank[pending] += rank_steps
        pending = pending[(signatures[pending] == _EMPTY_RANK).any(axis=1)]
        target_darts = num_hashes
    return signatures


def weighted_jaccard(
    bags: ShingleBags, damping: float, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise weighted Jaccard similarity between the texts indexed by `left` and `right`."""
    layer_hashes, levels, rows = _split_into_layers(bags, bags.counts)
    order = argsort_hashes(layer_hashes)
    text_ids = bags.texts[rows[order]]
    levels = levels[order]
    totals = np.bincount(bags.texts, bags.counts**damping)
    starts, sizes = find_runs(layer_hashes[order])
    in_left = np.zeros(len(totals), bool)
    in_left[left] = True
    shared = np.flatnonzero(
        (sizes > 1) & np.logical_or.reduceat(in_left[text_ids], starts)
    )
    starts, sizes = starts[shared], sizes[shared]
    # A shingle's nth layer has the marginal weight of its nth occurrence, so shared layers sum to the minimum weight.
    layer_weights = np.where(
        levels[starts] == 0,
        1,
        (levels[starts] + 1) ** damping - levels[starts] ** damping,
    )

    intersection = np.zeros((len(left), len(right)))
    batch_size = max(1, _MATRIX_CELLS // len(totals))
    for batch_start in range(0, len(shared), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        incidence = np.zeros((len(totals), len(sizes[batch])))
        incidence[
            text_ids[concat_ranges(starts[batch], sizes[batch])],
            segment_ids(sizes[batch]),
        ] = 1
        intersection += (incidence[left] * layer_weights[batch]) @ incidence[right].T
    return np.where(
        left[:, None] == right,
        1,
        intersection / (totals[left, None] + totals[right] - intersection),
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]
