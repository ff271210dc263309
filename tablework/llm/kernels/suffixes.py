"""Suffix sampling, sorting and comparison for duplicate substring detection.

A window is a substring of the minimum duplicate length. Each window selects an anchor among its
leading positions based only on its content (a mod-minimizer; Groot Koerkamp and Pibiri, 2024).
Equal windows select the same offset, and adjacent windows usually share an anchor. Sorting only the
suffixes that start at anchors, about one in 14 for 50-byte windows, is therefore enough to find
every pair of equal windows.

A suffix is encoded as a fixed-width key: the bytes from its anchor to the end of its last window,
then the bytes from the start of its first window to the anchor, both zero-padded, then the
distances from the starts of its first and last windows to the anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablework.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    hash_columns,
    mix64,
    offsets_of,
    concat_ranges,
    find_runs,
)
from tablework.llm.kernels.texts import TextBlock, sliding_uint64


class Suffixes(NamedTuple):
    """Suffix keys as rows of bytes, each with its document ID, document variant and anchor position."""

    keys: np.ndarray
    docs: np.ndarray
    variants: np.ndarray
    positions: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(*(column.take(indices, axis=0) for column in self))

    def lots(self, salt: int) -> np.ndarray:
        """Return a pseudo-random number for each suffix, hashed from its document ID and position."""
        return hash_columns(
            [mix64(self.docs.view(np.uint64)), self.positions.astype(np.uint64)], salt
        )

    def sort_keys(self, salt: int) -> np.ndarray:
        """Return sortable byte strings with a hash tie-breaker, so that equal keys can span partitions."""
        salted_keys = np.hstack(
            [self.keys, self.lots(salt).astype(">u8").view(np.uint8).reshape(-1, 8)]
        )
        return salted_keys.view(f"S{salted_keys.shape[1]}").ravel()


@dataclass(frozen=True)
class SuffixLayout:
    """Anchor selection and key layout for windows of `length` bytes."""

    length: int

    # Number of windows processed per iteration.
    TILE = 1 << 15

    @property
    def reach(self) -> int:
        """Number of leading positions in a window that can be its anchor."""
        return min(max(1, (self.length - 7) // 2), 128)

    @property
    def lead(self) -> int:
        """Number of leading bytes of a suffix that are contained in all of its windows."""
        return self.length - self.reach + 1

    @property
    def width(self) -> int:
        return -(-(self.length + self.reach + 1) // 8) * 8

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window starting at each position."""
        starts = np.arange(len(data), dtype=np.uint32)
        if self.reach == 1:
            return starts[: len(data) - self.length + 1]
        minimizers = (
            sliding_uint64(data)[:-1] * GOLDEN_RATIO_64 & np.uint64(0xFFFFFFFF00000000)
            | starts
        )
        covered = 1
        while covered < 2 * self.reach:
            step = min(covered, 2 * self.reach - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        starts = starts[: len(data) - self.length + 1]
        anchors = minimizers[: len(starts)].astype(np.uint32)
        return anchors - (anchors - starts >= self.reach) * np.uint32(self.reach)

    def suffixes(
        self, block: TextBlock, doc_ids: np.ndarray, variants: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield the anchored suffixes of a block's texts, one tile of windows at a time."""
        data, offsets = block
        length, lookbehind = self.length, self.reach - 1
        tail_sizes = np.minimum(np.diff(offsets), length - 1)
        is_valid = np.ones(len(data), bool)
        is_valid[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
        padded = np.concatenate(
            [np.zeros(lookbehind, np.uint8), data, np.zeros(length, np.uint8)]
        )
        context_view = sliding_window_view(padded, lookbehind + length)
        lookahead_masks = (
            np.arange(length) < length - np.arange(self.reach)[:, None]
        ).view(np.uint8)
        lookbehind_masks = (
            np.arange(lookbehind) >= lookbehind - np.arange(self.reach)[:, None]
        ).view(np.uint8)

        for tile_start in range(0, len(data) - length + 1, self.TILE):
            anchors = self._anchors(
                data[tile_start : tile_start + self.TILE + length - 1]
            )
            starts, counts = find_runs(
                (anchors + np.uint32(1))
                * is_valid[tile_start : tile_start + len(anchors)]
            )
            starts, counts = (
                starts[is_valid[tile_start + starts]],
                counts[is_valid[tile_start + starts]],
            )
            max_dist = anchors[starts] - starts
            min_dist = max_dist - counts + 1
            positions = tile_start + starts + max_dist
            contexts = context_view[positions]
            keys = np.zeros((len(starts), self.width), np.uint8)
            keys[:, :length] = contexts[:, lookbehind:] * lookahead_masks[min_dist]
            keys[:, length : length + lookbehind] = (
                contexts[:, :lookbehind] * lookbehind_masks[max_dist]
            )
            keys[:, -2], keys[:, -1] = max_dist, min_dist
            doc_idx = np.searchsorted(offsets, positions, "right") - 1
            yield Suffixes(
                keys,
                doc_ids[doc_idx],
                variants[doc_idx],
                (positions - offsets[doc_idx]).astype(np.int32),
            )

    def extents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from the starts of each suffix's first and last windows to its anchor."""
        return keys[:, -2].astype(np.int32), keys[:, -1].astype(np.int32)

    def windows(self, keys: np.ndarray, distance: int) -> np.ndarray:
        """Return the windows that start `distance` bytes before the anchors, padded to whole 64-bit words."""
        windows = np.zeros((len(keys), -(-self.length // 8) * 8), np.uint8)
        end = self.length + self.reach - 1
        windows[:, :distance] = keys[:, end - distance : end]
        windows[:, distance : self.length] = keys[:, : self.length - distance]
        return windows


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows of bytes, and the start of each run of equal rows in that order.

    Implements Bentley and Sedgewick's algorithm with 64-bit words as characters. All active segments
    are partitioned at once into rows less than, equal to and greater than their pivot. Only the equal
    partition advances to the next word.
    """
    words = keys.view(">u8").astype(np.uint64)
    num_rows, width = words.shape
    order = np.empty(num_rows, np.int64)
    is_run_start = np.zeros(num_rows, bool)
    words = words.ravel()
    rng = np.random.default_rng(0)
    # A cursor is the index of a row's current word. Segments have `sizes` rows and start at `ranks` in the output.
    cursors = np.arange(num_rows) * width
    ranks, sizes, depths = (
        np.full(min(num_rows, 1), value, np.int64) for value in (0, num_rows, 0)
    )
    while len(sizes):
        starts = offsets_of(sizes)
        current = words[cursors]
        samples = current[
            starts[:-1] + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(
            samples[0].clip(samples[1:].min(axis=0), samples[1:].max(axis=0)), sizes
        )
        masks = (current < pivots, current == pivots, current > pivots)
        num_less, num_equal = (
            np.add.reduceat(mask, starts[:-1], dtype=np.int32) for mask in masks[:2]
        )
        cursors = cursors[np.concatenate([np.flatnonzero(mask) for mask in masks])]
        cursors[num_less.sum() : num_less.sum() + num_equal.sum()] += 1
        ranks = np.concatenate([ranks, ranks + num_less, ranks + num_less + num_equal])
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < width)
        done = np.flatnonzero(~is_active & (sizes > 0))
        active = np.flatnonzero(is_active)
        if len(done):
            is_active_row = np.repeat(is_active, sizes)
            row_starts = cursors[np.flatnonzero(~is_active_row)] - np.repeat(
                depths[done], sizes[done]
            )
            order[concat_ranges(ranks[done], sizes[done])] = row_starts // width
            is_run_start[ranks[done]] = True
            cursors = cursors[np.flatnonzero(is_active_row)]
        ranks = ranks[active]
        sizes = sizes[active]
        depths = depths[active]
    return order, np.flatnonzero(is_run_start)


def _sort_and_compare(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows whose key also occurs under a lower document ID, and of the rest, in key order."""
    order, run_starts = multikey_quicksort(keys)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[order], run_starts),
        np.diff(run_starts, append=len(doc_ids)),
    )
    is_duplicate = doc_ids[order] > min_doc_ids
    return order[is_duplicate], order[~is_duplicate]


def compare_bucket(
    layout: SuffixLayout, bucket: Suffixes, splitters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield (rows, starts, ends, windows) for unresolved and duplicate ranges; `windows` is None for duplicates.

    A window is unresolved if its suffix shares a prefix with one of the bucket's `splitters`, given as rows of bytes.
    """
    keys, doc_ids, _, positions = bucket
    max_dist, min_dist = layout.extents(keys)
    duplicates, remaining = _sort_and_compare(keys, doc_ids)
    first_match = np.full(len(keys), -1, np.int32)
    last_match = np.full(len(keys), layout.reach, np.int32)
    first_match[duplicates], last_match[duplicates] = (
        max_dist[duplicates],
        min_dist[duplicates],
    )

    # Unequal suffixes can still share windows if they have the same prefix, which makes them adjacent when sorted.
    prefixes = keys[remaining, : layout.lead].view(f"V{layout.lead}").ravel()
    at_boundary = np.zeros(len(keys), bool)
    for splitter in splitters:
        at_boundary[
            remaining[prefixes == splitter[: layout.lead].view(prefixes.dtype)]
        ] = True
    _, sizes = find_runs(prefixes)
    candidates = remaining[np.repeat(sizes > 1, sizes) | at_boundary[remaining]]
    for distance in range(layout.reach):
        rows = candidates[
            (min_dist[candidates] <= distance) & (distance <= max_dist[candidates])
        ]
        windows = layout.windows(keys[rows], distance)
        matched, unmatched = _sort_and_compare(windows, doc_ids[rows])
        first_match[rows[matched]] = distance
        last_match[rows[matched]] = np.minimum(last_match[rows[matched]], distance)
        unresolved = unmatched[at_boundary[rows[unmatched]]]
        if len(unresolved):
            starts = positions[rows[unresolved]] - distance
            yield rows[unresolved], starts, starts + layout.length, windows[unresolved]

    # All windows of a suffix overlap, so its duplicate windows merge into a single range.
    rows = np.flatnonzero(first_match >= 0)
    yield rows, positions[rows] - first_match[rows], positions[rows] - last_match[
        rows
    ] + layout.length, None
