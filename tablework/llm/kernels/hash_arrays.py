"""Rows of counts keyed by 64-bit hashes, stored in sorted arrays that workers search without loading them.

Most rows in a shard are duplicates, so they are dictionary-encoded: each distinct row is stored once,
and its code replaces the low bits of the hash. Each entry then takes eight bytes. A shard file contains
the entry count, the sorted entries and the dictionary of distinct rows.
"""

import numpy as np
import pyarrow as pa

from tablework.llm.kernels.arrays import (
    hash_columns,
    segment_ids,
    argsort_high_bits,
    find_runs,
)
from tablework.llm.kernels.files import map_file
from tablework.tasks.files import OutputFolder

ROW_WIDTH = 4
# Half of Linux's default per-process limit on memory mappings.
MAX_MAPPED_SHARDS = 32_768


def _code_mask(dictionary_size: int) -> np.uint64:
    return np.uint64((1 << dictionary_size.bit_length()) - 1)


def write_shard(
    url: str, shard: int, parts: list[tuple[np.ndarray, np.ndarray]]
) -> None:
    """Write (hashes, rows) parts to a shard file, zero-padding narrower rows. A retry writes an equivalent file."""
    part_codes = []
    dictionaries = [np.zeros((0, ROW_WIDTH), np.int64)]
    for _, rows in parts:
        codes = (
            pa.array(hash_columns(rows.view(np.uint64).T))
            .dictionary_encode()
            .indices.to_numpy()
        )
        unique_idx = np.zeros(codes.max(initial=-1) + 1, np.int64)
        unique_idx[codes] = np.arange(len(codes))
        part_codes.append(codes + sum(map(len, dictionaries)))
        dictionaries.append(
            np.pad(rows[unique_idx], ((0, 0), (0, ROW_WIDTH - rows.shape[1])))
        )
    dictionary = np.concatenate(dictionaries)
    packed = [
        hashes & ~_code_mask(len(dictionary)) | codes.astype(np.uint64)
        for (hashes, _), codes in zip(parts, part_codes)
    ]
    entries = np.concatenate([np.zeros(0, np.uint64), *packed])
    entries.sort()
    with OutputFolder(url).create(f"{shard}.bin") as file:
        for array in (np.array([len(entries)], np.uint64), entries, dictionary):
            file.write(array.reshape(-1))


def _interpolation_search(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Find positions like `searchsorted`. Hashes are uniformly distributed, so interpolation reads far fewer pages."""
    scale = len(entries) / 2**64
    idx = ((keys >> 1).view(np.int64) * (2 * scale)).astype(np.int64)
    for _ in range(3):
        idx += ((keys - entries.take(idx, mode="clip")).view(np.int64) * scale).astype(
            np.int64
        )
    idx -= 8
    for step in (8, 4, 2, 1):
        idx += step * (entries.take(idx + (step - 1), mode="clip") < keys)
    misses = np.flatnonzero(
        (entries.take(idx, mode="clip") < keys)
        | (entries.take(idx - 1, mode="clip") >= keys)
    )
    idx[misses] = np.searchsorted(entries, keys[misses])
    return idx


class HashArrays:
    """A reader that lazily memory-maps a folder's shards, keeping at most `max_mapped` mapped at a time."""

    def __init__(self, url: str, max_mapped: int = MAX_MAPPED_SHARDS):
        self._url = url
        self._max_mapped = max_mapped
        self._shards = {}

    def _open(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self._shards:
            if len(self._shards) >= self._max_mapped:
                # Evict the most recently mapped shard: lookups scan shards in order, so it will be reused last.
                self._shards.popitem()
            data = np.frombuffer(map_file(self._url, f"{shard}.bin"), np.uint64)
            entries, dictionary = np.split(data[1:], [int(data[0])])
            self._shards[shard] = entries, dictionary.view(np.int64).reshape(
                -1, ROW_WIDTH
            )
        return self._shards[shard]

    def find(
        self, shards: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching rows (zeros if missing) and each hash's row index. Duplicate hashes share a lookup."""
        shard_bits = int(shards.max(initial=1)).bit_length()
        order = argsort_high_bits(
            shards.view(np.uint64) << 64 - shard_bits | hashes >> shard_bits
        )
        run_starts, run_lengths = find_runs(hashes[order])
        row_idx = np.empty(len(order), np.int64)
        row_idx[order] = segment_ids(run_lengths)
        shards = shards[order[run_starts]]
        hashes = hashes[order[run_starts]]

        rows = np.zeros((len(hashes), ROW_WIDTH), np.int64)
        for start, size in zip(*find_runs(shards)):
            entries, dictionary = self._open(int(shards[start]))
            if len(entries):
                mask = _code_mask(len(dictionary))
                keys = hashes[start : start + size] & ~mask
                codes = (
                    entries.take(_interpolation_search(entries, keys), mode="clip")
                    ^ keys
                )
                found = np.flatnonzero(codes <= mask)
                rows[start + found] = dictionary.take(
                    codes[found].view(np.int64), axis=0
                )
        return rows, row_idx
