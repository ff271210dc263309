"""Hashing, grouping and compression utilities for NumPy arrays."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. Column order matters."""
    combined = np.full(len(columns[0]), seed, np.uint64)
    for column in columns:
        combined *= GOLDEN_RATIO_64
        combined += column
    return mix64(combined)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into one array."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of an integer array. Segments may be empty."""
    return np.diff(offsets_of(values)[offsets_of(sizes)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal elements (or equal rows, for a matrix)."""
    is_run_start = np.ones(len(values), bool)
    changed = values[1:] != values[:-1]
    is_run_start[1:] = changed if changed.ndim == 1 else changed.any(axis=1)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def argsort_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys by their high bits. Indices are packed into the low bits so a plain sort can be used."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes. Several times faster than `argsort`."""
    order = argsort_high_bits(keys)
    presorted = keys[order]
    return (
        order
        if (presorted[1:] >= presorted[:-1]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


def group_indices_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct target with its indices in ascending order. Targets must be less than 2**32."""
    order = argsort_high_bits(targets.astype(np.uint64) << 32)
    for start, size in zip(*find_runs(targets[order])):
        yield int(targets[order[start]]), order[start : start + size]


def pack(values: np.ndarray, level: int = 1) -> bytes:
    """Compress an array so that many small records can be shuffled as a single row."""
    raw = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    return raw.size.to_bytes(8, "little") + pa.Codec("zstd", level).compress(
        raw, asbytes=True
    )


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of `pack` into a flat array."""
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(
        pa.Codec("zstd").decompress(memoryview(packed)[8:], size, asbytes=True), dtype
    )
