"""Vectorized word and shingle hashing that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablework.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    hash_columns,
    mix64,
    offsets_of,
    concat_ranges,
    find_runs,
)

# Bytes of text per block, sized so that the intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 19
# Strings longer than this many bytes are hashed individually.
_SHORT_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class TextBlock(NamedTuple):
    """Texts as one array of UTF-8 bytes; text i is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Ordered byte ranges within a block, with the number of ranges per text."""

    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def to_text_block(texts: pa.Array) -> TextBlock:
    """Convert Arrow strings to a `TextBlock`, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return TextBlock(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def row_slices(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES, row_cost: int = 16
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each, counting `row_cost` bytes of overhead per row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_cost
    for start, count in zip(*find_runs(offsets_of(sizes)[:-1] // target_bytes)):
        yield slice(int(start), int(start + count))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = BLOCK_BYTES,
    row_cost: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` in its `text` column."""
    for batch in batches:
        for rows in row_slices(batch["text"], target_bytes, row_cost):
            yield batch[rows]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    active = np.flatnonzero(sizes > 8)
    for pos in range(8, _SHORT_BYTES, 8):
        remaining = sizes[active] - pos
        hashes[active] = mix64(
            hashes[active]
            ^ (chunks[starts[active] + pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        )
        active = active[remaining > 8]
    for span in active:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def spans_from_mask(
    mask: np.ndarray, offsets: np.ndarray, split_points: np.ndarray | None = None
) -> Spans:
    """Return the runs of true values in `mask`, split at text boundaries and at `split_points`."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    if split_points is not None:
        is_continuation[split_points] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    sizes = np.flatnonzero(mask & ~is_continuation[1:]) + 1 - starts
    return Spans(starts, sizes, np.diff(np.searchsorted(starts, offsets)))


def spans_to_strings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Convert spans of UTF-8 bytes to Arrow strings."""
    buffers = [
        None,
        pa.py_buffer(offsets_of(sizes)),
        pa.py_buffer(data[concat_ranges(starts, sizes)]),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase ASCII letters, and return the word hashes and word count per text."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for rows in row_slices(texts):
        data, offsets = to_text_block(texts[rows])
        starts, sizes, words_per_text = spans_from_mask(~is_whitespace(data), offsets)
        hashes.append(hash_spans(lower_ascii(data), starts, sizes))
        counts.append(words_per_text)
    return np.concatenate(hashes), np.concatenate(counts)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and their count per text. A shorter text is one shingle."""
    words, counts = word_hashes(texts)
    padded_counts = np.maximum(counts, width)
    starts = offsets_of(padded_counts)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words
    shingles = hash_columns(
        [padded[shift : shift + starts[-1]] for shift in range(width)]
    )
    return (
        shingles[concat_ranges(starts[:-1], padded_counts - width + 1)],
        padded_counts - width + 1,
    )
