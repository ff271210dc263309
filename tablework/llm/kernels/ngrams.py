"""Counts and probabilities for interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

N-grams are matrices with one row of word hashes per position. The stored rows are:

- for a unigram: its adjusted count and its raw count
- for a higher-order n-gram: its adjusted count
- for a context: the sum of its continuations' adjusted counts, and how many of those are 1, 2 and 3+

An adjusted count is the number of distinct words that precede an n-gram. N-grams of the highest
order, and those that begin a text, keep their raw count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablework.llm.kernels.arrays import (
    hash_columns,
    argsort_hashes,
    mix64,
    offsets_of,
    concat_ranges,
    find_runs,
)
from tablework.llm.kernels.hash_arrays import HashArrays
from tablework.llm.kernels.texts import word_hashes

BEGIN = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0x13198A2E03707344)
SLOTS = 1 << 16

_CONTEXT_SEED = 1 << 32
# The most common context row. It is not stored, since the context's own n-gram entry shows that it was seen.
_SINGLETON_ROW = (1, 1, 0, 0)
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def token_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window of `order` tokens ending at each word and `END` marker, and the token count per text."""
    words, word_counts = word_hashes(texts)
    offsets = offsets_of(word_counts + order)
    tokens = np.full(offsets[-1], BEGIN)
    tokens[concat_ranges(offsets[:-1] + order - 1, word_counts)] = words
    tokens[offsets[1:] - 1] = END
    positions = concat_ranges(offsets[:-1], word_counts + 1)
    return (
        np.stack([tokens[shift:][positions] for shift in range(order)]),
        word_counts + 1,
    )


def assign_slots(words: np.ndarray) -> np.ndarray:
    """Assign each word to one of the `SLOTS` hash buckets used to measure word frequency for sharding."""
    return words.astype(np.uint16)


def _scale_hashes(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    return (hashes >> 32) * num_buckets >> 32


@dataclass(frozen=True)
class Sharding:
    """The partitioning scheme for counting and storing rows, with three groups of `size` shards each.

    The first group partitions n-grams by their second-to-last word, which they share with their suffixes
    and contexts, so that one task can derive all of them. To limit skew, a frequent word is salted across
    `salts` shards by the next word, and its context rows are then aggregated in the third group.
    Unigram rows are aggregated in the second group.
    """

    size: int
    salts: np.ndarray

    def is_spread(self, prev_words: np.ndarray) -> np.ndarray:
        return self.salts[assign_slots(prev_words)] > 1

    def of_ngrams(self, ngrams: np.ndarray) -> np.ndarray:
        salt = _scale_hashes(ngrams[-1], self.salts[assign_slots(ngrams[-2])])
        return _scale_hashes(mix64(ngrams[-2] + salt), self.size).view(np.int64)

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        return self.size + _scale_hashes(mix64(hashes), self.size).view(np.int64)

    def of_spread_contexts(self, hashes: np.ndarray) -> np.ndarray:
        return self.size + self.of_words(hashes)

    def of_contexts(self, prev_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        shards = _scale_hashes(mix64(prev_words), self.size).view(np.int64)
        salted_idx = np.flatnonzero(self.is_spread(prev_words))
        shards[salted_idx] = self.of_spread_contexts(hashes[salted_idx])
        return shards


def sum_by_hash(
    hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by hash and return each group's representative index, sum of values and size."""
    order = argsort_hashes(hashes)
    starts, sizes = find_runs(hashes[order])
    prefix_sums = values.take(order, axis=0).cumsum(axis=0)[starts + sizes - 1]
    return order[starts], np.diff(prefix_sums, axis=0, prepend=0), sizes


def merge_ngrams(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (n-grams, counts) parts into distinct n-grams with total counts. Clears `parts`."""
    ngrams, counts = (np.concatenate(columns, axis=-1) for columns in zip(*parts))
    parts.clear()
    unique_idx, counts, _ = sum_by_hash(hash_columns(ngrams), counts)
    return ngrams.take(unique_idx, axis=1), counts


def adjusted_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (n-grams, adjusted counts, raw counts) for each order down to unigrams, given distinct windows."""
    adjusted = counts
    while len(ngrams) > 1:
        valid_idx = np.flatnonzero(ngrams[1] != BEGIN)
        yield ngrams.take(valid_idx, axis=1), adjusted[valid_idx], counts[valid_idx]
        unique_idx, counts, predecessor_counts = sum_by_hash(
            hash_columns(ngrams[1:]), counts
        )
        ngrams = ngrams[1:].take(unique_idx, axis=1)
        adjusted = np.where(ngrams[0] == BEGIN, counts, predecessor_counts)
    yield ngrams, adjusted, counts


def ngram_hashes(ngrams: np.ndarray) -> np.ndarray:
    return hash_columns(ngrams, len(ngrams))


def context_hashes(ngrams: np.ndarray) -> np.ndarray:
    return hash_columns(ngrams[:-1], _CONTEXT_SEED + len(ngrams))


def context_rows(
    ngrams: np.ndarray, adjusted: np.ndarray, is_salted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the n-grams' context hashes and rows, and a mask of rows that are partial aggregates due to salting."""
    hashes = context_hashes(ngrams)
    order = argsort_hashes(hashes)
    starts, sizes = find_runs(hashes[order])
    adjusted = adjusted[order]
    is_salted = is_salted[order[starts]]
    stored = np.flatnonzero((sizes > 1) | (adjusted[starts] > 1) | is_salted)
    starts, ends = starts[stored], (starts + sizes)[stored]
    prefix_sums = map(
        offsets_of, (adjusted, adjusted == 1, adjusted == 2, adjusted > 2)
    )
    return (
        hashes[order[starts]],
        np.column_stack([sums[ends] - sums[starts] for sums in prefix_sums]),
        is_salted[stored],
    )


def tally(adjusted: np.ndarray, counts: np.ndarray) -> dict[str, int]:
    """Return one shard's partial totals for an order. `n1` to `n4` count the n-grams with that adjusted count."""
    count_freqs = {
        f"n{count}": int(np.count_nonzero(adjusted == count)) for count in range(1, 5)
    }
    return count_freqs | {
        "distinct": len(adjusted),
        "adjusted": int(adjusted.sum()),
        "tokens": int(counts.sum()),
    }


def discounts(totals: dict[str, int]) -> np.ndarray:
    """Estimate the Kneser-Ney discounts for adjusted counts of 0, 1, 2 and 3+."""
    count_freqs = np.array([totals[f"n{count}"] for count in range(1, 5)], float)
    counts = np.arange(1, 4)
    if count_freqs.all():
        estimates = (
            counts
            - (counts + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


def token_probabilities(
    windows: np.ndarray,
    arrays: HashArrays,
    sharding: Sharding,
    totals: list[dict[str, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability and raw count of each window's last token. The windows must cover whole texts."""
    unigrams = totals[0]
    discount = discounts(totals[0])
    if not unigrams["tokens"]:
        return np.ones(windows.shape[1]), np.zeros(windows.shape[1], np.int64)
    rows, row_idx = arrays.find(sharding.of_words(windows[-1]), windows[-1])
    # Redistribute the discounted mass uniformly over the vocabulary plus one unknown token.
    backoff = discount[1:] @ (
        unigrams["n1"],
        unigrams["n2"],
        unigrams["distinct"] - unigrams["n1"] - unigrams["n2"],
    )
    mass = (
        rows[:, 0]
        - discount[rows[:, 0].clip(max=3)]
        + backoff / (unigrams["distinct"] + 1)
    )
    probs = (mass / unigrams["adjusted"])[row_idx]
    counts = rows[:, 1][row_idx]

    is_text_start = windows[-2] == BEGIN
    has_context = np.roll(counts > 0, 1) | is_text_start
    for order in range(2, len(windows) + 1):
        positions = np.flatnonzero(has_context)
        discount = discounts(totals[order - 1])
        ngrams = windows[-order:].take(positions, axis=1)
        hashes = context_hashes(ngrams)
        contexts, context_idx = arrays.find(
            sharding.of_contexts(ngrams[-2], hashes), hashes
        )
        is_stored = contexts[:, 0] > 0
        context_totals = np.where(is_stored, contexts[:, 0], _SINGLETON_ROW[0])[
            context_idx
        ]
        backoff = np.where(is_stored, contexts @ discount, discount @ _SINGLETON_ROW)[
            context_idx
        ]
        rows, row_idx = arrays.find(sharding.of_ngrams(ngrams), ngram_hashes(ngrams))
        adjusted = rows[:, 0][row_idx]
        probs[positions] = (
            adjusted - discount[adjusted.clip(max=3)] + backoff * probs[positions]
        ) / context_totals

        is_known = np.zeros(len(is_text_start), bool)
        is_known[positions] = adjusted > 0
        has_context = np.roll(is_known, 1) & ~is_text_start
    return probs, counts
