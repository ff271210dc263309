"""Feature hashing and sparse logistic regression for text classification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablework.llm.kernels.arrays import mix64, segment_ids, find_runs
from tablework.llm.kernels.texts import (
    to_text_block,
    sliding_uint64,
    hash_spans,
    is_whitespace,
    lower_ascii,
    spans_from_mask,
)

# Prefix lengths in bytes. Longer words also emit these prefixes as stems, to match inflections and misspellings.
_STEM_BYTES = range(4, 13)
_FEATURE_BITS = 44
_L2_PENALTY = 0.01


def _extract_feature_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a bit-packed (text index, hash) for each word, stem and symbol run, and the word count per text."""
    data, offsets = to_text_block(texts)
    data = lower_ascii(data)
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    symbols = spans_from_mask(~in_word & ~is_whitespace(data), offsets)
    starts, sizes, word_counts = spans_from_mask(in_word, offsets)
    rows = segment_ids(word_counts)
    parts = [
        (rows, hash_spans(data, starts, sizes)),
        (segment_ids(symbols.per_text), hash_spans(data, *symbols[:2])),
    ]
    stems = sliding_uint64(data)[starts] << 8 * (9 - _STEM_BYTES.start)
    for size in _STEM_BYTES:
        longer_idx = np.flatnonzero(sizes > size)
        rows, starts, sizes = rows[longer_idx], starts[longer_idx], sizes[longer_idx]
        stems = mix64(stems[longer_idx] + data[starts + size - 1])
        parts.append((rows, stems))
    packed = [
        rows << _FEATURE_BITS | (hashes >> 65 - _FEATURE_BITS << 1).view(np.int64)
        for rows, hashes in parts
    ]
    return np.concatenate(packed), word_counts


def _distinct_feature_pairs(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate into text indices and features. An even feature marks presence, the next odd one repetition."""
    sorted_keys = np.sort(occurrences)
    run_starts, run_lengths = find_runs(sorted_keys)
    pairs = np.sort(
        np.concatenate(
            [sorted_keys[run_starts], sorted_keys[run_starts[run_lengths > 1]] + 1]
        )
    )
    return pairs >> _FEATURE_BITS, pairs & (1 << _FEATURE_BITS) - 1


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs as two arrays."""
    return _distinct_feature_pairs(_extract_feature_occurrences(texts)[0])


class Examples(NamedTuple):
    """A feature matrix: `width` sparse binary columns with ones at (`rows`, `columns`), then the `dense` columns."""

    rows: np.ndarray
    columns: np.ndarray
    width: int
    dense: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(self.rows, weights[self.columns], len(self.dense))
            + self.dense @ weights[self.width :]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(self.columns, row_weights[self.rows], self.width),
                row_weights @ self.dense,
            ]
        )

    def with_input(self, values: np.ndarray) -> "Examples":
        return self._replace(dense=np.column_stack([self.dense, values]))


def build_dense_features(word_counts: np.ndarray) -> np.ndarray:
    """Build the intercept and a log-length feature, since longer texts match more features by chance."""
    return np.column_stack([np.ones(len(word_counts)), np.log1p(word_counts) / 5 - 1])


def vectorize_texts(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[Examples, np.ndarray]:
    """Return the feature matrix over the sorted hashes in `vocabulary`, and the word count per text."""
    occurrences, word_counts = _extract_feature_occurrences(texts)
    prefilter = np.zeros(1 << 18, bool)
    prefilter[vocabulary & len(prefilter) - 2] = True
    rows, features = _distinct_feature_pairs(
        occurrences[prefilter[occurrences & len(prefilter) - 1]]
    )
    columns = np.searchsorted(vocabulary, features).clip(max=len(vocabulary) - 1)
    in_vocab = vocabulary[columns] == features
    return (
        Examples(
            rows[in_vocab],
            columns[in_vocab],
            len(vocabulary),
            build_dense_features(word_counts),
        ),
        word_counts,
    )


def fit_logistic(
    examples: Examples,
    labels: np.ndarray,
    train_mask: np.ndarray,
    l1_penalties: np.ndarray,
    num_steps: int = 400,
) -> np.ndarray:
    """Fit class-balanced logistic regression on the `train_mask` rows by accelerated proximal gradient descent.

    Word weights are regularized by `l1_penalties`, where an infinite penalty excludes the feature. They
    are constrained to be non-negative, so benign words cannot offset toxic ones.
    """
    class_freqs = np.bincount(labels[train_mask], minlength=2) / train_mask.sum()
    row_weights = train_mask / np.maximum(2 * class_freqs, 1e-9)[labels.astype(int)]
    # Class weighting makes the gradients noisier, so scale the penalties to match.
    l1_penalties = l1_penalties * np.sqrt(np.mean(row_weights[train_mask] ** 2))
    is_active = train_mask[examples.rows] & np.isfinite(l1_penalties)[examples.columns]
    examples = examples._replace(
        rows=examples.rows[is_active], columns=examples.columns[is_active]
    )
    abs_examples = examples._replace(dense=np.abs(examples.dense))
    row_norms = np.bincount(
        examples.rows, minlength=len(labels)
    ) + abs_examples.dense.sum(axis=1)
    learning_rates = 1 / (
        abs_examples.column_sums(row_norms * row_weights) / 4 + _L2_PENALTY
    )

    weights = lookahead = np.zeros(len(learning_rates))
    for step in range(num_steps):
        grad = (
            examples.column_sums(
                (examples.probabilities(lookahead) - labels) * row_weights
            )
            + _L2_PENALTY * lookahead
        )
        grad[: examples.width] += l1_penalties
        new_weights = lookahead - learning_rates * grad
        np.maximum(new_weights[: examples.width], 0, out=new_weights[: examples.width])
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
