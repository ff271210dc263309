"""Compact MinHash fingerprints for estimating the similarity of two documents.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each word shingle once and keeps the
minimum hash per bin. Empty bins are filled from non-empty ones by optimal densification (Shrivastava,
2017). Only a few low bits of each bin are stored (Li and Koenig, 2010), and the estimate is
corrected for random collisions. No shuffle is required.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from tablework.llm.documents import configure_arrow_batch_size, text_or_empty
from tablework.llm.kernels.arrays import mix64, segment_ids
from tablework.llm.kernels.texts import row_slices, shingle_hashes

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes b-bit MinHash fingerprints with `bins` bins of `bits` bits each.

    Shingles are `shingle_words` words long and ignore ASCII case.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and all bins must fill whole 64-bit words"
            )

    def _minima(self, texts: pa.Array, probes: np.ndarray) -> np.ndarray:
        """Compute the minimum hash per text and bin, filling each empty bin from the first non-empty bin it probes."""
        shingles, counts = shingle_hashes(texts, self.shingle_words)
        bin_ids = ((shingles >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY)
        np.minimum.at(min_hashes, segment_ids(counts) * self.bins + bin_ids, shingles)

        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY)
        bin_ids = empty_indices % self.bins
        for probe in probes:
            if not len(empty_indices):
                break
            densified[empty_indices] = probed_hashes = min_hashes[
                empty_indices - bin_ids + probe[bin_ids]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY)
            empty_indices = empty_indices[still_empty]
            bin_ids = bin_ids[still_empty]
        return densified.reshape(-1, self.bins)

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        # Rehash with the bin index so random collisions stay independent across bins filled from the same source bin.
        low_bits = mix64(
            min_hashes + np.arange(self.bins, dtype=np.uint64)
        ) & np.uint64((1 << self.bits) - 1)
        shifted = low_bits.reshape(-1, 64 // self.bits) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(shifted, axis=1).view(np.int64)

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of `text` as an array of 64-bit words.

        A text shorter than the shingle size is treated as a single shingle. Null, empty and blank
        texts therefore share one fingerprint, which is not similar to any other.
        """

        @arrow_udf("array<long>")
        def fingerprint(texts: pa.Array) -> pa.Array:
            # Each bin has its own fixed pseudo-random probe sequence over all bins.
            probes = (
                mix64(np.arange(self.bins**2, dtype=np.uint64))
                .reshape(self.bins, -1)
                .argsort(axis=0)
            )
            chunks = [
                self._pack(self._minima(texts[rows], probes))
                for rows in row_slices(texts, row_cost=self.bins)
            ]
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * (
                self.bins * self.bits // 64
            )
            return pa.ListArray.from_arrays(offsets, np.concatenate(chunks))

        return fingerprint(text)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = lit(
            int(
                np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).view(
                    np.int64
                )
            )
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = [
                shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        mismatched_bins = aggregate(
            zip_with(first, second, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        similarity = 1 - mismatched_bins / (self.bins * (1 - 0.5**self.bits))
        return when(similarity < 0, 0.0).otherwise(similarity)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a `fingerprint` column. Identical texts get the same fingerprint across runs."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("fingerprint", fingerprinter.of(text_or_empty()))
