"""Test fingerprints against the exact Jaccard similarity of shingle sets."""

import statistics

import pytest
from pyspark.sql.functions import col, collect_list

from tablework.llm.fingerprints import Fingerprinter, as_hex, fingerprint_documents
from tests.llm.corpus import make_edge_case_rows


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("size", [8, 1000])
def test_estimates_are_unbiased_for_sparse_and_full_bins(frame, bits, size):
    def make_text(pair_id, start):
        return " ".join(
            f"w{pair_id}x{word_id}" for word_id in range(start, start + size + 4)
        )

    shifts = [0, size // 4, size // 2, size]
    rows = [
        (
            (size - shift) / (size + shift),
            make_text(pair_id, 0),
            make_text(pair_id, shift),
        )
        for shift in shifts
        for pair_id in range(100)
    ]
    fingerprinter = Fingerprinter(bits=bits)
    similarity = fingerprinter.likeness(
        fingerprinter.of(col("a")), fingerprinter.of(col("b"))
    )
    estimates_df = (
        frame("exact double, a string, b string", rows)
        .groupBy("exact")
        .agg(collect_list(similarity))
    )
    for exact_jaccard, estimates in estimates_df.collect():
        assert statistics.mean(estimates) == pytest.approx(
            exact_jaccard, abs=0.035 if bits == 1 else 0.015
        )
        assert statistics.pstdev(estimates) < (0.08 if bits == 1 else 0.05)
        assert 0 <= min(estimates) <= max(estimates) <= 1


def test_only_texts_with_the_same_shingles_share_a_fingerprint(documents):
    rows = [*make_edge_case_rows(), (1, "two\nWORDS")]
    fingerprinted_rows = (
        fingerprint_documents(documents(rows))
        .select("text", as_hex(col("fingerprint")))
        .collect()
    )
    assert len(fingerprinted_rows) == len(rows) and {
        len(fingerprint) for _, fingerprint in fingerprinted_rows
    } == {256}
    pairs = {
        (tuple((text or "").encode().lower().split()), fingerprint)
        for text, fingerprint in fingerprinted_rows
    }
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_handles_empty_input_and_rejects_invalid_bin_count(documents):
    assert fingerprint_documents(documents([])).collect() == []
    with pytest.raises(ValueError):
        Fingerprinter(bins=10)
