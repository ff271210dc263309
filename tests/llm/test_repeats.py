"""Tests for repeated substring detection against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.llm.kernels.suffixes import multikey_quicksort
from tablework.llm.queries import repeated_passages
from tablework.llm.repeats import remove_repeats, mark_repeats
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, data_dir, read_sample_rows


def find_reference_repeated_spans(rows, min_bytes):
    """Yield each row's document ID, repeated spans and the bytes outside those spans."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked, reverse=True):
        min_rank_by_window.update(
            dict.fromkeys(
                (
                    data[start : start + min_bytes]
                    for start in range(len(data) - min_bytes + 1)
                ),
                rank,
            )
        )
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if min_rank_by_window[data[start : start + min_bytes]] < rank:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 256, 2**63, 2**64 - 1])] * 3), max_size=80
    )
)
def test_multikey_quicksort_sorts_and_finds_equal_runs(rows):
    order, run_starts = multikey_quicksort(
        np.array(rows, ">u8").reshape(-1, 3).view(np.uint8)
    )
    assert sorted(order) == list(range(len(rows))) and [
        rows[n] for n in order
    ] == sorted(rows)
    assert [rows[n] for n in order[run_starts]] == sorted(set(rows))


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "bucket_suffixes": 150, "buckets_per_scan": 250},
        {"min_bytes": 21, "bucket_suffixes": 700},
        {"min_bytes": 6, "bucket_suffixes": 9000},
    ],
)
def test_spans_match_brute_force_reference(documents, as_if_large, options):
    rng = random.Random(1)
    passage = generate_text(1, 60) + " é中"
    slices = [
        (rng.randrange(len(passage)), rng.choice([49, 50, 51, 75, 200]))
        for _ in range(200)
    ]
    texts = [
        f"{generate_text(n + 200, 9)}{passage[start : start + size]}{generate_text(n + 500, 5)}"
        for n, (start, size) in enumerate(slices)
    ]
    texts += (
        [f"{n} {passage[:70]}{n}" for n in range(400)]
        + ["\0" * size for size in (49, 60, 50)]
        + ["x" * 70, "la " * 40]
    )
    texts += ["".join(rng.choices("ab", [15, 1], k=150)) for _ in range(40)]
    rng.shuffle(texts)
    rows = (
        list(enumerate(texts, -300))
        + make_edge_case_rows()
        + [(None, passage), (1101, passage), (2000, generate_text(-1, 90_000)[-99:])]
    )

    marked = mark_repeats(documents(rows), **options).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.repeated_spans)), bytes(row.kept))
        for row in marked
    ]
    assert_rows_equal(actual, find_reference_repeated_spans(rows, options["min_bytes"]))
    assert all(
        row.n_removed + len(row.kept) == len((row.text or "").encode())
        for row in marked
    )


def test_remove_repeats_keeps_first_occurrences_and_valid_utf8(documents):
    docs = documents(
        [(1, "shared é shared é"), (2, "a shared è b"), (3, None), (4, "shared é")]
    )
    deduplicated_df = remove_repeats(docs, min_bytes=8)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "shared é shared é"), (2, "a� b"), (3, None), (4, "")],
    )


def test_query_matches_brute_force_reference(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_dir("sf0.001"), "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, find_reference_repeated_spans(rows, 50)
        )
    ]
    assert_rows_equal(repeated_passages(spark, data_dir("sf0.001")), expected)


def test_empty_table(documents):
    assert mark_repeats(documents([])).collect() == []
