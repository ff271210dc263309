"""Tests for near-duplicate grouping against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tablework.llm import near_duplicates
from tablework.llm.kernels.darts import (
    dart_signatures,
    build_shingle_bags,
    weighted_jaccard,
)
from tablework.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


def shingle_weights(text, damping=0.5):
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return Counter({shingle: count**damping for shingle, count in counts.items()})


def similarity(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap) if overlap else 0


def randomly_edit_words(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def compute_reference_groups(rows):
    """Return each row's near-duplicate group as a set of row indices."""
    bags, groups = [shingle_weights(text) for _, text in rows], [
        {n} for n in range(len(rows))
    ]
    for i, j in combinations(range(len(rows)), 2):
        if groups[i] is not groups[j] and similarity(bags[i], bags[j]) >= 0.8:
            merged = groups[i] | groups[j]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]
    return groups


@pytest.mark.parametrize("damping", [0.0, 0.5, 1.0])
def test_signature_collision_rate_approximates_weighted_jaccard(damping):
    line = generate_text(1, 12) + " "
    texts = [
        line,
        line * 2,
        line * 7,
        line * 7 + generate_text(2, 100),
        line + generate_text(2, 9000),
        generate_text(2, 5000),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    indices = np.arange(len(texts))
    exact = np.array(
        [
            [
                similarity(shingle_weights(a, damping), shingle_weights(b, damping))
                for b in texts
            ]
            for a in texts
        ]
    )
    assert weighted_jaccard(bags, damping, indices, indices) == pytest.approx(exact)
    signatures = dart_signatures(bags, damping, 4096)
    assert (signatures[:, None] == signatures).mean(axis=2) == pytest.approx(
        exact, abs=0.03
    )
    assert (
        dart_signatures(build_shingle_bags(pa.array(texts[2:3]), 5), damping, 4096)
        == signatures[2]
    ).all()


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(bands=8, band_rows=1, tile_bytes=8000)],
)
def test_groups_match_pairwise_reference(documents, as_if_large, likeness):
    # Build distant variants of one text, each with its own near-duplicate that matches no bucket leader.
    variants = [
        randomly_edit_words(generate_text(1, 200), seed, 1 + seed % 7)
        for seed in range(90)
    ]
    texts = (
        variants
        + [randomly_edit_words(text, 500 + n, 2) for n, text in enumerate(variants)]
        + [generate_text(2, 50)] * 70
        + [generate_text(3, 150)]
    )
    for step in range(25):
        texts.append(randomly_edit_words(texts[-1], 900 + step, 3))
    rows = (
        list(enumerate(texts + [generate_text(n, 60) for n in range(10, 40)]))
        + make_edge_case_rows()
    )

    expected = []
    for (doc_id, text), group in zip(rows, compute_reference_groups(rows)):
        expected.append(
            (
                doc_id,
                text,
                min(
                    (rows[n][0] for n in group if rows[n][0] is not None), default=None
                ),
                len(group),
            )
        )
    marked = mark_near_duplicates(documents(rows), likeness).collect()
    assert_rows_equal(
        [(row.doc_id, row.text, row.group_id, row.group_size) for row in marked],
        expected,
    )
    assert all(row.is_duplicate == (row.doc_id != row.group_id) for row in marked)


def test_work_scales_linearly_with_variants_of_one_text(documents):
    base_text = generate_text(1, 200)
    original_groups_in = near_duplicates._groups_in
    tile_row_counts = []
    docs = documents(
        [(seed, randomly_edit_words(base_text, seed, 3)) for seed in range(5000)]
        + [(5000, base_text)]
    )

    def spy_groups_in(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_groups_in(tiles, *args)

    with patch.object(near_duplicates, "_groups_in", spy_groups_in):
        assert_rows_equal(
            mark_near_duplicates(docs).select("group_id", "group_size").distinct(),
            [(0, 5001)],
        )
    assert sum(tile_row_counts) < 30 * 5000, tile_row_counts


def test_deduplication_keeps_one_row_per_group(documents):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    expected = [(1, text), (1, other_text), (3, None), (None, "alone")]
    docs = documents(
        [
            *expected,
            (1, text),
            (2, randomly_edit_words(text, 1, 2).upper()),
            (None, other_text),
            (4, ""),
            (5, " \n"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(documents):
    assert mark_near_duplicates(documents([])).collect() == []
