"""Tests for balanced sampling: totals, inclusion probabilities and per-source targets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablework.llm.kernels.cube import (
    LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
    undecided_indices,
)
from tablework.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import make_edge_case_rows
from tests.support import assert_rows_equal

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("kinds", [[0, 5, 5, 5, 40, 900], [7]])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(kinds):
    rng = np.random.default_rng(1)
    sizes = rng.choice(kinds, 30)
    row_counts = rng.integers(1, 4, 30)
    probs = rng.uniform(0.05, 0.95, 30)
    outcomes = np.array(
        [
            run_flight_phase(probs, sizes, row_counts, rng.random(30))
            for _ in range(3000)
        ]
    )
    assert max(len(undecided_indices(outcome)) for outcome in outcomes) <= LANDING_UNITS
    assert outcomes @ row_counts == pytest.approx(probs @ row_counts)
    assert outcomes @ (row_counts * sizes) == pytest.approx(
        probs @ (row_counts * sizes)
    )
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.035)


def test_short_documents_compensate_for_length_outlier():
    rng = np.random.default_rng(2)
    sizes = np.append(rng.integers(1, 900, 400), 20_000)
    row_counts = np.ones(401)
    probs = np.full(401, 0.4)
    for _ in range(10):
        selected = run_landing_phase(
            run_flight_phase(probs, sizes, row_counts, rng.random(401)),
            sizes,
            row_counts,
        )
        assert (
            not len(undecided_indices(selected))
            and abs((selected - probs) @ sizes) < 100
        )


def reference_targets(sizes):
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets, remaining = {}, sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining * weights[s] / sum(weights.values()) > 3 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source], remaining = (
                3 * sizes[source],
                remaining - 3 * sizes[source],
            )
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_sources_meet_word_and_document_targets(documents, as_if_large):
    rng = random.Random(2)
    counts = {
        "hot": 900,
        "Zed": 300,
        "a": 150,
        "é": 4,
        "\U0001f600": 200,
        "￮": 30,
        None: 200,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(1, 400), source)
        for n, source in enumerate(sources, 5000)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [(1, None, "wordless")]
    docs = documents(rows, SOURCE_DOCUMENT_SCHEMA)
    planned = plan_mix(
        docs, assign_cyclic_weights(docs, [1, 2, 3]), block_documents=50
    ).collect()

    assert_rows_equal([row[:3] for row in planned], rows)
    by_source = defaultdict(list)
    for row in planned:
        assert (
            row.size == len((row.text or "").encode().split()) and 0 <= row.copies <= 3
        )
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert [(row.source_size, row.target) for row in group] == [
            (sizes[source], pytest.approx(target))
        ] * len(group)
        assert (
            abs(sum(row.copies * row.size for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6
        )
        assert (
            abs(
                sum(row.copies for row in group)
                - len(group) * target / max(sizes[source], 1)
            )
            <= 3
        )
    assert {row.copies for row in by_source["é"]} == {3}


def test_mix_matches_planned_copies_regardless_of_partitioning(documents):
    docs = documents(
        [(n, "w " * (n % 37), "abc"[n % 3]) for n in range(300)], SOURCE_DOCUMENT_SCHEMA
    )
    weights = {"a": 1, "b": 3, "absent": 9}
    mixed_df = mix_sources(docs.repartition(5), weights)
    assert mixed_df.columns == docs.columns
    copies = {
        row.doc_id: row.copies
        for row in plan_mix(docs, weights).collect()
        if row.copies
    }
    assert Counter(row.doc_id for row in mixed_df.collect()) == copies
    assert {doc_id % 3 for doc_id in copies} == {0, 1}


def test_empty_table(documents):
    docs = documents([], SOURCE_DOCUMENT_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, [1, 2, 3])).collect() == []
