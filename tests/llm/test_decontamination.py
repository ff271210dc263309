"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from tablework.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tablework.llm.queries import benchmark_contamination
from tablework.plans.catalog import load_sql_definition
from tablework.workspace import stage
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, plan_of

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_hits(text, items, ngram_size):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        window_size = min(ngram_size, len(item_words))
        item_ngrams = {
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
        } - {()}
        for start in range(len(words) - window_size + 1):
            if words[start : start + window_size] in item_ngrams:
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000])
def test_hits_match_brute_force_search(documents, frame, as_if_large, broadcast_bytes):
    items = [(n, generate_text(n, 25, 6)) for n in (2, 10, 10)] + [
        (None, generate_text(-105, 30)),
        (3, generate_text(-102, 12)),
    ]
    items += [
        (4, "LA, la!"),
        (5, "École"),
        (6, None),
        (7, "?!"),
        (8, generate_text(2, 25, 6)),
        (9, generate_text(-103, 8)),
    ]
    rows = [
        (n, generate_text(n + 50, 80, 6).replace("re ", "Re-")) for n in range(60)
    ] + make_edge_case_rows()
    marked_rows = mark_contamination(
        documents(rows), frame(ITEM_SCHEMA, items), 6, broadcast_bytes
    ).collect()
    assert_rows_equal([row[:2] for row in marked_rows], rows)
    for row in marked_rows:
        hit_positions = [
            position for start, end in row.hit_spans for position in range(start, end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == reference_hits(
            row.text, items, 6
        )
        assert row.n_hit == len(hit_positions)
    assert 10 < sum(row.n_hit > 0 for row in marked_rows) < len(rows) - 10


def test_large_benchmark_is_broadcast_one_block_at_a_time(
    documents, frame, as_if_large, monkeypatch
):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(plan_of(df))
        return stage(df)

    monkeypatch.setattr("tablework.llm.decontamination.stage", capture_plan_and_stage)
    items = [(n, generate_text(n, 12)) for n in range(4)]
    clean_df = drop_contaminated(
        documents([*items, (9, generate_text(9, 30))]),
        frame(ITEM_SCHEMA, items),
        broadcast_bytes=1500,
    )
    assert [row.doc_id for row in clean_df.collect()] == [9]
    broadcast_plans = [plan for plan in plans if "BroadcastExchange" in plan]
    assert (
        len(broadcast_plans) > 1
        and len({plan.count("BroadcastExchange") for plan in broadcast_plans}) == 1
    )


def test_removes_contaminated_spans_or_documents(documents, frame):
    items_df = frame(ITEM_SCHEMA, [(1, "what is two plus two"), (2, "four")])
    clean_rows = [(3, "what is it"), (4, None), (5, ""), (5, "")]
    docs_df = documents(
        [(1, "\"Quiz: WHAT is\ntwo plus two? It's Four. Fin"), (2, "four"), *clean_rows]
    )
    spans_removed_df = remove_contaminated_spans(docs_df, items_df, 3)
    filtered_df = drop_contaminated(docs_df, items_df, 3)
    assert spans_removed_df.columns == filtered_df.columns == docs_df.columns
    assert_rows_equal(
        spans_removed_df.select("doc_id", "text"),
        [(1, "\"Quiz: It's Fin"), (2, ""), *clean_rows],
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs(documents, frame):
    assert (
        mark_contamination(documents([]), frame(ITEM_SCHEMA, [(1, "item")])).collect()
        == []
    )
    assert (
        mark_contamination(documents([(1, "text")]), frame(ITEM_SCHEMA, []))
        .first()
        .n_hit
        == 0
    )


def test_query_matches_sql_definition(spark):
    sample_dir = data_dir("sf0.01")
    assert_matches_sql(
        benchmark_contamination(spark, sample_dir),
        load_sql_definition(benchmark_contamination),
        sample_dir,
    )
