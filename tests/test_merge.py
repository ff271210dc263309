"""Tests for keyed inserts, updates and upserts, checked against row-by-row semantics."""

import random

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tablework.errors import DuplicateKeyError, SchemaMismatchError
from tablework.operators.unique_keys import check_insert_conflicts
from tablework.plans.goods.backups import copy_ignore_two_keys, restore_unique_goods
from tablework.sinks.copies import copy_into, update_table
from tablework.sinks.tables import Batch
from tests.support import assert_rows_equal, read_sample_rows

TARGET = "id int, name string, v int"
SOURCE = "seq int, id int, name string, v int"
INITIAL_ROWS = [(1, "a", 10), (2, "b", 20)]
CHANGES = [(1, 2, "x", None), (2, 3, "c", 30), (3, 3, "d", 31), (3, 3, "d", 31)]

rows = st.tuples(
    st.none() | st.integers(0, 5),
    st.none() | st.sampled_from("ab"),
    st.none() | st.integers(0, 9),
)


def merge_sequentially(target_rows, source_rows, overwrite):
    merged = [list(row) for row in target_rows]
    for row in source_rows:
        matched_row = next(
            (
                existing
                for existing in merged
                if row[0] is not None and existing[0] == row[0]
            ),
            None,
        )
        if matched_row is None:
            merged.append(list(row))
        elif overwrite:
            matched_row[2] = row[2]
    return merged


@pytest.fixture
def target(table, frame):
    return table().create(frame(TARGET, INITIAL_ROWS))


def test_ignore_takes_precedence_over_update_columns(target, frame):
    result_df = copy_into(
        target, frame(SOURCE, CHANGES), "id", "v", ignore=True, order_by="seq"
    )
    assert_rows_equal(
        result_df,
        [(1, "a", 10, "kept"), (2, "b", 20, "kept"), (3, "c", 30, "inserted")],
    )


def test_upsert_overwrites_with_null_and_is_idempotent(target, frame):
    for _ in range(2):
        copy_into(target, frame(SOURCE, CHANGES), "id", "v", order_by="seq")
        assert_rows_equal(target.read(), [(1, "a", 10), (2, "b", None), (3, "c", 31)])


def test_strict_insert_fails_before_writing(target, frame):
    with pytest.raises(DuplicateKeyError, match="4 source rows"):
        copy_into(target, frame(SOURCE, CHANGES).drop("seq"), "id")
    assert_rows_equal(target.read(), INITIAL_ROWS)


def test_key_conflicts_are_quarantined_and_batch_retry_is_idempotent(
    target, table, frame
):
    source_df = frame("id int", [(2,), (3,), (3,), (4,), (None,), (None,)])
    error_table = table("errors")
    for _ in range(2):
        copy_into(target, source_df, "id", errors=error_table, batch=Batch("copy", 0))
        assert_rows_equal(
            target.read(),
            [*INITIAL_ROWS, (4, None, None), (None, None, None), (None, None, None)],
        )
        assert_rows_equal(
            error_table.read(),
            [(2, "key_in_target"), (3, "key_repeated"), (3, "key_repeated")],
        )


@pytest.mark.parametrize(
    "schema, update", [("id int, v int, extra int", "v"), ("id int, v int", "extra")]
)
def test_schema_mismatch_error_lists_unknown_columns(target, frame, schema, update):
    with pytest.raises(SchemaMismatchError, match="extra"):
        copy_into(target, frame(schema, []), "id", update)


def test_update_skips_nulls_and_inserts_nothing(target, frame):
    source_df = frame("id int, v int", [(1, 19), (2, None), (9, 5)])
    assert_rows_equal(
        update_table(target, source_df, "id"),
        [(1, "a", 19, "updated"), (2, "b", 20, "kept")],
    )
    assert_rows_equal(
        update_table(target, source_df, "id", skip_nulls=False).select("v"),
        [(19,), (None,)],
    )


def test_update_with_duplicate_source_key_leaves_target_unchanged(target, frame):
    with pytest.raises(SparkRuntimeException, match="repeats the key"):
        update_table(target, frame("id int, v int", [(1, 1), (1, 2), (2, 3)]), "id")
    assert_rows_equal(target.read(), INITIAL_ROWS)


def find_key_conflicts_sequentially(target_rows, source_rows):
    """Simulate inserting (seq, id, article) rows in seq order, yielding (seq, conflicting key index or None)."""
    existing_keys = [{row[0] for row in target_rows}, {row[1] for row in target_rows}]
    for seq, *keys in sorted(source_rows, key=lambda row: row[0]):
        conflict_index = next(
            (
                i
                for i, key in enumerate(keys)
                if key is not None and key in existing_keys[i]
            ),
            None,
        )
        if conflict_index is None:
            for values, key in zip(existing_keys, keys):
                values.add(key)
        yield seq, conflict_index


@pytest.mark.parametrize("chain_rows", [120, 100_000])
def test_resolves_long_conflict_chains_across_two_unique_keys(frame, chain_rows):
    rng = random.Random(2)
    chain = [(seq, seq // 2, f"c{(seq + 1) // 2}") for seq in range(200)]
    random_rows = [
        (
            200 + seq,
            rng.choice([None, *range(500, 512)]),
            rng.choice([None, *"abcdefghij"]),
        )
        for seq in range(40)
    ]
    target_rows = [(500, "a"), (501, "a"), (502, None)]
    source_df = frame("seq int, id int, article string", chain + random_rows)
    result_df = check_insert_conflicts(
        frame("id int, article string", target_rows),
        source_df,
        ["id", "article"],
        "seq",
        chain_rows,
    )
    key_names = {None: None, 0: "id", 1: "article"}
    expected = [
        (seq, key_names[index])
        for seq, index in find_key_conflicts_sequentially(
            target_rows, chain + random_rows
        )
    ]
    assert_rows_equal(result_df.select("seq", "blocked_by"), expected)


def test_two_key_backup_copy_matches_sequential_inserts(spark, as_if_large, rough_dir):
    target_rows = [
        (row["goods_id"], row["article_no"])
        for row in read_sample_rows(rough_dir, "goods")
    ]
    source_rows = {
        (row["seq_no"], row["goods_id"], row["article_no"])
        for row in read_sample_rows(rough_dir, "goods_bak")
    }
    outcomes = {None: "inserted", 0: "id_taken", 1: "article_taken"}
    expected = [
        (seq, outcomes[index])
        for seq, index in find_key_conflicts_sequentially(target_rows, source_rows)
    ]
    assert_rows_equal(
        copy_ignore_two_keys(spark, rough_dir).select("seq_no", "outcome"), expected
    )


def test_restore_unique_goods_is_idempotent(table, like_sample):
    target = table().create(like_sample("goods", []))
    backup_rows = [
        {"seq_no": 1, "goods_id": 1, "article_no": "a"},
        {"seq_no": 2, "goods_id": 2, "article_no": "a"},
    ]
    for _ in range(2):
        restore_unique_goods(target, like_sample("goods_bak", backup_rows))
        assert_rows_equal(target.read().select("goods_id"), [(1,)])
