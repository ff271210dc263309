from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from tablework.errors import SchemaMismatchError
from tablework.operators.joins import (
    JoinStep,
    join_totals,
    enrich,
    join_chain,
    join_lookup,
    join_many_to_many,
    anti_join,
)
from tablework.operators.sql import run_sql
from tablework.plans.extracts.combined import lines_with_goods
from tablework.plans.views.members import compute_rfm
from tablework.session import settings
from tablework.sources.databases import FolderDatabase
from tests.support import assert_rows_equal, data_dir, plan_of


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and a third have a null key."""
    return spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 500) END AS k", "id"
    )


@pytest.fixture(scope="module")
def lookup(frame):
    return frame(
        "k bigint, v string",
        [(7, "a"), (7, "b"), (None, "none"), *((k, str(k)) for k in range(8, 300))],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, facts, lookup, how):
    joined_df = join_lookup(facts, lookup, "k", how)
    assert "_salt" in plan_of(joined_df)
    assert_rows_equal(joined_df, facts.join(lookup, "k", how))


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, as_if_large, facts, lookup
):
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        partition_sizes_df = (
            join_lookup(facts, lookup.filter("v != 'b'"), "k")
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(row["count"] for row in partition_sizes_df.collect()) < 9000 / 6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_right_side_skew(
    spark, as_if_large, facts, lookup, how
):
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        joined_df = join_many_to_many(lookup, facts, "k", how)
        assert_rows_equal(joined_df, lookup.join(facts, "k", how))
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 6000 / 4
        )


def test_uniform_keys_skip_salting_and_unique_keys_skip_sampling(
    spark, as_if_large, lookup
):
    uniform_df = spark.range(5_000_000).selectExpr("id % 5000 AS k", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": 10_000}):
        assert "_salt" not in plan_of(join_lookup(uniform_df, lookup, "k"))
    with patch("tablework.operators.joins._salt_counts") as mock_salt_counts:
        join_lookup(uniform_df.selectExpr("id AS k"), lookup, "k", row_id="k")
    mock_salt_counts.assert_not_called()


def test_salting_is_deterministic(spark, as_if_large, lookup):
    borderline_skew_df = spark.range(20_000).selectExpr("id % 40 AS k", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        first_df, second_df = (
            join_lookup(borderline_skew_df, lookup, "k", row_id="id") for _ in range(2)
        )
        assert "_salt" in plan_of(first_df) and first_df.sameSemantics(second_df)


def test_salted_join_preserves_predicate_pushdown_and_column_pruning(
    spark, as_if_large, rough_dir
):
    source = FolderDatabase(spark, rough_dir)
    tables = {**source, "guides": FolderDatabase(spark, data_dir("sf0.01"))["guides"]}
    with settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        lines_plan = plan_of(
            lines_with_goods(spark, rough_dir)
            .filter("line_id = 12345")
            .select("goods_name")
        )
        members_plan = plan_of(
            compute_rfm(tables).filter("member_id = 5").select("guide_id")
        )
        trades_plan = plan_of(
            join_lookup(
                source["trades"], source["guides"].select("guide_id"), "guide_id"
            ).select("channel")
        )
    assert all("_salt" in plan for plan in (lines_plan, members_plan, trades_plan))
    assert (
        "EqualTo(line_id,12345)" in lines_plan
        and "ReadSchema: struct<line_id:bigint,goods_id:bigint>" in lines_plan
    )
    assert (
        "EqualTo(member_id,5)" in members_plan
        and "ReadSchema: struct<member_id:bigint,guide_no:string>" in members_plan
    )
    assert "ReadSchema: struct<channel:string,guide_id:bigint>" in trades_plan


def test_small_lookup_is_broadcast_without_salting(facts, lookup):
    plan = plan_of(join_lookup(facts, lookup, "k"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_column_name_conflicts_and_unsupported_join_types(facts, lookup):
    with pytest.raises(SchemaMismatchError, match="id"):
        join_lookup(facts, facts, "k")
    with pytest.raises(ValueError, match="join type"):
        join_lookup(facts, lookup, "k", "full")


def test_join_chain_supports_null_safe_keys(as_if_large, frame):
    base_df = frame("a int, b int", [(1, None), (2, 5), (3, 6)])
    steps = [
        JoinStep(frame("a int", [(1,), (2,)]), "a"),
        JoinStep(
            frame("b int, label string", [(None, "unknown")]),
            "b",
            "left",
            null_safe=True,
        ),
    ]
    assert_rows_equal(join_chain(base_df, steps), [(1, None, "unknown"), (2, 5, None)])


def test_join_totals_zero_fills_missing_totals_and_preserves_base_nulls(frame):
    base_df = frame("k int, rate int", [(1, None), (2, 3)])
    assert_rows_equal(
        join_totals(base_df, [frame("k int, n bigint", [(2, 9), (4, 1)])], "k"),
        [(1, None, 0), (2, 3, 9)],
    )


def test_enrich_with_master_filter_respects_keep_unmatched(frame):
    df = frame("k int", [(1,), (2,)])
    master_df = frame("k int, shard int, live int", [(1, 10, 1), (2, 20, 0)])
    assert_rows_equal(
        enrich(df, master_df, "k", "shard", "live = 1"), [(1, 10), (2, None)]
    )
    assert_rows_equal(
        enrich(df, master_df, "k", "shard", "live = 1", keep_unmatched=False), [(1, 10)]
    )


@pytest.mark.parametrize("excluded", [[], ["p"], ["p", None], [None]])
def test_anti_join_matches_sql_not_in_semantics(spark, frame, excluded):
    df = frame("k string", [("p",), ("q",), (None,)])
    excluded_df = frame("k string", [(key,) for key in excluded])
    expected_df = run_sql(
        spark,
        "SELECT * FROM a WHERE k NOT IN (SELECT k FROM b)",
        {"a": df, "b": excluded_df},
    )
    assert_rows_equal(anti_join(df, excluded_df, "k"), expected_df)
    assert_rows_equal(
        anti_join(df, excluded_df, "k", null_aware=False),
        df.join(excluded_df, "k", "left_anti"),
    )
