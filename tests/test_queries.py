"""Tests that queries match their SQL definitions and that special-case queries handle empty tables."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tablework.plans.catalog import get_all_queries, load_sql_definition
from tests.support import assert_matches_sql, plan_of

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_sql_definition(query)
]

# Expected row counts on empty input for iterative, ML, streaming and file-writing queries.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_hot_keys": 0,
    "approx_key_overlap": 6,
    "approx_length_quantiles": 16,
    "approx_range_bounds": 0,
    "cohort_workbook_export": 0,
    "column_length_report": 0,
    "column_value_profile": 68,
    "copy_ignore_two_keys": 0,
    "duplicate_upload_audit": 0,
    "late_arrival_restatement": 0,
    "member_identity_groups": 0,
    "member_repurchase_model": 0,
    "member_rfm_clusters": 0,
    "member_rfm_scores": 0,
    "migration_repair_script": 0,
    "orphan_reference_audit": 9,
    "query_csv_export": 0,
    "referral_downline_sales": 0,
    "sql_script_replay": 0,
    "stream_csv_load": 0,
    "stream_net_sales": 0,
    "stream_refund_match": 0,
    "table_dump_script": 0,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, as_if_large, rough_dir, name):
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as mock_init:
        result_df = QUERIES[name](spark, rough_dir)
    # A job that writes returns only a scan of its output, so also check the plans of the DataFrames it wrote.
    written_dfs = [
        call.args[1]
        for call in mock_init.call_args_list
        if call.args[1].sparkSession is spark
    ]
    for plan in map(plan_of, [result_df, *written_dfs]):
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "Broadcast", "BatchEvalPython")
        )
    assert_matches_sql(result_df, load_sql_definition(QUERIES[name]), rough_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert (
        len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS[name]
    )


def test_views_can_be_queried_by_name(spark, rough_dir):
    row_count = QUERIES["trade_listing"](spark, rough_dir).count()
    assert spark.sql("SELECT count(*) FROM trade_listing").first()[0] == row_count > 0


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("catalogue", ["article_no", "goods_id"]),
        ("cheapest_goods_page", ["lowest_price", "goods_id"]),
    ],
)
def test_listings_are_sorted(spark, as_if_large, rough_dir, name, order):
    sort_keys = [
        [(value is not None, value) for value in map(row.__getitem__, order)]
        for row in QUERIES[name](spark, rough_dir).collect()
    ]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
