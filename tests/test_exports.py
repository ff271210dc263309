"""Tests for CSV exports and generated SQL scripts."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tablework.errors import (
    AmbiguousLookupError,
    NumericOverflowError,
    SchemaMismatchError,
)
from tablework.functions.literals import sql_literal
from tablework.functions.measures import cast_decimal_strict
from tablework.plans.audits.migration import migration_repair_script
from tablework.plans.exports.costs import publish_costs
from tablework.plans.exports.results import write_by_shard
from tablework.plans.goods.prices import read_price_list_page, write_price_list
from tablework.sinks.delimited import export_csv, read_csv_export
from tablework.sinks.scripts import (
    export_repair_script,
    export_script,
    export_upsert_script,
    build_overwrite_clause,
    build_update_statement,
)
from tablework.sinks.versions import get_current_export_path
from tests.support import assert_rows_equal, data_dir


def script_lines(spark, export_dir) -> list[str]:
    parts = Path(get_current_export_path(spark, str(export_dir))).glob("part-*")
    return sorted(
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    )


def test_csv_round_trip_is_lossless(spark, as_if_large, frame, tmp_path):
    texts = [
        None,
        "",
        "NULL",
        "\\N",
        " a ",
        '"',
        '\\"',
        "a,b",
        "\r",
        "a\r\nb",
        "\n",
        "#",
        "\ufeff",
        "\x00",
        "😀" * 70_000,
    ]
    values = (
        2**63 - 1,
        Decimal("-9999999999999999.99"),
        datetime(2018, 3, 11, 2, 30, 0, 1),
    )
    schema = "a string, id bigint, price decimal(18,2), at timestamp_ntz, z string"
    df = frame(schema, [(text, *values, text) for text in texts] + [{}])
    export_csv(df, str(tmp_path))
    assert_rows_equal(read_csv_export(spark, str(tmp_path), df.schema), df)


@settings(deadline=None, max_examples=12, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text() | st.text('\0"\\,\r\n a')] * 2), min_size=30
    )
)
@example([('a\0"b', '\0\0"')])
def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path_factory, texts):
    df = frame("a string, b string", texts)
    export_dir = str(tmp_path_factory.mktemp("csv"))
    export_csv(df, export_dir)
    assert_rows_equal(read_csv_export(spark, export_dir, df.schema), texts)


def test_csv_round_trip_preserves_nulls_in_single_numeric_column(
    spark, frame, tmp_path
):
    df = frame("id bigint", [(1,), (None,)])
    export_csv(df, str(tmp_path))
    assert_rows_equal(read_csv_export(spark, str(tmp_path), df.schema), df)


def test_only_successful_export_replaces_current_version(spark, frame, tmp_path):
    export_dir = str(tmp_path)
    first_path = export_csv(spark.range(1), export_dir)
    second_path = export_csv(spark.range(2), export_dir)
    with pytest.raises(SparkRuntimeException, match="blank line"):
        export_csv(frame("note string", [("",), (None,)]), export_dir)
    assert first_path != second_path == get_current_export_path(spark, export_dir)


@pytest.mark.parametrize(
    "kind, value, literal",
    [
        ("string", "O'Neil\\\n\r\0\t", "'O''Neil\\\\\\n\\r\\0\t'"),
        ("string", None, "NULL"),
        ("decimal(18,2)", Decimal("-0.5"), "-0.50"),
        ("decimal(18,10)", Decimal("1e-9"), "0.0000000010"),
        (
            "timestamp_ntz",
            datetime(2018, 3, 11, 2, 30, 0, 999_999),
            "'2018-03-11 02:30:00.999999'",
        ),
        ("timestamp_ntz", datetime(2018, 3, 11, 2, 30), "'2018-03-11 02:30:00'"),
        ("date", date(2018, 1, 2), "'2018-01-02'"),
        ("binary", b"\x01\xff", "X'01FF'"),
        ("boolean", True, "true"),
    ],
)
def test_sql_literal_formats_each_type(as_if_large, frame, kind, value, literal):
    df = frame(f"v {kind}", [(value,)])
    assert df.select(sql_literal(df.v, df.schema["v"].dataType)).first()[0] == literal


def test_upsert_script_batches_rows_and_is_replaced_on_rerun(
    spark, as_if_large, frame, tmp_path
):
    df = frame("id int, `the note` string", [(3, "c"), (1, None), (2, "b")])
    options = {
        "table": "t",
        "order_by": "id",
        "on_duplicate": build_overwrite_clause(["the note"]),
        "placeholders": {"n": "0"},
    }
    export_upsert_script(df, str(tmp_path), rows_per_statement=2, **options)
    assert script_lines(spark, tmp_path) == [
        f"INSERT INTO t(id, `the note`, n) VALUES {values} ON DUPLICATE KEY UPDATE `the note`=VALUES(`the note`);"
        for values in ("(1, NULL, 0),(2, 'b', 0)", "(3, 'c', 0)")
    ]
    export_upsert_script(df.limit(0), str(tmp_path), **options)
    assert script_lines(spark, tmp_path) == []


def test_update_script_requires_execute_sql_column(spark, frame, tmp_path):
    df = frame("id bigint, code string, low decimal(18,2)", [(7, "a'", Decimal(19))])
    with pytest.raises(SchemaMismatchError, match="execute_sql"):
        export_script(df, str(tmp_path))
    export_script(
        df.select(build_update_statement(df, "t", ["id", "code"], {"price": "low"})),
        str(tmp_path),
    )
    assert script_lines(spark, tmp_path) == [
        "UPDATE t SET price=19.00 WHERE id=\"7\" AND code='a''';"
    ]


def test_write_by_shard_creates_one_partition_per_shard(table, frame):
    df = frame("k int", [(1,), (2,), (None,)])
    master_df = frame("k int, sharding_key int", [(1, 5), (2, None)])
    assert write_by_shard(df, master_df, "k", table()).count() == 3
    assert table().partitions() == {"5", "unrouted"}
    assert_rows_equal(
        write_by_shard(df, master_df, "k", table(), "k = 1", keep_unmatched=False),
        [(1, 5)],
    )


def test_price_list_pagination(table, frame):
    write_price_list(
        frame(
            "goods_id int, retail_price int",
            [(1, 9), (2, 3), (3, None), (4, 3), (1, 5)],
        ),
        table(),
    )
    assert [
        row.goods_id
        for row in read_price_list_page(table(), offset=1, limit=2).collect()
    ] == [2, 4]


def test_repair_script_covers_each_diff_type(spark, as_if_large, frame, tmp_path):
    schema = "id bigint, memo string, fee decimal(18,2), at timestamp_ntz"
    ts = datetime(2018, 3, 11, 2, 30, 0, 500)
    unchanged = (1, None, None, None)
    duplicate = (4, "it's\\\n", Decimal("0.5"), None)
    source_df = frame(
        schema,
        [
            unchanged,
            (2, None, Decimal(-1200), ts),
            (3, "", None, ts.replace(microsecond=0)),
            duplicate,
        ],
    )
    target_df = frame(
        schema,
        [
            unchanged,
            (2, "", Decimal(-1200), None),
            duplicate,
            duplicate,
            {"id": 5},
            {"id": 5},
            {},
        ],
    )
    export_repair_script(source_df, target_df, "id", "t", str(tmp_path))
    replace_statements = [
        "DELETE FROM t WHERE id=4;",
        r"INSERT INTO t VALUES (4, 'it''s\\\n', 0.50, NULL);",
    ]
    assert script_lines(spark, tmp_path) == sorted(
        [
            "UPDATE t SET memo=NULL, at='2018-03-11 02:30:00.000500' WHERE id=2;",
            "INSERT INTO t VALUES (3, '', NULL, '2018-03-11 02:30:00.000000');",
            "DELETE FROM t WHERE id=5;",
            "DELETE FROM t WHERE id IS NULL;",
            *replace_statements,
        ]
    )
    assert any(
        "\n".join(replace_statements) in part.read_text()
        for part in tmp_path.glob("*/part-*")
    )

    export_repair_script(source_df, source_df, "id", "t", str(tmp_path))
    assert script_lines(spark, tmp_path) == []
    with pytest.raises(SchemaMismatchError):
        export_repair_script(source_df, target_df.drop("fee"), "id", "t", str(tmp_path))


def test_repair_script_reconciles_target_with_source(spark):
    input_dir = data_dir("sf0.01")
    unescape_map = {"n": "\n", "r": "\r", "\\": "\\"}
    conn = duckdb.connect().execute(
        f"CREATE TABLE trades_copy AS FROM '{input_dir}/trades_copy.parquet'"
    )
    statements = migration_repair_script(spark, input_dir).orderBy("action").collect()
    assert {row.action for row in statements} == {"delete", "insert", "update"}
    for row in statements:
        conn.execute(
            re.sub(r"\\(.)", lambda match: unescape_map[match[1]], row.execute_sql)
        )
    repaired_rows = conn.execute("FROM trades_copy").fetchall()
    assert_rows_equal(
        repaired_rows, conn.execute(f"FROM '{input_dir}/trades.parquet'").fetchall()
    )


def test_ambiguous_and_overflowing_costs_are_quarantined_or_raise(like_sample, table):
    max_amount = Decimal("99999999.99")
    cent = Decimal("0.01")
    amounts = {1: max_amount, 2: -max_amount - cent, 3: cent, 4: None}
    orders = [
        {
            "trade_id": key,
            "merchant_id": 1,
            "order_status": 1,
            "order_amount": amounts[key],
        }
        for key in amounts
    ]
    costs = [
        {
            "entry_id": entry_id,
            "trade_id": trade_id,
            "merchant_id": 1,
            "kind": "cost",
            "amount": cent,
        }
        for entry_id, trade_id in [(1, 1), (1, 1), (2, 3), (3, 3)]
    ]

    def publish(trade_ids, error_table=None):
        trades_df = like_sample(
            "trades", [order for order in orders if order["trade_id"] in trade_ids]
        )
        publish_costs(
            {"trades": trades_df, "settlements": like_sample("settlements", costs)},
            table(),
            error_table,
        )

    for trade_ids, expected_error in [
        ({1, 3}, AmbiguousLookupError),
        ({1, 2}, NumericOverflowError),
    ]:
        with pytest.raises(expected_error):
            publish(trade_ids)
        assert not table().exists()
    publish({1, 4})
    publish(amounts, table("errors"))
    assert_rows_equal(
        table().read(), [(1, 1, max_amount, cent, 1, "ok"), (4, 1, None, None, 0, "ok")]
    )
    assert_rows_equal(
        table("errors").read(),
        [(2, 1, None, None, 0, "overflow"), (3, 1, None, None, 2, "several_matches")],
    )


def test_strict_cast_raises_on_overflow(frame):
    df = frame("v decimal(18,2)", [(Decimal(100),)])
    with pytest.raises(SparkRuntimeException, match="100.00 does not fit"):
        df.select(cast_decimal_strict(df.v, 4, 2)).collect()
