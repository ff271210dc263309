import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tablework.operators.profile import measure_declared_columns
from tablework.plans.audits.columns import export_length_report
from tablework.plans.audits.migration import check_content, check_row_counts
from tablework.plans.views.shops import report_ambiguous_categories
from tablework.sinks.versions import get_current_export_path
from tablework.sources.databases import FolderDatabase
from tests.plain_readers import read_sheet_records
from tests.support import assert_rows_equal, data_dir, plan_of

CATALOG_SCHEMA = "table_name string, column_name string, declared_bytes bigint"


@pytest.fixture
def database(spark, tmp_path):
    """Return a factory that creates a database with the given row count per table."""

    def create_database(dir_name, **row_counts):
        db = FolderDatabase(spark, str(tmp_path / dir_name))
        for name, row_count in row_counts.items():
            db.table(name).append(spark.range(row_count))
        return db

    return create_database


def test_source_and_target_row_counts_are_reported_in_order(spark, database, tmp_path):
    databases = {
        "old": database("old", c=0, a=2, b=3, skipped=1),
        "new": database("new", a=2, b=4, d=1),
    }
    report = check_row_counts(databases, str(tmp_path / "report"), exclude=["skipped"])
    expected = [
        ("a", 2, 2, "ok"),
        ("b", 3, 4, "fail"),
        ("c", 0, -1, "fail"),
        ("d", -1, 1, "fail"),
    ]
    assert_rows_equal(report, expected)
    [part_file] = Path(get_current_export_path(spark, str(tmp_path / "report"))).glob(
        "part-*"
    )
    assert list(csv.reader(part_file.read_text().splitlines()))[1:] == [
        [*map(str, row), "old", "new"] for row in expected
    ]


def test_checksums_detect_mismatches_missed_by_row_counts(frame, database):
    cases = {
        "reordered": ([("a", "b"), ("c", "d")], [("c", "d"), ("a", "b")], "ok"),
        "null moved": ([("a", None)], [(None, "a")], "content"),
        "emptied": ([("a", None)], [("a", "")], "content"),
        "other pair": ([("a", "a")] * 2, [("b", "b")] * 2, "content"),
        "shifted": ([("ab", "c")], [("a", "bc")], "content"),
        "added": ([], [("a", "b")], "count"),
        None: ([("a", "b")], [], "count"),
    }
    source_df, target_df = (
        frame(
            "name string, x string, y string",
            [(name, *row) for name, case in cases.items() for row in case[side]],
        )
        for side in (0, 1)
    )
    results = database("results")
    report = check_content(source_df, target_df, col("name"), results)
    assert_rows_equal(
        report.select("slice", "verdict"),
        [(name, case[2]) for name, case in cases.items()],
    )
    assert list(results) == ["copy_again", "source_checksums", "target_checksums"]
    assert results["copy_again"].count() == 6


def test_length_report_tolerates_missing_columns(spark, frame, tmp_path):
    tables = {
        "t": frame(
            "name string, unused string, n int", [("订单", None, 1), ("abc", None, 2)]
        )
    }
    catalog_df = frame(
        CATALOG_SCHEMA,
        [
            ("t", "name", 30),
            ("t", "unused", 3),
            ("t", "n", 3),
            ("t", "NAME", 3),
            ("gone", "name", 3),
        ],
    )
    report = export_length_report(tables, catalog_df, str(tmp_path))
    assert_rows_equal(
        report.select("actual_bytes", "actual_chars"),
        [(6, 3), (None, None), *[(-1, -1)] * 3],
    )
    [workbook_path] = Path(get_current_export_path(spark, str(tmp_path))).glob("*.xlsx")
    assert [
        cells["A"] for cells in read_sheet_records(workbook_path.read_bytes()).values()
    ] == ["表名", "gone", *"tttt"]


def test_all_columns_of_a_table_are_measured_in_one_scan(spark, frame):
    catalog_df = frame(
        CATALOG_SCHEMA,
        [("trades", name, 9) for name in ("trade_no", "channel", "buyer_memo")],
    )
    lengths_df = measure_declared_columns(
        FolderDatabase(spark, data_dir("sf0.001")), catalog_df
    )
    assert plan_of(lengths_df).count("FileScan") == 1


def test_ambiguous_category_uses_lowest_code_and_is_reported(
    like_sample, table, caplog
):
    key = {"kind": "category", "item_type": 1, "sub_type": 2, "main_name": "a"}
    lookups = like_sample(
        "lookups", [key | {"code": 2, "sub_name": "b"}, key | {"code": 1}]
    )
    report_ambiguous_categories(lookups, table())
    assert_rows_equal(table().read(), [(1, 2, None, 2)])
    assert "1 category keys" in caplog.text
