"""Tests for reading hand-built workbooks and validating exported ones with an independent reader."""

import io
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import col, udf
from pyspark.sql.types import StructType

from tablework.errors import IncompleteExportError
from tablework.functions.text import safe_file_name
from tablework.sinks.cohorts import CohortExport
from tablework.sinks.versions import get_current_export_path
from tablework.sinks.workbooks import (
    BOOK,
    export_workbooks,
    read_workbooks,
    write_workbooks,
)
from tests.plain_readers import read_sheet_records
from tests.support import assert_rows_equal

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STYLES_XML = (
    '<numFmts><numFmt numFmtId="170" formatCode="YYYY/MM"/><numFmt numFmtId="171" formatCode="[Red]0"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>'
)


def build_workbook(rows: str, strings: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is the second worksheet in the ZIP archive."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet {MAIN_XMLNS}><row r="1"><c><v>0</v></c></row></worksheet>',
        )
        archive.writestr(
            "xl/worksheets/data.xml",
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        )
        archive.writestr("xl/strings.xml", f"<sst {MAIN_XMLNS}>{strings}</sst>")
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {MAIN_XMLNS}>{STYLES_XML}</styleSheet>"
        )
        sheets_xml = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {MAIN_XMLNS} xmlns:r="r">{sheets_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships><Relationship Id="a" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Type="x/worksheet" Target="/xl/worksheets/data.xml"/>'
            '<Relationship Id="d" Type="x/styles" Target="styles.xml"/>'
            '<Relationship Id="c" Type="x/sharedStrings" Target="strings.xml"/></Relationships>',
        )
    return buffer.getvalue()


def row(*values: str | Decimal | int) -> str:
    cells = (
        (
            f'<c t="inlineStr"><is><t>{v}</t></is></c>'
            if isinstance(v, str)
            else f"<c><v>{v}</v></c>"
        )
        for v in values
    )
    return f"<row>{''.join(cells)}</row>"


def read_sheets(folder: str) -> list[dict]:
    return [
        read_sheet_records(path.read_bytes())
        for path in sorted(Path(folder).glob("*.xlsx"))
    ]


def test_round_trip_preserves_all_values(spark, as_if_large, frame, tmp_path):
    strings = [
        None,
        "",
        " a ",
        "\r\n\t",
        "<&>\"'",
        "&row;",
        "_x0041_",
        "_x0041\x01",
        "\x00\uffff",
        "😀" * 16383,
        "007",
    ]
    numbers = [
        {"id": 2**63 - 1},
        {"id": -(10**15) + 1},
        {"ratio": 1e-300},
        {"ratio": 0.1 + 0.2},
        {"flag": False},
    ]
    decimals = [{"price": Decimal("9999999999999999.99")}, {"price": Decimal("-0.01")}]
    timestamps = [
        datetime(2018, 3, 11, 2, 30),
        datetime(2018, 1, 1, 0, 0, 0, 5),
        datetime(1850, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    df = frame(
        "`名称 <a.b>` string, id bigint, price decimal(18,2), ratio double, flag boolean, at timestamp_ntz, day date",
        [{"名称 <a.b>": text} for text in strings]
        + numbers
        + decimals
        + [{"at": ts, "day": ts.date()} for ts in timestamps],
    )
    assert_rows_equal(
        read_workbooks(spark, export_workbooks(df, str(tmp_path)), df.schema), df
    )


def test_export_respects_row_limit_sort_order_and_cell_types(frame, tmp_path):
    df = frame(
        "id bigint, `日期` date", [(10**15, None), (2, date(2018, 1, 1)), (1, None)]
    )
    header = {"A": "id", "B": "日期"}
    assert read_sheets(
        export_workbooks(df.orderBy("id", ascending=False), str(tmp_path), row_limit=2)
    ) == [
        {1: header, 2: {"A": "1000000000000000"}, 3: {"A": 2, "B": 43101}},
        {1: header, 2: {"A": 1}},
    ]


def test_oversized_text_is_quarantined_or_fails_the_export(
    spark, table, frame, tmp_path
):
    df = frame("memo string", [("😀" * 16384,)])
    folder = str(tmp_path / "export")
    export_path = export_workbooks(df, folder, rejects=table())
    assert read_sheets(export_path) == [{1: {"A": "memo"}}]
    assert_rows_equal(table().read(), df)
    with pytest.raises(IncompleteExportError, match="longer than"):
        export_workbooks(df, folder)
    assert get_current_export_path(spark, folder) == export_path


def test_failed_cohort_is_reported_and_exported_on_retry(spark, frame, tmp_path):
    cohorts = frame(
        "id int, name string",
        [(1, "../重点 a"), (2, "../重点 a"), (3, "empty"), (4, "_")],
    )
    entries = frame("id int, k int", [(1, 1), (2, 1), (2, 9), (4, 2)])
    export = CohortExport(spark, str(tmp_path / "export"), "id", "name")

    with pytest.raises(IncompleteExportError, match="1 lists"):
        export.write(
            cohorts,
            entries,
            frame("k int, memo string", [(1, "first"), (2, "x" * 40_000)]),
            "k",
            ["id", "memo"],
        )
    exported_df = export.write(
        cohorts,
        entries,
        frame("k int, memo string", [(1, "again"), (2, "cut")]),
        "k",
        ["id", "memo"],
    )

    assert_rows_equal(exported_df, [(1, "first"), (2, "first"), (4, "cut")])
    assert_rows_equal(
        export.manifest.read().select("id", "row_count", "error"),
        [(1, 1, None), (2, 1, None), (3, 0, None), (4, 1, None)],
    )
    files = list(tmp_path.rglob("*.xlsx"))
    assert {path.parent.parent for path in files} == {tmp_path / "export"}
    assert sorted(unquote(path.name).split("-")[0] for path in files) == [
        "unnamed.4",
        "重点_a.1",
        "重点_a.2",
    ]


def test_safe_file_name_preserves_unicode_and_truncates_at_character_boundary(frame):
    df = frame("name string", [("订" * 100,)])
    names = df.select(
        safe_file_name(df.name), safe_file_name(df.name, ascii_only=True)
    ).first()
    assert tuple(names) == ("订" * 66, "%E8%AE%A2" * 22)


def test_source_scan_count_is_independent_of_export_batch_size(spark, frame, tmp_path):
    cohorts = frame(
        "id int, name string", [(cohort_id, "list") for cohort_id in range(6)]
    )
    scan_counts = []
    for batch_size in (6, 2):
        counter = spark.sparkContext.accumulator(0)
        counting_udf = udf(lambda key, counter=counter: counter.add(1) or key, "int")
        df = spark.range(1).select(counting_udf(col("id").cast("int")).alias("k"))
        export = CohortExport(
            spark, str(tmp_path / str(batch_size)), "id", "name", batch_size
        )
        assert (
            export.write(
                cohorts, cohorts.selectExpr("id", "0 AS k"), df, "k", ["id"]
            ).count()
            == 6
        )
        scan_counts.append(counter.value)
    assert scan_counts[0] == scan_counts[1] > 0


def test_retried_tasks_overwrite_their_own_workbooks(spark, tmp_path):
    df = spark.range(50).selectExpr("id", f"concat('book', id % 3) AS {BOOK}")
    for _ in range(2):
        assert write_workbooks(df, str(tmp_path), ["id"], row_limit=10).count() == 6
    assert_rows_equal(
        read_workbooks(spark, str(tmp_path), df.drop(BOOK).schema), df.drop(BOOK)
    )
