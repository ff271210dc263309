"""Single-file reference readers that produce the expected results for the distributed loaders."""

import csv
import io
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

from tablework.plans.retail import GOODS_COLUMNS

NULL_VALUES = ("", "NA", "NULL", None)


def csv_records(upload: dict) -> list[list[str]]:
    """Return the header and records of a CSV upload, or an empty list if it cannot be parsed."""
    buffer = io.StringIO((upload["body"] or "").removeprefix("\ufeff"), newline="")
    try:
        return [
            record
            for record in csv.reader(
                buffer, delimiter=upload["sep"] or ",", strict=True
            )
            if record
        ]
    except csv.Error:
        return []


def read_sheet_records(content: bytes | None) -> dict[int, dict[str, str | Decimal]]:
    """Return the first sheet's cells by row number and column letter, or an empty dict if it is unreadable."""
    try:
        workbook = ZipFile(io.BytesIO(content or b""))
    except BadZipFile:
        return {}

    def find_elements(part, tag):
        return (
            minidom.parseString(workbook.read(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        if cell_type == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return (
            get_text(cell, "t")
            if cell_type == "inlineStr"
            else Decimal(get_text(cell, "v"))
        )

    relationships = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = find_elements(
        "xl/"
        + relationships[
            find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        ],
        "row",
    )
    return {
        int(row.getAttribute("r")): {
            cell.getAttribute("r").rstrip("0123456789"): parse_cell(cell)
            for cell in row.childNodes
            if cell.childNodes
        }
        for row in rows
        if row.childNodes
    }


def is_valid_header(names: list[str]) -> bool:
    return (
        bool(names)
        and len(set(names)) == len(names)
        and set(names) <= set(GOODS_COLUMNS)
    )


def _parse_field(name: str, value: str | Decimal | None):
    if value in NULL_VALUES:
        return None
    if name == "goods_id":
        return int(value)
    if name == "supplier_price":
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if name == "new_time" and isinstance(value, Decimal):
        return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400))
    return (
        datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        if name == "new_time"
        else str(value)
    )


def parse_goods_row(fields: dict) -> tuple | None:
    """Parse fields keyed by column name into a typed product row. Return None if any field is invalid."""
    try:
        return tuple(_parse_field(name, fields.get(name)) for name in GOODS_COLUMNS)
    except (ValueError, InvalidOperation):
        return None


def parse_goods_csv(upload: dict) -> list[tuple | None]:
    """Return a product row per CSV record (None if rejected), or an empty list if the upload is invalid."""
    header, *records = csv_records(upload) or [[]]
    if not is_valid_header(header):
        return []
    return [
        (
            parse_goods_row(dict(zip(header, record)))
            if len(record) == len(header)
            else None
        )
        for record in records
    ]


def infer_type(values: list[str]) -> str:
    for dtype, pattern in [
        ("bigint", r"-?[0-9]{1,18}"),
        ("double", r"-?[0-9]+(\.[0-9]+)?"),
    ]:
        if values and all(re.fullmatch(pattern, value) for value in values):
            return dtype
    return "string"
